"""Ingest raw CSV files into tables."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.functions.cells import clean_cell
from vitrine.functions.csv import csv_cells
from vitrine.plans.records import collect_values, finalize_records, write_descending
from vitrine.schema import CATALOGUE_SCHEMA, KEY, VALUE_COLUMNS
from vitrine.sinks.exports import export_csv
from vitrine.sources.untyped_csv import parse_untyped_files
from vitrine.storage import materialize, create_small_dataframe

logger = logging.getLogger(__name__)


def collect_file_values(keyed_rows: DataFrame, by: Sequence[str] = (KEY,)) -> DataFrame:
    """Apply ``collect_values`` to keyed CSV rows, treating empty cells as null."""
    cells = F.slice(csv_cells(F.col("row")), 2, len(VALUE_COLUMNS))
    return collect_values(
        keyed_rows, by, lambda cell: F.when(cell != "", clean_cell(cell)), cells
    )


def merge_files(
    keyed_rows: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Merge keyed CSV rows into one record per exact key, and ``store`` the records.

    Logs the schema and the raw row count, which is observed in the same pass.
    """
    observation = Observation()
    observed = keyed_rows.observe(observation, F.count("*").alias("rows"))
    records = store(finalize_records(collect_file_values(observed)))
    # Spark discards observed metrics when the result is empty.
    row_count = keyed_rows.count() if records.isEmpty() else observation.get["rows"]
    logger.info("Read %d raw rows as\n%s", row_count, CATALOGUE_SCHEMA.treeString())
    return records


def ingest(keyed_rows: DataFrame, output_dir: str) -> DataFrame:
    """Merge keyed CSV rows and write the records in descending key order."""
    return merge_files(
        keyed_rows, lambda records: write_descending(records, output_dir)
    )


def copy_with_nulls_filled(files: DataFrame, output_dir: str) -> DataFrame:
    """Copy CSV files of unknown schema to one headerless export, filling null strings with ``''``.

    Returns a row per column with its inferred type and its counts of filled and remaining nulls.
    """
    df = parse_untyped_files(files)
    dtypes = df.dtypes
    # Use positional names: header names can be empty or duplicated, and the export omits them.
    df = df.toDF(*(f"_{position}" for position in range(len(dtypes))))

    counts = {}
    if dtypes:
        observation = Observation()
        non_null_counts = [F.count(name).alias(name) for name in df.columns]
        observed = df.observe(observation, F.count("*").alias("rows"), *non_null_counts)
        export_csv(observed.na.fill(""), output_dir, header=False)
        counts = observation.get

    report = []
    for index, (name, dtype) in enumerate(dtypes):
        nulls = counts["rows"] - counts[f"_{index}"]
        filled = nulls if dtype == "string" else 0
        report.append((index + 1, name, dtype, counts["rows"], filled, nulls - filled))
    return create_small_dataframe(
        files.sparkSession,
        report,
        "position int, column_name string, inferred_type string,"
        " row_count long, filled_cells long, null_cells long",
    )
