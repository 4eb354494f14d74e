"""Readers for catalogue CSV exports. Fields map to the 50 columns by position, not by header.

A *keyed row* has a ``file_id``, the raw ``row`` text, and either its own key or a forward-filled
one. The key is null for rows that precede the first key in a file.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.csv import (
    backslashed_rows,
    format_csv_row,
    csv_rows,
    split_csv_row_groups,
    first_cell,
    strip_byte_order_mark,
)
from vitrine.operators.partitioning import spread
from vitrine.operators.running import forward_fill
from vitrine.schema import CATALOGUE_COLUMNS, CATALOGUE_DDL, KEY
from vitrine.sources.csv_files import (
    MAX_WHOLE_FILE_BYTES,
    cells_to_columns,
    read_large_files,
    read_small_files,
    split_files_into_rows,
)
from vitrine.sources.tables import SCHEMAS, is_table
from vitrine.storage import materialize

ESCAPES = ('"', "\\")

_ROWS_PER_BLOCK = 4_096


def read_catalogue(
    spark: SparkSession,
    path: str,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    escape: str = ESCAPES[0],
) -> DataFrame:
    """Read keyed rows from a CSV file, folder or glob, or from a Parquet table of files.

    If ``escape`` is a backslash, each file is read whole and parsed as in older releases.
    """
    if escape not in ESCAPES:
        raise ValueError(f"A quote is escaped by one of {ESCAPES}, not by {escape!r}.")
    to_keyed_rows = keyed_rows if escape == '"' else misread_keyed_rows
    if is_table(path):
        files = spark.read.schema(SCHEMAS["catalogue_files"]).parquet(path)
        return to_keyed_rows(files.select("file_id", "body"))
    if escape != '"':
        return to_keyed_rows(read_small_files(spark, path, sys.maxsize))

    keyed_df = keyed_rows(read_small_files(spark, path, max_whole_file_bytes))
    large_file_rows_df = read_large_files(spark, path, max_whole_file_bytes)
    return (
        keyed_df
        if large_file_rows_df is None
        else keyed_df.unionByName(build_keyed_rows(large_file_rows_df))
    )


def build_keyed_rows(rows_df: DataFrame) -> DataFrame:
    """Build keyed rows from the numbered rows of files that are too large to read whole."""
    filled_df = forward_fill_file_keys(
        _drop_header_rows(rows_df).withColumn(KEY, first_cell(F.col("row")))
    )
    return filled_df.select("file_id", KEY, "row")


def keyed_rows(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into keyed rows, preserving the other columns.

    Each body is split into groups of one row and its continuation rows, so no window function is
    needed to forward-fill the keys. The first group starts with the header.
    """
    other_cols = [name for name in files.columns if name != "body"]
    row_groups = F.posexplode(
        split_csv_row_groups(strip_byte_order_mark(F.col("body")))
    ).alias("run", "text")
    key = F.when(F.col("run") > 0, first_cell(F.col("text"))).alias(KEY)
    rows_df = (
        files.select(*other_cols, row_groups)
        .select("*", key)
        .select(
            *other_cols,
            KEY,
            "run",
            F.posexplode(csv_rows(F.col("text"))).alias("index", "row"),
        )
        .filter("run > 0 OR index > 0")
        .withColumn("part", F.expr(f"index DIV {_ROWS_PER_BLOCK}"))
    )
    return spread(rows_df, "file_id", "run", "part").select(*other_cols, KEY, "row")


def forward_fill_file_keys(rows_df: DataFrame) -> DataFrame:
    """Forward-fill the key into continuation rows within each file, ordered by ``row_no``."""
    return forward_fill(rows_df, KEY, order_by="row_no", within=["file_id"])


def parse_files(files: DataFrame) -> DataFrame:
    """Parse whole files into numbered, unmerged data rows with the 50 catalogue columns."""
    rows_df = _drop_header_rows(split_files_into_rows(files.select("file_id", "body")))
    return cells_to_columns(spread(rows_df, "file_id", "row_no"), CATALOGUE_COLUMNS)


def parse_with_backslash_escape(files: DataFrame) -> DataFrame:
    """Parse whole files with legacy escaping to reproduce exports from older releases.

    Those releases used Spark's default escape character, a backslash. A doubled quote then ends
    the quoting, so the next comma or line break ends the field and the remaining fields shift.
    """
    split_rows = partial(backslashed_rows, width=len(CATALOGUE_COLUMNS))
    rows_df = _drop_header_rows(
        split_files_into_rows(files.select("file_id", "body"), split_rows)
    )
    rows_df = spread(rows_df, "file_id", "row_no")
    parsed_df = rows_df.withColumn(
        "cells", F.from_csv("row", CATALOGUE_DDL, {"escape": "\\"})
    )
    return parsed_df.select("file_id", "row_no", "cells.*")


def misread_keyed_rows(files: DataFrame) -> DataFrame:
    """Build keyed rows from the fields parsed by ``parse_with_backslash_escape``."""
    row_text = format_csv_row(F.array(*CATALOGUE_COLUMNS)).alias("row")
    rows_df = parse_with_backslash_escape(files).select(
        "file_id", "row_no", KEY, row_text
    )
    return forward_fill_file_keys(materialize(rows_df)).select("file_id", KEY, "row")


def _drop_header_rows(rows_df: DataFrame) -> DataFrame:
    return rows_df.filter(F.col("row_no") > 0)
