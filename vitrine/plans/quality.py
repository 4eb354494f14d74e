"""Data quality checks to run on a delivery before it is merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cells import NULL_SENTINEL, is_blank, pack_cells, unpack_cells
from vitrine.functions.csv import (
    cell_count,
    csv_rows,
    ends_inside_quotes,
    strip_byte_order_mark,
)
from vitrine.functions.keys import is_valid_key
from vitrine.operators.partitioning import salted_join
from vitrine.plans.records import forward_fill_delivery_keys, forward_fill_sheet_keys
from vitrine.schema import CATALOGUE_COLUMNS, KEY, TITLE
from vitrine.sinks.exports import export_parquet
from vitrine.storage import materialize

_HEADER_CELLS_PATTERN = ",".join(
    rf'(?:{name}|"{name}(?:"|\z))' for name in CATALOGUE_COLUMNS
)
_HEADER_PATTERN = rf"(?i)\A{_HEADER_CELLS_PATTERN}\z"


def audit_files(files: DataFrame) -> DataFrame:
    """Check each CSV file for a bad header, rows without exactly 50 cells, truncation and duplication.

    Duplicate files are detected by SHA-256 digest to avoid shuffling file bodies.
    """
    text = strip_byte_order_mark(F.col("body"))
    expected_width = len(CATALOGUE_COLUMNS)
    data_rows = F.slice("rows", 2, F.size("rows"))
    parsed = files.withColumn("rows", csv_rows(text)).withColumn(
        "widths", F.transform(data_rows, cell_count)
    )
    file_stats = materialize(
        parsed.select(
            "file_id",
            F.coalesce(F.get("rows", 0).rlike(_HEADER_PATTERN), F.lit(False)).alias(
                "header_matches"
            ),
            F.size("widths").cast("long").alias("data_rows"),
            F.size(F.filter("widths", lambda n: n < expected_width))
            .cast("long")
            .alias("short_rows"),
            F.size(F.filter("widths", lambda n: n > expected_width))
            .cast("long")
            .alias("long_rows"),
            ends_inside_quotes(text).alias("cut_off"),
            F.sha2("body", 256).alias("digest"),
        )
    )
    originals = file_stats.groupBy("digest").agg(
        F.min("file_id").alias("original"), F.count("*").alias("copies")
    )
    return (
        salted_join(file_stats, originals, ["digest"], size="copies")
        .withColumn("repeat_of", F.nullif("original", "file_id"))
        .drop("digest", "original", "copies")
    )


def quarantine_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Partition a delivery into ``outcome=accepted`` and ``outcome=quarantined`` in a single write.

    A row is quarantined if its forward-filled key is invalid, which would exclude it from every
    export. Both partitions keep all cells. Returns the quarantined rows with their ``reason``.
    """
    key = F.col(KEY)
    reason = (
        F.when(key.isNull(), "no_key")
        .when(is_blank(key), "blank_key")
        .when(key == NULL_SENTINEL, "sentinel_key")
        .when(~is_valid_key(key), "invalid_key")
    )
    outcome = F.when(is_valid_key(key), "accepted").otherwise("quarantined")
    validated = unpack_cells(forward_fill_sheet_keys(pack_cells(rows))).select(
        *rows.columns, reason.alias("reason"), outcome.alias("outcome")
    )
    written = export_parquet(validated, folder, split_by="outcome")
    return written.filter(F.col("outcome") == "quarantined").drop("outcome")


def find_cross_sheet_key_leaks(rows: DataFrame) -> DataFrame:
    """Find rows that would get a different key if keys were forward-filled across sheet boundaries."""
    sheet_keys = forward_fill_sheet_keys(rows).select(
        "row_id", "sheet_id", F.col(KEY).alias("sheet_key")
    )
    delivery_keys = forward_fill_delivery_keys(rows).select(
        "row_id", F.col(KEY).alias("consolidated_key")
    )
    return sheet_keys.join(delivery_keys, "row_id").filter(
        ~F.equal_null("sheet_key", "consolidated_key")
    )


def find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Find keys entered more than once, whose entries the merge would silently combine."""
    title = F.trim(TITLE)
    return (
        rows.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("openings"),
            F.count_distinct("sheet_id").alias("sheets"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count_distinct(F.when(~title.isin("", NULL_SENTINEL), title)).alias(
                "titles"
            ),
            F.min_by(TITLE, "row_id").alias("first_title"),
        )
        .filter(F.col("openings") > 1)
    )
