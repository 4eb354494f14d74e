"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_BROADCAST_FILES = 200_000


def add_sorted_positions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``position`` to a scan of a Parquet table written sorted by ``order_by``.

    Each file holds a contiguous range, so a row's position is its row number in the file plus the
    row count of all preceding files. Only one row per file is sorted. The sort key must be unique.
    """
    indexed_df = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        (F.col("_metadata.row_index") + 1).alias("_place"),
    )
    row_counts_df = indexed_df.groupBy("_file").agg(F.count("*").alias("_size"))
    first_rows_df = indexed_df.filter(F.col("_place") == 1).join(row_counts_df, "_file")
    preceding_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = first_rows_df.select(
        "_file", F.sum("_size").over(preceding_window).alias("_offset")
    )
    if len(df.inputFiles()) <= _MAX_BROADCAST_FILES:
        offsets_df = F.broadcast(offsets_df)

    position = F.zeroifnull("_offset") + F.col("_place")
    return indexed_df.join(offsets_df, "_file").select(
        *df.columns, position.alias("position")
    )
