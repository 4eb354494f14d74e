"""Skew-tolerant collection of the distinct values of many columns per group.

The input is materialized once, and group sizes are counted from that table. Regular groups are
partially aggregated into sets before the shuffle. Hot groups are first exploded and deduplicated
across the cluster, so that each distinct value reaches the group's final aggregation task only
once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.partitioning import (
    ROWS_PER_SALT,
    find_hot_keys,
    with_salt_counts,
)
from vitrine.storage import materialize

VALUE_SETS = "value_sets"
SOURCE_ROWS = "source_rows"


def collect_distinct_values(
    df: DataFrame,
    group_cols: Sequence[str],
    cells: Column,
    width: int,
    max_group_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return each group's distinct values (``value_sets``) and row count (``source_rows``).

    ``value_sets`` holds, for each of the first ``width`` positions of the array ``cells``, the
    distinct non-null values in no particular order.
    """
    cells_df = materialize(df.select(*group_cols, cells.alias("cells")))
    with_salts_df = with_salt_counts(
        cells_df, group_cols, find_hot_keys(cells_df, group_cols, max_group_rows)
    )
    regular_df = with_salts_df.filter("_salts = 1").select(
        *group_cols, "cells", F.lit(1).alias(SOURCE_ROWS)
    )
    weighted_df = regular_df.unionByName(
        _explode_distinct_values(with_salts_df.filter("_salts > 1"), group_cols, width)
    )

    sets_sql = ", ".join(f"collect_set(get(cells, {index}))" for index in range(width))
    return weighted_df.groupBy(*group_cols).agg(
        F.expr(f"array({sets_sql})").alias(VALUE_SETS),
        F.sum(SOURCE_ROWS).alias(SOURCE_ROWS),
    )


def merge_value_sets(partials_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial results of ``collect_distinct_values``. Expects only a few per group."""
    collected_df = partials_df.groupBy(*group_cols).agg(
        F.collect_list(VALUE_SETS).alias("parts"), F.sum(SOURCE_ROWS).alias(SOURCE_ROWS)
    )
    merged_sets = F.aggregate(
        F.slice("parts", 2, F.size("parts")),
        F.col("parts")[0].cast("array<array<string>>"),
        lambda acc, part: F.zip_with(acc, part, lambda a, b: F.array_union(a, b)),
    )
    return collected_df.select(*group_cols, merged_sets.alias(VALUE_SETS), SOURCE_ROWS)


def _explode_distinct_values(
    df: DataFrame, group_cols: Sequence[str], width: int
) -> DataFrame:
    """Return one row per group, index and distinct value. Rows at index 0 carry the row count."""
    index, cell = F.col("index"), F.col("cell")
    is_first = F.zeroifnull(index) == 0
    distinct_df = (
        df.select(*group_cols, F.posexplode_outer("cells").alias("index", "cell"))
        .filter(is_first | cell.isNotNull())
        .groupBy(*group_cols, "index", "cell")
        .agg(F.count_if(is_first).alias(SOURCE_ROWS))
    )
    positions = F.sequence(F.lit(0), F.lit(width - 1))
    sparse_cells = F.transform(
        positions, lambda position: F.when(position == index, cell)
    )
    return distinct_df.select(*group_cols, sparse_cells.alias("cells"), SOURCE_ROWS)
