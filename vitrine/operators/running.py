"""Running aggregates and forward fill over sequences that are too large for one task.

A window over a whole sheet or table moves all its rows to one partition. Instead, rows are split
into blocks by the high bits of an integer sort key. Each block is aggregated, the block totals are
accumulated recursively, and each block is seeded with the total of the preceding blocks. Sort keys
are unique, so the bit widths bound the size of each window regardless of gaps or skew. Block
assignment depends only on the data, so it is deterministic across task retries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.partitioning import estimate_size_bytes, repartition_for_sort

# Bits shifted off the sort key at each level. At most 26 bits remain at the top level.
LEVELS = (12, 26)

# Recursion stops once the block totals are known to be smaller than this.
MAX_UNSPLIT_BYTES = 32 * 2**20

# An aggregate that can be applied to its own partial results, such as ``F.sum`` or ``F.max``.
Aggregate = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Aggregate],
    order_by: str,
    within: Sequence[str] = (),
    levels: Sequence[int] = LEVELS,
    inclusive: bool = True,
    max_unsplit_bytes: int = MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate, ordered by ``order_by``.

    ``order_by`` must be non-null and unique in each ``within`` group. If ``inclusive`` is false,
    only preceding rows are aggregated, so the first row gets null.
    The input rows are shuffled and sorted only once.
    """
    frame = Window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )

    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = frame.partitionBy(*partition_cols)
        return input_df.withColumns(
            {c: agg_fn(c).over(window) for c, agg_fn in aggregates.items()}
        )

    if not levels:
        return apply_window(df, *within)

    block_col = f"_block_{len(levels)}"
    blocks_df = df.withColumn(block_col, F.shiftright(order_by, levels[0]))
    totals_df = blocks_df.groupBy(*within, block_col).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    remaining_levels = (
        levels[1:] if estimate_size_bytes(totals_df) > max_unsplit_bytes else ()
    )
    seeds_df = with_running_aggregates(
        totals_df,
        aggregates,
        block_col,
        within,
        remaining_levels,
        False,
        max_unsplit_bytes,
    )

    # Add each block's seed value as an extra row. Its sort key is null, so it sorts first.
    seeded_df = blocks_df.unionByName(seeds_df, allowMissingColumns=True)
    partitioned_df = repartition_for_sort(seeded_df, *within, block_col)
    return (
        apply_window(partitioned_df, *within, block_col)
        .filter(F.col(order_by).isNotNull())
        .drop(block_col)
    )


def forward_fill(
    df: DataFrame,
    value_col: str,
    order_by: str,
    within: Sequence[str] = (),
    levels: Sequence[int] = LEVELS,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the previous non-null value in the same ``within`` group.

    Adds ``filled_from``, the source row's ``order_by`` value, and ``position``, the 1-based row
    number in the group. Leading nulls stay null.
    """
    fill_source = F.struct(F.col(order_by).alias("at"), F.col(value_col).alias("value"))
    prepared_df = df.withColumns(
        {
            "_giver": F.when(F.col(value_col).isNotNull(), fill_source),
            "position": F.lit(1),
        }
    )
    filled_df = with_running_aggregates(
        prepared_df, {"_giver": F.max, "position": F.sum}, order_by, within, levels
    )
    return filled_df.withColumns(
        {value_col: F.col("_giver.value"), "filled_from": F.col("_giver.at")}
    ).drop("_giver")
