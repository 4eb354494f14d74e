"""Correlation matrices for DataFrames whose columns all contain finite doubles.

Each function returns ``dim_a``, ``dim_b`` and ``coefficient`` for every ordered pair of column
indices. The diagonal is 1. Off the diagonal, the coefficient is null if either column is constant,
which includes inputs with fewer than two rows.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.json import constant
from vitrine.storage import materialize

VALUES_PER_BUCKET = 500_000

# The upper bound also caps the number of quantiles collected and broadcast per column.
_MIN_BUCKETS, _MAX_BUCKETS = 32, 10_000


def pearson(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix in two scans, each shuffling one row per task.

    The first scan finds each column's magnitude. Scaling by the nearest power of two loses no
    precision and keeps the squares of extreme values from overflowing or underflowing a double.
    """
    stats_exprs = (F.struct(F.max(F.abs(name)), F.first(name)) for name in df.columns)
    max_abs_values, first_values = zip(*df.agg(*stats_exprs).first())
    scales = [
        2.0 ** -max(math.frexp(value or 0.0)[1], -1000) for value in max_abs_values
    ]
    scaled_df = df.withColumns(
        {c: F.col(c) * scale for c, scale in zip(df.columns, scales)}
    )
    return _correlate(
        scaled_df,
        [(value or 0.0) * scale for value, scale in zip(first_values, scales)],
    )


def spearman(df: DataFrame, id_col: str) -> DataFrame:
    """Compute the Spearman correlation matrix of all columns except ``id_col``.

    Values are split into quantile buckets that are ranked separately. Ties get their average rank.
    """
    columns = [name for name in df.columns if name != id_col]
    df = materialize(df)
    row_count = df.count()

    num_buckets = min(_MAX_BUCKETS, _MIN_BUCKETS + row_count // VALUES_PER_BUCKET)
    bucketed_df, _ = _bucketize(df, columns, num_buckets)
    stack_args = ", ".join(
        f"{dim}, {name}, int({name}_bucket)" for dim, name in enumerate(columns)
    )
    stack_sql = f"stack({len(columns)}, {stack_args}) AS (dim, value, bucket)"
    ranked_df = _rank(bucketed_df.selectExpr(id_col, stack_sql))

    ranks = [
        F.expr(f"max(IF(dim = {dim}, rank, NULL)) {name}")
        for dim, name in enumerate(columns)
    ]
    mean_ranks = [(row_count + 1) / 2] * len(columns)
    return _correlate(
        ranked_df.groupBy(id_col).agg(*ranks).drop(id_col), origin=mean_ranks
    )


def approx_spearman(df: DataFrame, num_buckets: int = 200) -> DataFrame:
    """Approximate the Spearman matrix in two scans, without sorting or shuffling the values.

    Each value gets the midpoint rank of its quantile bucket, so the rank error is at most about
    ``1 / num_buckets`` of the row count. Frequent values get their own bucket to preserve ties.
    """
    bucketed_df, midpoints = _bucketize(df, df.columns, num_buckets)
    ranks = [
        constant(column_midpoints, "array<double>")[
            F.expr(f"int({name}_bucket)")
        ].alias(name)
        for name, column_midpoints in zip(df.columns, midpoints)
    ]
    return pearson(bucketed_df.select(ranks))


def _rank(values_df: DataFrame) -> DataFrame:
    """Add each value's average ``rank`` within its ``dim``.

    A bucket with a single distinct value is ranked from its row count, without a sort.
    """
    bucket_size = F.col("size")
    offset = F.col("below")
    bucket_stats_df = (
        values_df.groupBy("dim", "bucket")
        .agg(
            F.count("*").alias("size"),
            (F.min("value") == F.max("value")).alias("is_tie"),
        )
        .withColumn(
            "below",
            F.sum(bucket_size).over(Window.partitionBy("dim").orderBy("bucket"))
            - bucket_size,
        )
    )
    joined_df = values_df.join(F.broadcast(bucket_stats_df), ["dim", "bucket"])

    bucket_window = Window.partitionBy("dim", "bucket").orderBy("value")
    min_rank = F.rank().over(bucket_window)
    max_rank = F.count("*").over(bucket_window)
    single_value_df = joined_df.filter("is_tie").withColumn(
        "rank", offset + (1 + bucket_size) / 2
    )
    multi_value_df = joined_df.filter("NOT is_tie").withColumn(
        "rank", offset + (min_rank + max_rank) / 2
    )
    return single_value_df.union(multi_value_df)


def _bucketize(
    df: DataFrame, columns: list[str], num_buckets: int
) -> tuple[DataFrame, Sequence[list[float]]]:
    """Return ``df`` with a ``<column>_bucket`` per column, and each column's midpoint ranks."""
    # Adding zero normalizes -0.0 to 0.0, so that it does not get a separate bucket.
    df = df.withColumns({name: F.expr(f"{name} + 0.0D") for name in columns})
    probabilities = constant(
        [i / num_buckets for i in range(num_buckets + 1)], "array<double>"
    )
    quantiles_df = df.agg(
        *(
            F.percentile_approx(name, probabilities, 10 * num_buckets)
            for name in columns
        )
    )
    splits, midpoints = zip(
        *(_rank_buckets(quantiles or [0.0]) for quantiles in quantiles_df.first())
    )
    output_cols = [f"{name}_bucket" for name in columns]
    bucketizer = Bucketizer(
        splitsArray=list(splits), inputCols=columns, outputCols=output_cols
    )
    return bucketizer.transform(df), midpoints


def _rank_buckets(quantiles: Sequence[float]) -> tuple[list[float], list[float]]:
    """Return one column's bucket splits, and each bucket's midpoint as a quantile index."""
    rank_by_split = {-math.inf: 0}
    for value in sorted(set(quantiles)):
        first = bisect_left(quantiles, value)
        last = bisect_right(quantiles, value) - 1
        rank_by_split[value] = first
        if last > first:
            rank_by_split[math.nextafter(value, math.inf)] = last
    rank_by_split[math.inf] = len(quantiles)
    return list(rank_by_split), [
        (low + high) / 2 for low, high in pairwise(rank_by_split.values())
    ]


def _correlate(df: DataFrame, origin: Sequence[float]) -> DataFrame:
    """Compute correlations from sums of products, after shifting the data by ``origin``.

    An origin within the data's range avoids catastrophic cancellation with large offsets, and
    makes every sum over a constant column exactly zero.
    """
    num_dims = len(origin)
    shifted_df = df.selectExpr(
        *(
            f"{name} - ({origin[dim]!r}D) AS x{dim}"
            for dim, name in enumerate(df.columns)
        )
    )
    totals_sql = _array_sql(f"sum(x{a})" for a in range(num_dims))
    products_sql = _array_sql(
        _array_sql(f"sum(x{a} * x{b})" for b in range(a + 1)) for a in range(num_dims)
    )
    sums_df = shifted_df.selectExpr(
        "count(*) AS n", f"{totals_sql} AS totals", f"{products_sql} AS products"
    )

    def comoment(a: str, b: str) -> Column:
        product_sql = f"products[greatest({a}, {b})][least({a}, {b})]"
        return F.expr(f"{product_sql} - try_divide(totals[{a}] * totals[{b}], n)")

    sum_sq_a = comoment("dim_a", "dim_a")
    sum_sq_b = comoment("dim_b", "dim_b")
    raw_coefficient = F.try_divide(
        comoment("dim_a", "dim_b"), F.sqrt(sum_sq_a) * F.sqrt(sum_sq_b)
    )
    coefficient = F.when(F.col("dim_a") == F.col("dim_b"), 1.0).when(
        (sum_sq_a > 0) & (sum_sq_b > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_coefficient)),
    )
    dims = F.explode(F.sequence(F.lit(0), F.lit(num_dims - 1)))
    pairs_df = sums_df.withColumn("dim_a", dims).withColumn("dim_b", dims)
    return pairs_df.select("dim_a", "dim_b", coefficient.alias("coefficient"))


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
