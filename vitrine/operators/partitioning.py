"""Repartitioning and salting to maintain parallelism on inputs with few files or skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 250_000

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000

# A table is broadcast only if its measured size is within this threshold.
MAX_BROADCAST_BYTES = 16 * 2**20

# Half of a Parquet row group. A row group is the smallest unit that a task can read.
_MIN_BYTES_PER_CORE = 64 * 2**20

# On-disk bytes per sort task. In memory, sparse rows take about 25 times their size in Parquet.
_BYTES_PER_SORT_TASK = 4 * 2**20

# An estimate that needs more tasks is treated as the optimizer's default for an unknown size.
_MAX_SORT_TASKS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Unknown sizes are very large."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < parallelism * _MIN_BYTES_PER_CORE
    return df.repartition(parallelism, *partition_cols) if is_small else df


def repartition_for_sort(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before a window, using one partition per core or more for larger inputs.

    Sizing is based on the largest source table, because the estimate for ``df`` itself counts an
    array as a single value. If the size is unknown, partitioning is left to the window's own
    shuffle.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    max_source_bytes = max(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(max_source_bytes / _BYTES_PER_SORT_TASK)
    )
    return (
        df.repartition(num_partitions, *partition_cols)
        if num_partitions <= _MAX_SORT_TASKS
        else df
    )


def find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int, size: str | None = None
) -> DataFrame:
    """Return a bounded broadcast table of the keys with more than ``rows_per_salt`` rows.

    Each row has a key's hash (``_digest``) and the number of salts it needs (``_salts``). Rows are
    counted per key, unless ``df`` has one row per key and ``size`` names a precomputed count column.
    """
    key_hash = F.xxhash64(*on).alias("_digest")
    if size:
        counts_df = df.select(key_hash, F.col(size).alias("count"))
    else:
        counts_df = df.groupBy(key_hash).count()
    return F.broadcast(
        counts_df.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_digest")
        .limit(_MAX_HOT_KEYS)
        .groupBy("_digest")
        .agg(F.ceil(F.max("count") / rows_per_salt).alias("_salts"))
    )


def with_salt_counts(
    df: DataFrame, on: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add ``_salts`` from ``find_hot_keys`` without a shuffle, defaulting to 1 for other keys."""
    joined_df = df.withColumn("_digest", F.xxhash64(*on)).join(
        hot_keys_df, "_digest", "left"
    )
    return joined_df.select(*df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    size: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, using salting to handle skewed join keys in ``df``.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation on the same key, as per-group statistics do. Here the rows of a hot key are
    distributed over as many salts as needed, and only that key's lookup rows are replicated.
    The salt is a hash of the row, so it is deterministic across task retries.

    If a column of ``lookup_df`` has each key's row count, pass its name as ``size`` to save a scan.
    """
    hot_keys_df = find_hot_keys(lookup_df if size else df, on, rows_per_salt, size)
    num_salts = F.col("_salts")

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return with_salt_counts(side_df, on, hot_keys_df).select(
            *side_df.columns, salt.alias("_salt")
        )

    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = add_salt(df, F.pmod(F.xxhash64(*hashable_cols), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, broadcasting ``lookup_df`` if small and salting otherwise.

    Broadcasting avoids shuffling ``df``. Materialize ``lookup_df`` first, because it is scanned
    to measure its size before the join.
    """
    row_bytes = F.octet_length(F.struct(*lookup_df.columns).cast("string")) + 8 * len(
        lookup_df.columns
    )
    if lookup_df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)
