"""Profiling statistics for the catalogue's columns, words and measurements.

Each is a single scan with map-side aggregation, so little more than the result is shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cells import NULL_SENTINEL, has_encoding_errors, is_blank
from vitrine.functions.json import constant
from vitrine.functions.keys import accession_year
from vitrine.functions.text import words
from vitrine.functions.vectors import to_dense, is_well_formed
from vitrine.plans.records import filter_valid_records
from vitrine.schema import CATALOGUE_COLUMNS, KEY

# 2^14 registers give a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14
_QUANTILE_ACCURACY = 2_000


def _explode_cells() -> Column:
    """Explode the catalogue columns into a row per ``cell``, with its 0-based column ``index``."""
    return F.expr(f"posexplode(array({', '.join(CATALOGUE_COLUMNS)})) (index, cell)")


def _aggregate_per_column(df: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate each column's non-null cells. Most cells are null, so they are filtered early."""
    return (
        df.select(_explode_cells())
        .filter(F.col("cell").isNotNull())
        .groupBy("index")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def _column_name() -> Column:
    return constant(CATALOGUE_COLUMNS, "array<string>")[F.col("index")].alias(
        "column_name"
    )


def _add_missing_column_rows(stats: DataFrame) -> DataFrame:
    """Add a row of null metrics for each column that has no non-null cells."""
    all_indices = stats.sparkSession.range(0, len(CATALOGUE_COLUMNS), 1, 1)
    return all_indices.select(F.col("id").cast("int").alias("index")).join(
        stats, "index", "left"
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the non-null, blank, 'NA' and malformed cells in each column of the raw data."""
    cell = F.col("cell")
    counts = {
        "non_null": F.count("*"),
        "blank": F.count_if(is_blank(cell)),
        "sentinel": F.count_if(cell == NULL_SENTINEL),
        "with_marks": F.count_if(has_encoding_errors(cell)),
        "with_line_break": F.count_if(cell.contains("\n") | cell.contains("\r")),
    }
    stats = _aggregate_per_column(raw_df, **counts, max_length=F.max(F.length(cell)))
    return _add_missing_column_rows(stats).select(
        _column_name(),
        (F.col("index") + 1).alias("position"),
        raw_df.select(F.count("*")).scalar().alias("row_count"),
        *(F.zeroifnull(name).alias(name) for name in counts),
        "max_length",
    )


def estimate_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Estimate the distinct count of each column of the raw data with HyperLogLog."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("cell"), _HYPERLOGLOG_BITS)
    counts = {
        "non_null": F.count("*"),
        "distinct_estimate": F.hll_sketch_estimate(sketch),
    }
    return _add_missing_column_rows(_aggregate_per_column(raw_df, **counts)).select(
        _column_name(), *(F.zeroifnull(name).alias(name) for name in counts)
    )


def estimate_length_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate length percentiles of non-empty cells per column, for sizing search-index fields."""
    length = F.nullif(F.length("cell"), F.lit(0))
    quantiles = [percentile / 100 for percentile in percentiles]
    stats = _aggregate_per_column(
        records,
        cells=F.count(length),
        lengths=F.percentile_approx(length, quantiles, _QUANTILE_ACCURACY),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lengths"))
    return stats.select(
        "*", by_percentile.alias("percentile", "length_estimate")
    ).select(_column_name(), "percentile", "cells", "length_estimate")


def compute_completeness_by_year(records: DataFrame) -> DataFrame:
    """Count null, empty, non-empty and 'NA'-containing cells per accession year and column."""
    cell = F.col("cell")
    with_year = filter_valid_records(records).withColumn(
        "accession_year", accession_year(F.col(KEY))
    )
    cells = with_year.select("accession_year", _explode_cells())
    has_sentinel = F.concat(F.lit(" "), cell, F.lit(" ")).contains(f" {NULL_SENTINEL} ")
    counts = {
        "not_applicable": F.count_if(cell.isNull()),
        "not_entered": F.count_if(cell == ""),
        "with_text": F.count_if(cell != ""),
        "mixed_sentinel": F.count_if(cell.contains(NULL_SENTINEL) & has_sentinel),
    }
    return (
        cells.filter(F.col("index") > 0)
        .groupBy("accession_year", "index")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select("accession_year", _column_name(), *counts)
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Compute the total count and document frequency of each word in the ``text`` column.

    Each text emits both its full and its deduplicated word list, so one aggregation computes both
    counts without shuffling (word, text) pairs.
    """
    lines = F.array_remove(F.split("text", "\n"), "")
    tokenized = texts.select(F.flatten(F.transform(lines, words)).alias("words"))
    tokenized = tokenized.select(F.explode(F.array("words")).alias("words"))
    word_lists = F.posexplode(F.array(F.col("words"), F.array_distinct("words")))
    return (
        tokenized.select(word_lists.alias("is_distinct", "words"))
        .select("is_distinct", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("is_distinct") == 0).alias("occurrences"),
            F.count_if(F.col("is_distinct") == 1).alias("doc_count"),
        )
    )


def estimate_frequent_words(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the words that make up at least ``min_share`` of each feed, using a fixed-size sketch.

    The count error is less than a quarter of that threshold, so every word that reaches it is
    reported, and no word below half of it is.
    """
    # The sketch's error is at most 3.5 / max_tracked of the feed's word count.
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    top_words = (
        lines.select("feed", F.explode(words(F.col("value"))).alias("word"))
        .groupBy("feed")
        .agg(
            F.expr(f"approx_top_k(word, {top_k}, {max_tracked})").alias("top"),
            F.count("*").alias("feed_words"),
        )
    )
    candidates = top_words.select(
        "feed", F.inline("top").alias("word", "estimate"), "feed_words"
    )
    return candidates.filter(
        F.col("estimate") >= F.col("feed_words") * (0.75 * min_share)
    )


def vectors_to_columns(vectors: DataFrame, width: int) -> DataFrame:
    """Expand well-formed vectors of size ``width`` to ``vector_id`` and a column per dimension."""
    indices, values = F.col("indices"), F.col("vals")
    valid = vectors.filter(
        (F.col("dims") == width) & is_well_formed(indices, values, width)
    )
    dense = valid.select("vector_id", to_dense(indices, values, width).alias("vector"))
    return dense.selectExpr(
        "vector_id", *(f"get(vector, {n}) AS dim_{n}" for n in range(width))
    )
