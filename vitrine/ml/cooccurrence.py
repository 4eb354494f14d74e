"""Word vectors from co-occurrence counts, computed with two aggregations.

Skip-gram training approximates the pointwise mutual information (PMI) of words and their contexts
(Levy and Goldberg, 2014). This module computes that matrix exactly and reduces it by random
projection: each word has a seeded random vector, and a word's embedding is the sum of its context
words' random vectors, weighted by positive PMI and log count.

All sums use integers and are partially aggregated before the shuffle. The vectors are therefore
identical on any cluster and in any row order, and skewed word frequencies are tolerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.storage import materialize

# The context window includes the word itself and this many words on each side.
WINDOW_RADIUS = 5

# Fixed-point scale: weights are rounded to multiples of 1 / _UNIT.
_UNIT = 256


def cooccurrence_vectors(
    sentences: DataFrame, tokens_col: str, width: int, seed: int
) -> DataFrame:
    """Return each distinct ``word`` in the ``tokens_col`` arrays with a unit-length ``vector``.

    Two numbers per word are broadcast, so the caller must bound the vocabulary size.
    """
    weighted = _weight_pairs(
        materialize(_count_pairs(sentences, F.col(tokens_col), seed)), seed
    )
    sum_exprs = ", ".join(
        f"sum(weight * shiftright(hash(context, {dim}), 16))" for dim in range(width)
    )

    # Add a per-word random vector to distinguish words that have identical contexts.
    def add_jitter(total: Column, dim: Column) -> Column:
        return (
            total + _UNIT * F.shiftright(F.hash("word", F.lit(seed), dim), 16)
        ).cast("double")

    def normalise(squared_norm: Column) -> Column:
        norm = F.sqrt(F.greatest(squared_norm, F.lit(1.0)))
        return F.transform("sums", lambda value: (value / norm).cast("float"))

    unit_vector = F.aggregate(
        "sums", F.lit(0.0), lambda acc, value: acc + value * value, normalise
    )
    return (
        weighted.groupBy("word")
        .agg(F.expr(f"array({sum_exprs})").alias("sums"))
        .withColumn("sums", F.transform("sums", add_jitter))
        .select("word", unit_vector.alias("vector"))
    )


def _count_pairs(sentences: DataFrame, tokens: Column, seed: int) -> DataFrame:
    """Count co-occurrences by ``word`` and ``context``, the hash of the neighbouring word."""

    def attach_context(word: Column, position: Column) -> Column:
        num_preceding = F.least(position, F.lit(WINDOW_RADIUS))
        window = F.slice(
            tokens, position - num_preceding + 1, num_preceding + WINDOW_RADIUS + 1
        )
        return F.struct(word.alias("word"), window.alias("around"))

    return (
        sentences.select(F.inline(F.transform(tokens, attach_context)))
        .select("word", F.explode("around").alias("neighbour"))
        .groupBy("word", F.xxhash64(F.lit(seed), "neighbour").alias("context"))
        .count()
    )


def _weight_pairs(pairs: DataFrame, seed: int) -> DataFrame:
    keyed = pairs.withColumn("key", F.xxhash64(F.lit(seed), "word"))
    marginals = keyed.groupBy("key").sum("count")
    total = pairs.agg(F.zeroifnull(F.sum("count"))).first()[0]
    pmi = F.log(F.col("count") / F.col("word_uses") * total / F.col("context_uses"))
    weight = F.round(_UNIT * F.greatest(pmi, F.lit(0.0)) * F.log1p("count")).cast(
        "long"
    )
    return (
        keyed.join(F.broadcast(marginals.toDF("key", "word_uses")), "key")
        .join(F.broadcast(marginals.toDF("context", "context_uses")), "context")
        .select("word", "context", weight.alias("weight"))
    )
