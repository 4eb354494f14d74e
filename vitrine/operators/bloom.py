"""Bloom filter pruning of the large side of a join before the shuffle.

Spark only injects a runtime Bloom filter when the other side is small and has a selective
predicate. This filter is a DataFrame of 64-bit words that scales with the number of keys.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.storage import materialize

MAX_BROADCAST_WORDS = 2**22

# This load factor gives a false positive rate of about 2%.
_KEYS_PER_WORD = 4


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    on: str,
    key_count: int,
    max_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Keep the rows whose join key ``on`` is in ``keys_df``, with a 2% false positive rate.

    ``key_count`` is the row count of ``keys_df``. A filter larger than ``max_words`` is split into
    shards, which are broadcast one at a time and applied to the rows that hash to them.
    """
    num_words = key_count // _KEYS_PER_WORD + 64
    key_hash = F.xxhash64(on)
    word_index = (F.shiftrightunsigned(key_hash, 12) % num_words).alias("_word")
    mask = _bit_mask(key_hash).bitwiseOR(_bit_mask(F.shiftright(key_hash, 6)))
    bloom_df = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))

    def probe_shard(shard_df: DataFrame) -> DataFrame:
        probed_df = df.select("*", word_index, mask.alias("_mask")).join(
            F.broadcast(shard_df), "_word"
        )
        return probed_df.filter("_bits & _mask = _mask").select(df.columns)

    if (num_shards := math.ceil(num_words / max_words)) == 1:
        return probe_shard(bloom_df)
    filtered_dfs = (
        probe_shard(bloom_df.filter(F.col("_word") % num_shards == i))
        for i in range(num_shards)
    )
    return reduce(DataFrame.union, map(materialize, filtered_dfs))


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``value``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
