"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021), using only SQL functions.

A k-mer is a closed syncmer if its minimum s-mer, by hash, is the first or the last. This depends
only on the k-mer, so a passage has the same anchors regardless of its position, and any passage
of ``2k - s - 1`` bytes has at least one. Lengths and positions are measured in UTF-8 bytes.

Null and empty texts have no anchors. Any other text without a syncmer is short, and its fingerprint
uses the whole text as a single anchor. If several s-mers tie for the minimum, the k-mer qualifies
when one of them is first or last. Rows with null or duplicate keys each get their own fingerprint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER_LENGTH = 32
SMER_LENGTH = 5

# Sentinel position for the row that represents the whole text.
_WHOLE_TEXT_POSITION = -1

_LOW_32_BITS_MASK = 2**32 - 1


def find_anchors(
    docs: DataFrame, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> DataFrame:
    """Return one row per closed syncmer: ``doc_id``, 0-based ``position`` and 64-bit ``hash``."""
    syncmers = _extract_syncmers(docs, [F.col("doc_id")], k, s).filter(
        F.col("position") != _WHOLE_TEXT_POSITION
    )
    return syncmers.select("doc_id", "position", "hash")


def fingerprint_documents(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    k: int = KMER_LENGTH,
    s: int = SMER_LENGTH,
    unique_by: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``keys`` with the ``n_chars``, ``sha256`` and fingerprint of its text.

    ``anchors`` is a sorted array of ``position`` and 32-bit ``hash`` structs. ``fingerprint`` is
    its digest, so identical texts have identical fingerprints. Only the anchors are shuffled, one
    row per text, and no shuffle is needed if ``docs`` is partitioned by some of the grouping keys.

    To aggregate them, a task sorts its anchors, each carrying all keys and a hash of its text. If a
    subset of the keys uniquely identifies rows, pass it as ``unique_by`` to carry only those keys.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    key_cols = [F.col(key).alias(name) for key, name in zip(keys, key_aliases)]
    group_keys = [key_aliases[keys.index(key)] for key in unique_by] or [
        *key_aliases,
        "text_key",
    ]
    is_whole_text = F.col("position") == _WHOLE_TEXT_POSITION
    data = F.col("data")
    packed = F.shiftleft(F.col("position").cast("long"), 32) + F.col("hash").bitwiseAND(
        _LOW_32_BITS_MASK
    )
    metadata = F.struct(
        *(name for name in key_aliases if name not in group_keys),
        F.length(data.cast("string")).cast("long").alias("n_chars"),
        F.sha2(data, 256).alias("sha256"),
    )
    aggregated = (
        _extract_syncmers(docs, [*key_cols, F.xxhash64("text").alias("text_key")], k, s)
        .select(
            *group_keys,
            packed.alias("packed"),
            F.when(is_whole_text, metadata).alias("facts"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_set("packed")).alias("packed"),
            F.max("facts").alias("facts"),
            F.count("facts").alias("copies"),
        )
        .select(*group_keys, "packed", "facts.*", "copies")
    )

    def unpack_anchor(anchor: Column) -> Column:
        position = F.shiftright(anchor, 32).cast("int")
        return F.struct(
            position.alias("position"),
            anchor.bitwiseAND(_LOW_32_BITS_MASK).alias("hash"),
        )

    num_syncmers = F.array_size("packed") - 1
    fallback = F.array_repeat(
        F.get("packed", 0).bitwiseAND(_LOW_32_BITS_MASK), F.sign("n_chars").cast("int")
    )
    anchors = F.when(num_syncmers > 0, F.slice("packed", 2, num_syncmers)).otherwise(
        fallback
    )
    return aggregated.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        *(F.col(name).alias(key) for key, name in zip(keys, key_aliases)),
        "n_chars",
        "sha256",
        F.transform(anchors, unpack_anchor).alias("anchors"),
        F.sha2(anchors.cast("string"), 256).alias("fingerprint"),
    )


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' anchors. Two empty texts score 1."""
    intersection_size = F.array_size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.array_size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return the positions of matching anchors as sorted structs of ``left`` and ``right``.

    All anchors in a shared passage have the same offset between the texts. A repeated anchor is
    matched once, pairing its last position on the left with its first on the right.
    """

    def tag_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda a: F.struct(
                a["hash"].alias("hash"),
                F.lit(side).alias("side"),
                a["position"].alias("at"),
            ),
        )

    def match_pair(current: Column, following: Column) -> Column:
        is_match = (current["hash"] == following["hash"]) & (
            current["side"] < following["side"]
        )
        return F.when(
            is_match,
            F.struct(current["at"].alias("left"), following["at"].alias("right")),
        )

    merged = F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1)))
    pairs = _evaluate_once(
        merged,
        lambda arr: F.transform(arr, lambda a, i: match_pair(a, F.get(arr, i + 1))),
    )
    return F.sort_array(F.array_compact(pairs))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _extract_syncmers(
    docs: DataFrame, passthrough_cols: list[Column], k: int, s: int
) -> DataFrame:
    """Return ``position``, ``hash`` and text ``data`` for each syncmer and each whole text.

    Positions are exploded into rows because Spark compiles filters but interprets array functions.
    The s-mers are split into blocks of half a k-mer, so every k-mer covers a full block. Its first
    or last s-mer must not exceed that block's minimum, which prunes most k-mers in one comparison.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must lie between 0 and k.")

    def hash_smers(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(data) - (s - 1), F.lit(1)))
        return F.transform(starts, lambda start: F.hash(F.substring(data, start, s)))

    utf8 = F.coalesce("text", F.lit("")).cast("binary")
    hashed = docs.select(
        *passthrough_cols,
        utf8.alias("data"),
        _evaluate_once(utf8, hash_smers).alias("smers"),
    )

    data, smers, block, pos = map(F.col, ("data", "smers", "block", "position"))
    smers_per_kmer = k - s + 1
    block_size = smers_per_kmer // 2
    last_pos = F.greatest(F.length(data) - k, F.lit(_WHOLE_TEXT_POSITION))
    block_starts = F.sequence(
        F.lit(0), F.greatest(last_pos + (block_size - 1), F.lit(0)), F.lit(block_size)
    )
    first_pos = F.when(block == 0, _WHOLE_TEXT_POSITION).otherwise(
        block - (block_size - 1)
    )
    edge_min = F.least(F.get(smers, pos), F.get(smers, pos + (smers_per_kmer - 1)))
    is_closed = (edge_min <= F.col("floor")) & (
        edge_min == F.array_min(F.slice(smers, pos + 1, smers_per_kmer))
    )
    content = F.when(pos == _WHOLE_TEXT_POSITION, data).otherwise(
        F.substring(data, pos + 1, k)
    )
    return (
        hashed.withColumn("block", F.explode(block_starts))
        # Generator output is never inlined, so the minimum is computed once per block.
        .withColumn(
            "floor",
            F.explode(F.array(F.array_min(F.slice(smers, block + 1, block_size)))),
        )
        .withColumn(
            "position", F.explode(F.sequence(first_pos, F.least(block, last_pos)))
        )
        .filter(F.when(pos == _WHOLE_TEXT_POSITION, True).otherwise(is_closed))
        .withColumn("hash", F.xxhash64(content))
    )
