"""Exact Jaccard similarity join on word shingles, using signature trees.

Documents with the same shingle set are treated as one text, keyed by the set's digest. Texts that
share a bucket signature (see ``shingles``), directly or transitively, form a neighbourhood. Links
(similar pairs) never cross neighbourhoods, and most texts have no neighbours, so only the rest are
re-read and loaded into signature trees (see ``tree_join``). As a corpus grows, common passages
chain unrelated texts into ever larger neighbourhoods, so large ones are split into overlapping
sub-neighbourhoods ("circles"), each centred on one group of linked texts. Shingles are compared by
64-bit hash.

Null texts and texts without words match nothing. The threshold is inclusive. Rows that share an id
are treated as separate documents, and null ids sort last.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import arrays
from vitrine.llm.corpus import (
    IDENTITY_COLUMNS,
    flat_map_texts,
    identity_columns,
    map_texts,
    join_annotations,
)
from vitrine.llm.shingles import bucket_signatures, shingle_sets
from vitrine.llm.tree_join import TreeJoin
from vitrine.operators.components import connected_components
from vitrine.operators.partitioning import broadcast_or_salted_join, salted_join
from vitrine.storage import materialize

# Bytes of text per batch when combining signatures map-side, before the shuffle.
_COMBINED_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Similarity:
    """Settings that link texts whose ``words``-word shingle sets have Jaccard >= ``threshold``."""

    words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**18

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and a threshold above 0, up to 1."
            )

    @property
    def join(self) -> TreeJoin:
        """The configured tree join, using a rational threshold so that comparisons are exact."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return TreeJoin(self.words, ratio, self.block_shingles)


def similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``.
    """
    grouped = _assign_profile_groups(docs, similarity.join)
    return broadcast_or_salted_join(
        grouped, _duplicate_components(grouped, F.col("doc_id")), ["group"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per component, preserving all columns."""
    grouped = _assign_profile_groups(docs, similarity.join)
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *IDENTITY_COLUMNS)
    duplicates = broadcast_or_salted_join(
        grouped, _duplicate_components(grouped, sort_key), ["group"]
    )
    keep_flags = duplicates.groupBy(
        *IDENTITY_COLUMNS, (sort_key == F.col("least")).alias("stays")
    ).count()
    # Unflagged rows pass through unchanged. A retained row only needs a flag if it is repeated.
    flagged = join_annotations(
        docs, materialize(keep_flags.filter(~F.col("stays") | (F.col("count") > 1)))
    )
    representative = F.min_by("doc", F.col("doc").cast("string")).alias("doc")
    deduplicated = (
        flagged.filter("stays").groupBy(*IDENTITY_COLUMNS).agg(representative)
    )
    return (
        flagged.filter(F.isnull("stays"))
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping from documents to text digests.

    Each pair has two digests, ``a`` and ``b``, and the sizes of their shingle intersection
    (``shared``) and union (``either``). The second DataFrame maps each ``doc_id`` to its
    ``digest``, which is null if the text has no words.
    """
    join = similarity.join
    profiles = _build_profiles(docs, join.width)
    layout = join.lay_out(
        _split_neighbourhoods(_select_candidates(docs, profiles, join), join)
    )
    ordered_pair = {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    links = join.links(layout, spanning=False).withColumns(ordered_pair).distinct()
    return links, profiles.select("doc_id", "digest")


def _duplicate_components(grouped: DataFrame, sort_key: Column) -> DataFrame:
    """Return multi-row groups with their row count (``rows``) and minimum sort key (``least``)."""
    groups = grouped.filter(F.isnotnull("group")).groupBy("group")
    components = groups.agg(F.min(sort_key).alias("least"), F.count("*").alias("rows"))
    return materialize(components.filter(F.col("rows") > 1))


def _assign_profile_groups(docs: DataFrame, join: TreeJoin) -> DataFrame:
    """Build document profiles with a ``group`` column identifying their connected component."""
    profiles = _build_profiles(docs, join.width)
    grouped = profiles.withColumn("group", F.col("digest"))
    for mapping in _build_merge_mappings(
        _select_candidates(docs, profiles, join), join
    ):
        grouped = _relabel_groups(grouped, mapping)
    return grouped


def _build_merge_mappings(
    members: DataFrame, join: TreeJoin, in_circles: bool = False
) -> list[DataFrame]:
    """Return mappings that, applied in order, resolve each member's group to its final component.

    Adjacent blocks are linked first. This resolves all but the largest neighbourhoods and merges
    each large cluster of near-duplicates into one group, whose node pairs later steps can skip. The
    rest is split into sub-neighbourhoods and processed again with ``in_circles`` set. Only those
    that are still large need the full tree traversal.
    """
    layout = join.lay_out(members)
    adjacent_components = connected_components(join.adjacent_links(layout))
    unresolved = layout.filter(F.col("last_block") > 1).drop(
        "crowd", "block", "last_block"
    )
    if unresolved.isEmpty():
        return [adjacent_components]
    regrouped = _mark_large_groups(
        _relabel_groups(unresolved, adjacent_components), join.block_shingles
    )
    if in_circles:
        return [
            adjacent_components,
            connected_components(join.links(join.lay_out(regrouped), spanning=True)),
        ]
    return [
        adjacent_components,
        *_build_merge_mappings(
            _split_neighbourhoods(regrouped, join), join, in_circles=True
        ),
    ]


def _build_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``handle`` (64-bit hash) of each row's shingle set.

    The result also includes ``doc_id`` and ``IDENTITY_COLUMNS``.
    """

    def profile_batch(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, width)
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
            "handle": _hash_sets(sets).view(np.int64),
        }

    profile = map_texts(
        profile_batch, "size long, digest binary, handle long", F.col("text")
    )
    profiled = docs.select("doc_id", *identity_columns(), profile.alias("profile"))
    return materialize(profiled.select("doc_id", *IDENTITY_COLUMNS, "profile.*"))


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Hash each set to 64 bits. A collision only merges neighbourhoods, so no links are lost."""
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
    )


def _select_candidates(
    docs: DataFrame, profiles: DataFrame, join: TreeJoin
) -> DataFrame:
    """Select one row and its text per shingle set with neighbours, each in a singleton group."""
    neighbourhoods = connected_components(
        _signature_edges(docs, join.width, join.threshold)
    )
    candidates = broadcast_or_salted_join(
        profiles, neighbourhoods.toDF("handle", "neighbourhood"), ["handle"]
    )
    set_columns = ["neighbourhood", "digest", "size"]
    representatives = candidates.groupBy(*set_columns).agg(
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("row")
    )
    lookup = materialize(representatives.select(*set_columns, "row.*"))
    members = broadcast_or_salted_join(
        docs.select(*identity_columns(), "text"), lookup, IDENTITY_COLUMNS
    ).select(*set_columns, "text")
    singleton_columns = {"group": F.col("digest"), "crowd": F.lit(b"")}
    return materialize(members.distinct()).withColumns(singleton_columns)


def _signature_edges(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build edges between set hashes that connect all sets sharing a signature.

    Each batch emits a signature once, with the minimum hash of the sets that have it. Every other
    such set is connected to that one through a synthetic signature unique to the pair.
    """

    def compute_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = shingle_sets(texts, width)
        row_indices, signatures = bucket_signatures(sets, threshold)
        return signatures, _hash_sets(sets)[row_indices]

    def combine_signatures(texts: pa.Array) -> dict:
        parts = [compute_signatures(texts[part]) for part in arrays.iter_slices(texts)]
        signatures, set_hashes = map(np.concatenate, zip(*parts))
        order = np.argsort(signatures)
        signatures = signatures[order]
        set_hashes = set_hashes[order]
        starts = arrays.run_starts(signatures)
        min_hashes = np.minimum.reduceat(set_hashes, starts)
        row_min_hashes = np.repeat(min_hashes, np.diff(starts, append=len(set_hashes)))
        pairs = np.column_stack((row_min_hashes, set_hashes))[
            row_min_hashes != set_hashes
        ]
        pair_signatures, unique_indices = np.unique(
            arrays.splitmix64(pairs[:, 0]) ^ pairs[:, 1], return_index=True
        )
        return {
            "signature": np.append(signatures[starts], pair_signatures.repeat(2)).view(
                np.int64
            ),
            "a": np.append(min_hashes, pairs[unique_indices]).view(np.int64),
        }

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.iter_slices(batch["text"], _COMBINED_BYTES):
                yield pa.record_batch(combine_signatures(batch["text"][part]))

    texts = docs.select(F.col("text").cast("string"))
    signature_rows = texts.mapInArrow(combine_batches, "signature long, a long")
    edges = signature_rows.select(
        "a", F.min("a").over(Window.partitionBy("signature")).alias("b")
    )
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _split_neighbourhoods(members: DataFrame, join: TreeJoin) -> DataFrame:
    """Assign members to overlapping sub-neighbourhoods so each candidate pair shares at least one.

    A signature shared by several groups is assigned to the sub-neighbourhood of the first-ranked
    group, and each member is replicated to the sub-neighbourhoods of its signatures. Each one thus
    contains only a group's direct neighbours, not transitive ones. Large groups rank first to limit
    replication of their many members.
    """
    width, threshold = join.width, join.threshold

    def compute_signatures(texts: pa.Array) -> dict:
        row_indices, signatures = bucket_signatures(
            shingle_sets(texts, width), threshold
        )
        return {"row": row_indices, "signature": signatures.view(np.int64)}

    group_hash = F.shiftrightunsigned(F.xxhash64("group"), 1)
    rank = (
        F.when(F.col("crowd") == F.lit(b""), group_hash)
        .otherwise(-group_hash)
        .alias("rank")
    )
    ranked = members.select("digest", rank, "text")
    signature_rows = materialize(
        flat_map_texts(ranked, compute_signatures, "signature long")
    )
    shared_signatures = materialize(
        signature_rows.groupBy("signature")
        .agg(
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
            F.count("*").alias("uses"),
        )
        .filter(F.col("first") < F.col("last"))
        .drop("last")
    )
    matched = salted_join(signature_rows, shared_signatures, ["signature"], size="uses")
    assignments = matched.select(
        "digest", F.col("first").alias("neighbourhood")
    ).distinct()
    return broadcast_or_salted_join(
        members.drop("neighbourhood"), materialize(assignments), ["digest"]
    )


def _relabel_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``group`` with its component, if it has one."""
    joined = broadcast_or_salted_join(
        df, components.toDF("group", "component"), ["group"], "left"
    )
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _mark_large_groups(members: DataFrame, block_shingles: int) -> DataFrame:
    """Set ``crowd`` to the member's group if it exceeds ``block_shingles``, else to empty bytes."""
    group_keys = ["neighbourhood", "group"]
    group_sizes = members.groupBy(*group_keys).agg(F.sum("size").alias("load"))
    large_groups = group_sizes.filter(F.col("load") > block_shingles)
    markers = large_groups.select(*group_keys, F.col("group").alias("crowd"))
    joined = broadcast_or_salted_join(members, materialize(markers), group_keys, "left")
    return materialize(joined.withColumn("crowd", F.coalesce("crowd", F.lit(b""))))
