"""Traversal of the signature tree levels that span multiple tasks, using Spark joins.

The *members* of a neighbourhood are rows of ``neighbourhood``, ``digest``, ``size``, ``text`` and
``group``; no links are needed within a group. Members are partitioned by size into blocks of bounded
load, which form the leaves of a tree with one table per level. Each block pair not pruned by the
dual-tree traversal becomes one task, which continues the traversal down to individual sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import arrays
from vitrine.llm.shingles import shingle_sets
from vitrine.llm.signature_tree import Nodes, can_reach_threshold, find_similar_pairs
from vitrine.operators.partitioning import broadcast_or_salted_join
from vitrine.storage import materialize

_FANOUT = 16
_BITMAP_BITS = 2**16

# Each set counts as at least this many shingles, which bounds the number of sets per block.
_MIN_LOAD = 128

_LINK_SCHEMA = "a binary, b binary, shared long, either long"
_NODE_SCHEMA = (
    "neighbourhood long, node long, bitmap array<long>, smallest long, largest long, hidden long,"
    " first_group binary, last_group binary"
)


@dataclass(frozen=True)
class TreeJoin:
    """Similarity join on ``width``-word shingles; a task holds two blocks of ``block_shingles``."""

    width: int
    threshold: Fraction
    block_shingles: int

    def lay_out(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` and add the ``last_block`` of its neighbourhood.

        Members with the same ``crowd`` are contiguous. Those with the same crowd and size share one
        offset range and are placed within it by hash, so windows only process aggregated rows.
        """
        bucket_keys = ["neighbourhood", "crowd", "size"]
        full_window = Window.partitionBy("neighbourhood")
        preceding_window = full_window.orderBy("crowd", "size").rowsBetween(
            Window.unboundedPreceding, -1
        )
        load = F.sum(F.greatest("size", F.lit(_MIN_LOAD))).alias("load")
        bucket_ranges = (
            members.groupBy(*bucket_keys)
            .agg(load)
            .select(
                "*",
                F.zeroifnull(F.sum("load").over(preceding_window)).alias("offset"),
                _integer_divide(
                    F.sum("load").over(full_window) - 1, self.block_shingles
                ).alias("last_block"),
            )
        )
        position = F.col("offset") + F.pmod(F.xxhash64("digest"), "load")
        return broadcast_or_salted_join(
            members, materialize(bucket_ranges), bucket_keys
        ).select(
            *members.columns,
            _integer_divide(position, self.block_shingles).alias("block"),
            "last_block",
        )

    def adjacent_links(self, block_members: DataFrame) -> DataFrame:
        """Return links that connect all similar members in the same or adjacent blocks."""
        last_pair = F.greatest(F.col("last_block") - 1, F.lit(0))
        pairs = F.array(
            F.greatest(F.col("block") - 1, F.lit(0)), F.least("block", last_pair)
        )
        task_rows = block_members.withColumn("left", F.explode(F.array_distinct(pairs)))
        return self._links(
            task_rows.withColumn("right", F.col("left") + 1), spanning=True
        )

    def links(self, block_members: DataFrame, spanning: bool) -> DataFrame:
        """Return all links ``(a, b, shared, either)``.

        With ``spanning``, return only enough links to form the same connected components.
        """
        pairs = self._block_pairs(block_members)
        task_blocks = pairs.withColumn(
            "block", F.explode(F.array_distinct(F.array("left", "right")))
        )
        return self._links(
            broadcast_or_salted_join(
                block_members, task_blocks, ["neighbourhood", "block"]
            ),
            spanning,
        )

    def _links(self, task_rows: DataFrame, spanning: bool) -> DataFrame:
        width, threshold = self.width, self.threshold

        def find_links(key: tuple, members: pa.Table) -> pa.Table:
            # When listing all links, those within a block come from pairing the block with itself.
            group_col = "block" if key[1] != key[2] and not spanning else "group"
            group_codes = (
                members[group_col]
                .combine_chunks()
                .dictionary_encode()
                .indices.to_numpy()
            )
            sets = shingle_sets(members["text"].combine_chunks(), width)
            similar_pairs = list(
                find_similar_pairs(sets, group_codes, threshold, spanning)
            )
            a, b, overlaps = np.array(similar_pairs, np.int64).reshape(-1, 3).T
            group_ids = members["group"]
            sizes = members["size"].to_numpy()
            union_sizes = sizes[a] + sizes[b] - overlaps
            return pa.table(
                dict(
                    a=group_ids.take(a),
                    b=group_ids.take(b),
                    shared=overlaps,
                    either=union_sizes,
                )
            )

        task_keys = ["neighbourhood", "left", "right"]
        grouped = task_rows.select(
            *task_keys, "block", "group", "size", "text"
        ).groupBy(*task_keys)
        # Materialize so the next step reuses this Python worker instead of starting a second one.
        return materialize(grouped.applyInArrow(find_links, _LINK_SCHEMA))

    def _block_pairs(self, block_members: DataFrame) -> DataFrame:
        """Return the ``left`` and ``right`` block pairs that may link two different groups."""
        levels = [materialize(_build_block_nodes(block_members, self.width))]
        last_node = levels[0].agg(F.zeroifnull(F.max("node"))).first()[0]
        while last_node := last_node // _FANOUT:
            levels.append(materialize(_build_parent_nodes(levels[-1])))

        roots = dict.fromkeys(("left", "right"), F.lit(0).cast("long"))
        pairs = levels[-1].select("neighbourhood").distinct().withColumns(roots)
        for nodes in reversed(levels):
            for side, name in (("left", "a"), ("right", "b")):
                parent = _integer_divide(F.col("node"), _FANOUT).alias(side)
                children = nodes.select(
                    "neighbourhood", parent, F.struct("*").alias(name)
                )
                pairs = pairs.join(children, ["neighbourhood", side])
            a, b = F.col("a"), F.col("b")
            candidates = pairs.filter((a["node"] <= b["node"]) & self._may_link(a, b))
            pairs = materialize(
                candidates.select(
                    "neighbourhood", a["node"].alias("left"), b["node"].alias("right")
                )
            )
        return pairs

    def _may_link(self, a: Column, b: Column) -> Column:
        def min_field(name: str) -> Column:
            return F.least(a[name], b[name])

        def may_meet_threshold(overlap: Column) -> Column:
            return can_reach_threshold(
                self.threshold, overlap, a["smallest"], b["smallest"]
            )

        bit_counts = F.zip_with(
            a["bitmap"], b["bitmap"], lambda x, y: F.bit_count(x.bitwiseAND(y))
        )
        bitmap_bound = F.aggregate(
            bit_counts, min_field("hidden"), lambda acc, count: acc + count
        )
        spans_groups = (a["first_group"] != b["last_group"]) | (
            b["first_group"] != a["last_group"]
        )
        return (
            spans_groups
            & may_meet_threshold(min_field("largest"))
            & may_meet_threshold(bitmap_bound)
        )


def _build_block_nodes(block_members: DataFrame, width: int) -> DataFrame:
    def summarise_block(block: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"].combine_chunks(), width)
        sizes = block["size"].to_numpy()
        groups = block["group"].sort()
        leaves = Nodes.leaves(
            np.concatenate(sets), arrays.run_ids(sizes), sizes, _BITMAP_BITS
        )
        node = leaves.parents(len(sets))
        return pa.table(
            {
                "neighbourhood": block["neighbourhood"][:1],
                "node": block["block"][:1],
                "bitmap": list(node.bitmaps.view(np.int64)),
                "smallest": node.smallest,
                "largest": node.largest,
                "hidden": node.hidden,
                "first_group": groups[:1],
                "last_group": groups[-1:],
            }
        )

    blocks = block_members.select("neighbourhood", "block", "group", "size", "text")
    return blocks.groupBy("neighbourhood", "block").applyInArrow(
        summarise_block, _NODE_SCHEMA
    )


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    bitmap = F.aggregate(
        F.collect_list("bitmap"),
        F.array_repeat(F.lit(0).cast("long"), _BITMAP_BITS // 64),
        lambda acc, child: F.zip_with(acc, child, lambda x, y: x.bitwiseOR(y)),
    )
    return nodes.groupBy(
        "neighbourhood", _integer_divide(F.col("node"), _FANOUT).alias("node")
    ).agg(
        bitmap.alias("bitmap"),
        *(F.min(name).alias(name) for name in ("smallest", "first_group")),
        *(F.max(name).alias(name) for name in ("largest", "hidden", "last_group")),
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
