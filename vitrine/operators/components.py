"""Connected components using per-partition union-find and iterative graph contraction.

In each iteration, every task finds the components of its own edges and picks a pseudorandom root
for each. A node seen by several tasks links their roots, and those links form the contracted graph
for the next iteration. The algorithm stops when no edges remain.
"""

import math
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.partitioning import broadcast_or_salted_join
from vitrine.storage import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Nodes with only self-loops are omitted. The first
    iteration uses the input partitioning; ``edges_per_task`` sizes the partitions of later ones.
    """
    edges_df = edges_df.filter(F.col("a") != F.col("b")).select("a", "b")
    root_mappings = []
    while True:
        # A node has at most one root per task, regardless of its degree.
        roots_by_node = _find_local_roots(edges_df, seed=len(root_mappings)).groupBy(
            "node"
        )
        roots_df = materialize(roots_by_node.agg(F.collect_set("root").alias("roots")))
        root_mappings.append(
            roots_df.select("node", F.array_min("roots").alias("component"))
        )
        root_edges_df = roots_df.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        )
        edges_df = materialize(
            root_edges_df.filter(F.col("a") != F.col("b")).distinct()
        )
        if not (edge_count := edges_df.count()):
            break
        edges_df = edges_df.repartition(math.ceil(edge_count / edges_per_task))

    components_df = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        joined_df = broadcast_or_salted_join(
            mapping_df, components_df.toDF("component", "merged"), ["component"], "left"
        )
        components_df = materialize(
            joined_df.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return components_df


def _find_local_roots(edges_df: DataFrame, seed: int) -> DataFrame:
    def run_union_find(batches):
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        def get_priority(node):
            return hash((zlib.crc32(repr(node).encode()), seed)), node

        node_type = None
        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                if (a := find_root(a)) != (b := find_root(b)):
                    parents[a] = parents[b] = min(a, b, key=get_priority)
        if parents:
            columns = {
                "node": list(parents),
                "root": [find_root(node) for node in parents],
            }
            yield pa.record_batch(
                {name: pa.array(v, node_type) for name, v in columns.items()}
            )

    node_sql_type = edges_df.schema["a"].dataType.simpleString()
    return edges_df.mapInArrow(
        run_union_find, f"node {node_sql_type}, root {node_sql_type}"
    )
