"""Nearest neighbour search by cosine similarity, with cluster-based pruning.

Each vector is assigned to its nearest pivot and first compared within that cluster. It then probes
only the clusters whose boundary with its own is closer than its best match so far. Large clusters
are hash-partitioned into blocks to bound the size of the matrices each task multiplies. The result
is exact up to the tolerance; pruning effectiveness depends on how well the vectors cluster.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.storage import materialize

TOLERANCE = 5e-5
VECTORS_PER_BLOCK = 20_000

_MAX_CLUSTERS = 1_000
_PROBE_BATCH_SIZE = 512


def nearest_neighbours(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    tolerance: float = TOLERANCE,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Add the key of each row's ``nearest`` neighbour and their cosine ``similarity``.

    Both are null if there is no other row. The similarity is within ``tolerance`` of the true
    maximum. All vectors must be non-zero.
    """
    vectors_df = df.select(
        F.col(key_col).alias("key"), F.col(vector_col).alias("vector")
    )
    num_clusters = min(_MAX_CLUSTERS, math.ceil(vectors_df.count() ** (1 / 3)))
    sampled_rows = vectors_df.orderBy(F.xxhash64("key")).take(num_clusters)
    pivots = np.array([row.vector / np.linalg.norm(row.vector) for row in sampled_rows])

    clustered_df = materialize(
        vectors_df.select(
            "*", F.inline(F.array(_make_cluster_assigner(pivots)("vector")))
        )
    )
    block_counts_df = clustered_df.groupBy("cluster").agg(
        F.ceil(F.count("*") / vectors_per_block).alias("blocks")
    )
    members_df = clustered_df.drop("borders")
    local_nearest_df = materialize(
        _select_nearest(
            _search_clusters(members_df, members_df, block_counts_df, vectors_per_block)
        )
    )

    search_radius = F.sqrt(
        F.greatest(2 - 2 * (F.nvl("similarity", F.lit(-2)) + tolerance), F.lit(0))
    )
    probes_df = (
        clustered_df.join(local_nearest_df, "key", "left")
        .select("*", F.posexplode("borders").alias("other", "border"))
        .where((F.col("other") != F.col("cluster")) & (F.col("border") < search_radius))
        .select("key", "vector", F.col("other").alias("cluster"))
    )
    nearest_df = _select_nearest(
        local_nearest_df.union(
            _search_clusters(probes_df, members_df, block_counts_df, vectors_per_block)
        )
    )
    joined_df = df.join(nearest_df.withColumnRenamed("key", key_col), key_col, "left")
    return joined_df.select(*df.columns, "nearest", "similarity")


def _make_cluster_assigner(pivots: np.ndarray):
    """Build a UDF returning a vector's ``cluster`` and its distance to each cluster boundary."""

    @F.pandas_udf("cluster int, borders array<double>")
    def assign_clusters(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            matrix = np.stack(vectors)
            similarities = (
                matrix @ pivots.T / np.linalg.norm(matrix, axis=1, keepdims=True)
            )
            cluster_ids = similarities.argmax(axis=1)
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[cluster_ids] @ pivots.T, 1e-12)
            )
            boundary_distances = (
                similarities.max(axis=1, keepdims=True) - similarities
            ) / pivot_distances
            yield pd.DataFrame(
                {"cluster": cluster_ids, "borders": list(boundary_distances)}
            )

    return assign_clusters


def _search_clusters(
    probes_df: DataFrame,
    members_df: DataFrame,
    block_counts_df: DataFrame,
    block_size: int,
) -> DataFrame:
    """Find each probe's nearest neighbour in every block of the probe's ``cluster``."""

    def search_block(
        probes_pdf: pd.DataFrame, members_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if probes_pdf.empty or members_pdf.empty:
            return pd.DataFrame()
        members_pdf = members_pdf.sort_values("key", ignore_index=True)
        left, right = (np.stack(pdf["vector"]) for pdf in (probes_pdf, members_pdf))
        left, right = (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for matrix in (left, right)
        )
        self_indices = pd.Index(members_pdf["key"]).get_indexer(probes_pdf["key"])
        best_indices = np.zeros(len(left), int)
        best_scores = np.zeros(len(left))
        for start in range(0, len(left), _PROBE_BATCH_SIZE):
            chunk = slice(start, start + _PROBE_BATCH_SIZE)
            scores = left[chunk] @ right.T
            scores[self_indices[chunk, None] == np.arange(len(right))] = -np.inf
            best_indices[chunk], best_scores[chunk] = scores.argmax(axis=1), scores.max(
                axis=1
            )
        nearest_keys = members_pdf["key"].to_numpy()[best_indices]
        return probes_pdf[["key"]].assign(nearest=nearest_keys, similarity=best_scores)[
            np.isfinite(best_scores)
        ]

    batch_counts_df = probes_df.groupBy("cluster").agg(
        F.ceil(F.count("*") / block_size).alias("batches")
    )
    grid_df = F.broadcast(materialize(block_counts_df.join(batch_counts_df, "cluster")))

    def group_by_tile(df: DataFrame, split_col: str, replicate_col: str):
        tiled_df = df.join(grid_df, "cluster").select(
            *(F.col(name).alias(name) for name in ("key", "vector", "cluster")),
            F.pmod(F.xxhash64("key"), F.col(split_col)).alias(split_col),
            F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1)).alias(
                replicate_col
            ),
        )
        return tiled_df.groupBy("cluster", "batches", "blocks")

    key_type = probes_df.schema["key"].dataType.simpleString()
    tiles = group_by_tile(probes_df, "batches", "blocks").cogroup(
        group_by_tile(members_df, "blocks", "batches")
    )
    return tiles.applyInPandas(
        search_block, f"key {key_type}, nearest {key_type}, similarity double"
    )


def _select_nearest(candidates_df: DataFrame) -> DataFrame:
    best_df = candidates_df.groupBy("key").agg(
        F.max(F.struct("similarity", "nearest")).alias("best")
    )
    return best_df.select("key", "best.nearest", "best.similarity")
