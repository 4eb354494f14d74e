"""Shared training utilities: fold assignment, bounded sampling of labelled rows and an optimiser."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the ``text`` and ``label`` for at most ``max_documents`` ids, sampled by hash.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Nulls are ignored, and conflicting labels
    resolve to 1. The sampled ids are broadcast to avoid shuffling the corpus.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.isnotnull("label"))
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Adam:
    """Adam optimiser with per-weight step sizes (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one descent step using ``gradient``."""
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-8)
