"""Latent semantic indexing of TF-IDF passages using a distributed randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import arrays
from vitrine.llm.arrays import Texts, Tokens
from vitrine.llm.corpus import (
    SPARSE_ENTRY_SCHEMA,
    to_sparse_entries,
    count_slots,
    sum_sparse_entries,
)

# Texts are searched with a sliding window that spans two strides and advances by one.
STRIDE_WORDS = 16
WINDOW_WORDS = 2 * STRIDE_WORDS

_SLOT_BITS = 20
_PADDING_SLOT = 2**_SLOT_BITS
_WINDOW_BATCH_SIZE = 1024


def tokenize_words(texts: pa.Array) -> Tokens:
    """Tokenize texts into lower-case words, dropping ASCII punctuation."""
    return Texts.of(pc.utf8_lower(texts)).tokens(arrays.WORD_CLASSES)


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed vocabulary slot, treating strides as documents."""

    def extract_slots(texts: pa.Array) -> np.ndarray:
        strides, _ = _build_stride_slots(tokenize_words(texts))
        return np.append(
            strides[strides != _PADDING_SLOT], np.full(len(strides), _PADDING_SLOT)
        )

    counts = count_slots(docs, extract_slots, _PADDING_SLOT + 1)
    idf = np.log((counts[_PADDING_SLOT] + 1) / (counts[:_PADDING_SLOT] + 1)) + 1
    return np.append(idf, 0).astype(np.float32)


@dataclass(frozen=True)
class LatentIndex:
    """An index of passages projected onto their leading singular vectors.

    ``terms`` has one IDF-weighted row for each of the ``slots`` used by the passages. Each row of
    ``passages`` is rescaled to compensate for SVD truncation, so that its dot product with a window
    vector estimates their TF-IDF cosine similarity at any rank.
    """

    idf: np.ndarray
    slots: np.ndarray
    terms: np.ndarray
    passages: np.ndarray

    def search(self, words: Tokens, min_cosines: np.ndarray) -> Iterator[tuple]:
        """Yield (row, window start, passage, cosine) for windows meeting a passage's threshold."""
        strides, counts = _build_stride_slots(words)
        rows = arrays.run_ids(counts)
        positions = arrays.positions_in_run(counts)
        slot_to_term = np.full(_PADDING_SLOT + 1, len(self.slots), np.int32)
        slot_to_term[self.slots] = np.arange(len(self.slots))
        terms = np.vstack((self.terms, np.zeros_like(self.terms[:1])))
        squared_norms = np.square(self.idf[strides]).sum(axis=1)

        window_starts = np.flatnonzero(positions[1:] > 0)
        for offset in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            batch_starts = window_starts[offset : offset + _WINDOW_BATCH_SIZE]
            term_ids = slot_to_term[strides[batch_starts[0] : batch_starts[-1] + 2]]
            vectors = np.zeros((len(term_ids), terms.shape[1]), np.float32)
            for column in term_ids.T:
                vectors += terms.take(column, axis=0)
            windows = (vectors[:-1] + vectors[1:])[batch_starts - batch_starts[0]]
            windows /= np.sqrt(
                squared_norms[batch_starts] + squared_norms[batch_starts + 1]
            )[:, None]
            cosines = windows @ self.passages.T
            for window, passage in zip(*np.nonzero(cosines >= min_cosines)):
                start = positions[batch_starts[window]] * STRIDE_WORDS
                yield rows[batch_starts[window]], start, passage, min(
                    1.0, cosines[window, passage].item()
                )


def build_index(
    passages: DataFrame,
    collected_words: pa.ChunkedArray,
    idf: np.ndarray,
    rank: int,
    seed: int = 0,
) -> LatentIndex:
    """Index the ``words`` column of ``passages``, in the row order of ``collected_words``."""
    slot = F.shiftrightunsigned("word", 64 - _SLOT_BITS).alias("slot")
    used_slots = (
        passages.select(F.explode("words").alias("word")).select(slot).distinct()
    )
    slots = np.sort(used_slots.toArrow()["slot"].to_numpy())
    basis = right_singular_vectors(passages, slots, idf[slots], rank, seed)[1]
    latent = _Matrix.of(collected_words, slots, idf[slots]).times(basis)
    latent /= np.maximum(np.square(latent).sum(axis=1, keepdims=True), 1e-6)
    terms = basis * idf[slots, None]
    return LatentIndex(idf, slots, terms.astype(np.float32), latent.astype(np.float32))


def right_singular_vectors(
    passages: DataFrame,
    slots: np.ndarray,
    idf: np.ndarray,
    rank: int,
    seed: int,
    passes: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading singular values and term vectors of the passages' TF-IDF matrix A.

    Following Halko, Martinsson and Tropp (2011), a random basis is multiplied by A'A and
    orthonormalised ``passes`` times. Each task multiplies by its own rows of A, and only the sums
    (one row per term) are collected to the driver.
    """

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        def multiply_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tfidf = _Matrix.of(batch["words"], slots, idf)
                yield to_sparse_entries(tfidf.transposed().times(tfidf.times(basis)))

        products = passages.select("words").mapInArrow(
            multiply_batches, SPARSE_ENTRY_SCHEMA
        )
        return sum_sparse_entries(products, basis.size).reshape(basis.shape)

    basis = np.random.default_rng(seed).normal(
        size=(len(slots), min(rank + 10, len(slots)))
    )
    for _ in range(passes):
        basis = np.linalg.qr(multiply_by_gram(basis))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    top_indices = np.flatnonzero(eigenvalues > 1e-9)[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


@dataclass(frozen=True)
class _Matrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, words: pa.Array, slots: np.ndarray, idf: np.ndarray) -> "_Matrix":
        """Build L2-normalised TF-IDF rows from lists of word hashes, with binary term frequency."""
        hashes, counts = arrays.flatten_lists(words)
        column = np.searchsorted(slots, (hashes >> (64 - _SLOT_BITS)) % _PADDING_SLOT)
        row, column = np.divmod(
            np.unique(arrays.run_ids(counts) * len(slots) + column), len(slots)
        )
        values = idf[column] / np.sqrt(np.bincount(row, np.square(idf[column])))[row]
        return cls(row, column, values, (len(counts), len(slots)))

    def transposed(self) -> "_Matrix":
        return _Matrix(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, dense: np.ndarray) -> np.ndarray:
        products = (self.values * column[self.columns] for column in dense.T)
        return np.column_stack(
            [np.bincount(self.rows, p, self.shape[0]) for p in products]
        )


def _build_stride_slots(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded row of distinct slots per stride, and the stride count per text.

    Any text with words is padded to at least two strides, so it has at least one window.
    """
    counts = np.where(
        words.counts > 0, np.maximum(-(-words.counts // STRIDE_WORDS), 2), 0
    )
    pad_positions = np.repeat(
        np.cumsum(words.counts), counts * STRIDE_WORDS - words.counts
    )
    strides = np.insert(words.slots(_SLOT_BITS), pad_positions, _PADDING_SLOT).reshape(
        -1, STRIDE_WORDS
    )
    strides.sort(axis=1)
    strides[:, 1:][strides[:, 1:] == strides[:, :-1]] = _PADDING_SLOT
    return strides, counts
