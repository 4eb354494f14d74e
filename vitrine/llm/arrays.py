"""Texts as NumPy arrays inside a task: their bytes, words and hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds the arrays made from them.
SLICE_BYTES = 2**19


def build_byte_class_table(*members: bytes) -> np.ndarray:
    """A table that gives the bytes of the n-th argument class n, from 1, and all others 0."""
    table = np.zeros(256, np.uint8)
    for number, member in enumerate(members, 1):
        table[list(member)] = number
    return table


_NON_WHITESPACE = bytes(b for b in range(256) if not bytes([b]).isspace())
_ALPHANUMERIC = bytes(b for b in range(256) if b > 127 or bytes([b]).isalnum())

# Ways to cut a text. A token is a run of bytes of one class other than 0.
NON_WHITESPACE_CLASSES = build_byte_class_table(_NON_WHITESPACE)
WORD_CLASSES = build_byte_class_table(_ALPHANUMERIC)
WORD_AND_PUNCTUATION_CLASSES = build_byte_class_table(_NON_WHITESPACE, _ALPHANUMERIC)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each of at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    starts = run_starts(counts_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_run(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, its place in its run, from 0."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new.nonzero()[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit values that mixes all their bits."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, read eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def piece(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        surplus_bits = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        return splitmix64(
            splitmix64(eights[at] << surplus_bits) + left.astype(np.uint64)
        )

    lengths = ends - starts
    hashes = piece(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    span = np.repeat(longer, counts)
    skipped = 8 * (positions_in_run(counts) + 1)
    np.add.at(hashes, span, piece(starts[span] + skipped, lengths[span] - skipped))
    return hashes


@dataclass(frozen=True)
class Tokens:
    """The tokens of several texts, in order: their hashes and starts, and each text's count."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def slots(self, bits: int) -> np.ndarray:
        """Each token's place in a hashed vocabulary of ``2**bits`` slots."""
        return (self.hashes >> np.uint64(64 - bits)).astype(np.int32)


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of several texts, end to end, and the offsets between them."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """A view of Arrow strings. Null texts are empty."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def tokens(self, classes: np.ndarray) -> Tokens:
        """Cut the texts by a table of ``byte_classes``."""
        kinds = classes.take(self.data)
        is_edge = np.ones(len(kinds) + 1, bool)
        is_edge[1:-1] = kinds[1:] != kinds[:-1]
        is_edge[self.offsets] = True
        edges = np.flatnonzero(is_edge)
        wanted = np.flatnonzero(kinds[edges[:-1]] != 0)
        starts, ends = edges[wanted], edges[wanted + 1]
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Tokens(hash_spans(self.data, starts, ends), starts, counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as Arrow lists."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), pa.array(values)
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of Arrow lists, end to end, and each list's length."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(int)
