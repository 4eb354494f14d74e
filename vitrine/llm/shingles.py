"""Word shingle sets, and signatures that are guaranteed to collide for similar sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm import arrays
from vitrine.llm.arrays import Texts

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """
    return [
        shingles
        for batch in arrays.iter_slices(texts)
        for shingles in _shingle_slice(texts[batch], width)
    ]


def _shingle_slice(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Texts.of(pc.ascii_lower(texts)).tokens(arrays.NON_WHITESPACE_CLASSES)
    pad_indices = np.repeat(np.cumsum(words.counts), width)
    padded = np.insert(words.hashes, pad_indices, 0)
    hashes = padded.copy()
    for offset in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes[:-offset] += padded[offset:]
    hashes = arrays.splitmix64(hashes)

    starts = arrays.counts_to_offsets(words.counts + width)[:-1]
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[arrays.run_starts(shingles)] for shingles in sorted_shingles]


def bucket_signatures(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return set indices and signatures. Any two sets that meet ``threshold`` share a signature.

    Such sets differ in at most d shingles. If shingles are hashed into more than d buckets, then
    among any d + 1 buckets, selected in a content-dependent order, there is one on which the sets
    match (Arasu et al., 2006). The largest buckets are used because unrelated sets collide on them
    least often, even if they share some lines. The bucket count is fixed per power-of-two size
    class, so a set gets signatures for its own class and any lower ones that may hold a similar set.
    """

    def max_differences(size: int) -> int:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    set_indices = [np.zeros(0, int)]
    signatures = [np.zeros(0, np.uint64)]
    for set_index, shingles in enumerate(sets):
        size = len(shingles)
        min_match_size = max(1, -(-size * threshold.numerator // threshold.denominator))
        for size_class in range(min_match_size.bit_length(), size.bit_length() + 1):
            max_size = 2**size_class - 1
            num_buckets = max_differences(max_size) * 9 // 8 + 1
            bucket_ids = (shingles % num_buckets).view(np.int64)
            bucket_hashes = np.arange(
                size_class << 40, (size_class << 40) + num_buckets, dtype=np.uint64
            )
            np.add.at(bucket_hashes, bucket_ids, shingles)
            largest_buckets = np.argsort(
                -np.bincount(bucket_ids, minlength=num_buckets), kind="stable"
            )
            signatures.append(
                bucket_hashes[
                    largest_buckets[: max_differences(min(size, max_size)) + 1]
                ]
            )
            set_indices.append(np.full(len(signatures[-1]), set_index))
    return np.concatenate(set_indices), np.concatenate(signatures)
