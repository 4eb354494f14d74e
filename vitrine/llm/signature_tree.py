"""Signature trees and dual-tree traversal for finding similar sets within one task.

Each leaf stores one set as a token bitmap. An internal node stores the OR of its children's bitmaps
and the range of their sizes. A pair of nodes gives an upper bound on the overlap of any sets below
them: the number of shared bits, plus the tokens lost to bit collisions. Node pairs whose bound is
below the threshold are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from vitrine.llm import arrays

_FANOUT = 4
_MAX_BITS = 2**16
_BITS_PER_TOKEN = 32

# Node pairs tested per batch. Kept small so that early matches can prune later batches.
_PAIRS_PER_STEP = 512


def can_reach_threshold(threshold: Fraction, overlap, left_min_size, right_min_size):
    """Check if this overlap can meet ``threshold`` given minimum sizes; accepts arrays or columns."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        overlap * (denominator + numerator)
        >= (left_min_size + right_min_size) * numerator
    )


@dataclass(frozen=True)
class Nodes:
    """One tree level. ``hidden`` is the maximum number of tokens a set loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    @classmethod
    def leaves(
        cls,
        tokens: np.ndarray,
        set_indices: np.ndarray,
        sizes: np.ndarray,
        num_bits: int,
    ) -> "Nodes":
        """Build one leaf per entry in ``sizes``. ``set_indices`` maps each token to its set."""
        bitmaps = np.zeros((len(sizes), num_bits // 64), np.uint64)
        word, bit = np.divmod(tokens.astype(np.uint64) % num_bits, 64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            set_indices * (num_bits // 64) + word.view(np.int64),
            1 << bit,
        )
        popcounts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        return cls(
            bitmaps,
            sizes,
            sizes,
            np.bincount(set_indices, minlength=len(sizes)) - popcounts,
        )

    def parents(self, fanout: int) -> "Nodes":
        """Build the parent level, with one node per ``fanout`` children."""
        starts = np.arange(0, len(self.bitmaps), fanout)
        return Nodes(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the node pairs whose subtrees may contain similar sets."""
        shared_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=int
        )
        bitmap_bound = shared_bits + np.minimum(self.hidden[left], self.hidden[right])
        max_overlap = np.minimum(
            bitmap_bound, np.minimum(self.largest[left], self.largest[right])
        )
        return can_reach_threshold(
            threshold, max_overlap, self.smallest[left], self.smallest[right]
        )


def find_similar_pairs(
    sets: list[np.ndarray], groups: np.ndarray, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of similar non-empty ``sets`` from different ``groups``.

    With ``spanning``, each match merges its two groups, so only a spanning forest is emitted.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    # Near-duplicates have similar sizes and usually the same minimum hash, so they sort into one node.
    order = np.lexsort(
        (sizes, [tokens[0] for tokens in sets], np.floor(4 * np.log2(sizes)))
    )
    sets, sizes, groups = [sets[i] for i in order], sizes[order], groups[order]
    levels = [_build_leaf_nodes(sets, sizes)]
    while len(levels[-1].bitmaps) > _FANOUT:
        levels.append(levels[-1].parents(_FANOUT))

    stack = [(len(levels) - 1, *np.triu_indices(len(levels[-1].bitmaps)))]
    while stack:
        level, left, right = stack.pop()
        starts = np.arange(0, len(sets), _FANOUT**level)
        min_group = np.minimum.reduceat(groups, starts)
        max_group = np.maximum.reduceat(groups, starts)
        is_cross_group = (min_group[left] != max_group[right]) | (
            min_group[right] != max_group[left]
        )
        left = left[is_cross_group]
        right = right[is_cross_group]
        is_candidate = levels[level].may_link(left, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
        if level:
            child_batches = _iter_child_pairs(
                left, right, len(levels[level - 1].bitmaps)
            )
            stack += [(level - 1, *batch) for batch in child_batches]
            continue
        for a, b in zip(left.tolist(), right.tolist()):
            if groups[a] != groups[b]:
                overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if can_reach_threshold(threshold, overlap, sizes[a], sizes[b]):
                    yield order[a], order[b], overlap
                    if spanning:
                        groups[groups == groups[b]] = groups[a]


def _build_leaf_nodes(sets: list[np.ndarray], sizes: np.ndarray) -> Nodes:
    """Build the leaf bitmaps, skipping tokens unique to one set as they cannot add to an overlap."""
    _, inverse, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    token_ids = np.cumsum(frequencies > 1)
    is_shared = frequencies[inverse] > 1
    num_bits = (
        min(int(token_ids[-1]), _BITS_PER_TOKEN * int(sizes.max()), _MAX_BITS)
        // 64
        * 64
        + 64
    )
    return Nodes.leaves(
        token_ids[inverse[is_shared]], arrays.run_ids(sizes)[is_shared], sizes, num_bits
    )


def _iter_child_pairs(
    left: np.ndarray, right: np.ndarray, num_children: int
) -> Iterator[tuple]:
    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    left = left[:, None] * _FANOUT + left_offsets
    right = right[:, None] * _FANOUT + right_offsets
    is_valid = (left <= right) & (right < num_children)
    left, right = left[is_valid], right[is_valid]
    for start in range(0, len(left), _PAIRS_PER_STEP):
        yield left[start : start + _PAIRS_PER_STEP], right[
            start : start + _PAIRS_PER_STEP
        ]
