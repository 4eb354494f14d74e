"""Clustering of tokens into classes by context similarity, following Schütze (1995).

Tokens are identified by 0-based frequency rank. The most frequent are the *context tokens*, and a
token's profile counts how often each of them occurs immediately before and immediately after it.
"""

import numpy as np

from vitrine.llm import arrays

# The last context token also represents all less frequent tokens.
NUM_CONTEXT_TOKENS = 64
PROFILE_WIDTH = 2 * NUM_CONTEXT_TOKENS

_REFINEMENT_ITERATIONS = 15


def profile_indices(
    ranks: np.ndarray, lengths: np.ndarray, profiled: int
) -> np.ndarray:
    """Return each bigram's flat indices into the profile matrix of the top ``profiled`` tokens."""
    right_positions = np.flatnonzero(arrays.positions_in_run(lengths) > 0)
    left = ranks[right_positions - 1]
    right = ranks[right_positions]
    indices = np.concatenate(
        (
            right * PROFILE_WIDTH + np.minimum(left, NUM_CONTEXT_TOKENS - 1),
            left * PROFILE_WIDTH
            + np.minimum(right, NUM_CONTEXT_TOKENS - 1)
            + NUM_CONTEXT_TOKENS,
        )
    )
    return indices[indices < profiled * PROFILE_WIDTH]


def cluster_profiles(profiles: np.ndarray, num_classes: int) -> np.ndarray:
    """Return each profile's class ID, numbered consecutively from 0. Ties go to the lower ID.

    Classes are initialised from the most frequent tokens. Each iteration reassigns every token to
    the class whose summed profile gives the token's profile the highest likelihood.
    """
    if not len(profiles):
        return np.zeros(0, int)
    class_sums = profiles[:num_classes]
    for _ in range(_REFINEMENT_ITERATIONS):
        probs = (class_sums + 0.5) / (class_sums + 0.5).sum(axis=1, keepdims=True)
        _, assignments = np.unique(
            (profiles @ np.log(probs).T).argmax(axis=1), return_inverse=True
        )
        class_sums = np.column_stack(
            [np.bincount(assignments, column) for column in profiles.T]
        )
    return assignments
