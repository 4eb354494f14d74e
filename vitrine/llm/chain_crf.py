"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the emission scores of all elements labelled 1, plus a
transition weight for each adjacent pair. Sequences are concatenated and processed as one batch.
"""

from dataclasses import dataclass

import numpy as np

from vitrine.llm.arrays import positions_in_run
from vitrine.llm.learning import Adam

# Clipping keeps potentials away from zero, so their products can be normalised without underflow.
_MAX_EMISSION_SCORE = 30.0


@dataclass(frozen=True)
class ChainCRF:
    """CRF parameters: one weight per feature, and ``transitions[previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given the sequence ``lengths``."""
        return forward_backward(features @ self.weights, self.transitions, lengths)[0]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each element's marginal probability of label 1 and the expected transition counts."""
    positions = positions_in_run(lengths)
    reverse_positions = np.repeat(lengths, lengths) - 1 - positions
    unary = np.exp(
        np.outer([-0.5, 0.5], emissions.clip(-_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE))
    )
    pairwise = np.exp(transitions)
    forward = _compute_forward_messages(unary, pairwise, positions)
    backward = _compute_forward_messages(
        unary[:, ::-1], pairwise.T, reverse_positions[::-1]
    )[:, ::-1]

    node_beliefs = forward * backward / unary
    edge_ends = np.flatnonzero(positions > 0)
    edge_beliefs = (
        forward[:, None, edge_ends - 1]
        * pairwise[:, :, None]
        * backward[None, :, edge_ends]
    )
    return node_beliefs[1] / node_beliefs.sum(axis=0), (
        edge_beliefs / edge_beliefs.sum(axis=(0, 1))
    ).sum(axis=2)


def _compute_forward_messages(
    unary: np.ndarray, pairwise: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the forward messages, each up to a scale factor, as prefix products of 2x2 matrices.

    Uses a parallel prefix scan, so the number of steps is logarithmic in the maximum sequence length.
    """
    products = np.where(positions > 0, pairwise[:, :, None], 1.0) * unary[None]
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0]


def fit_chain_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 60
) -> ChainCRF:
    """Maximise the conditional likelihood of ``labels`` under a standard normal prior."""
    edge_ends = np.flatnonzero(positions_in_run(lengths) > 0)
    observed_counts = np.bincount(
        2 * labels[edge_ends - 1] + labels[edge_ends], minlength=4
    )
    parameters = np.zeros(features.shape[1] + 4)
    model = ChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))
    optimiser = Adam(parameters, rate=0.2)
    for _ in range(steps):
        marginals, expected_counts = forward_backward(
            features @ model.weights, model.transitions, lengths
        )
        gradient = np.concatenate(
            ((marginals - labels) @ features, expected_counts.ravel() - observed_counts)
        )
        optimiser.step(gradient + parameters)
    return model
