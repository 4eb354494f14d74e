"""A small neural network that predicts a masked token's class from its left and right context."""

from dataclasses import dataclass

import numpy as np

from vitrine.llm import arrays
from vitrine.llm.learning import Adam

# Padding token for positions beyond either end of a text.
BOUNDARY_TOKEN = 0

_BATCH_TOKENS = 2048


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``radius`` tokens on each side, followed by one ReLU layer and a softmax.

    Weights are stored as one flat vector so they are easy to average across tasks.
    """

    tokens: int
    classes: int
    radius: int
    width: int
    hidden: int

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the class priors regardless of context."""
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes()), np.float32
        )
        embeddings, hidden_weights, _, _, output_bias = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, (2 / hidden_weights.shape[1]) ** 0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_priors)
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return each target's log-probability. ``lengths`` holds the token count of each text."""
        padded, positions = self._pad(tokens, lengths)
        log_probs = np.empty(len(tokens))
        for start in range(0, len(tokens), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            *_, logits = self._forward(weights, self._windows(padded, positions[batch]))
            target_logits = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def train(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Train for one epoch, with batches strided across all texts, and return the weights."""
        optimiser = Adam(weights.copy(), learning_rate)
        padded, positions = self._pad(tokens, lengths)
        num_batches = -(-len(tokens) // _BATCH_TOKENS)
        for batch in np.random.default_rng(0).permutation(num_batches):
            windows = self._windows(padded, positions[batch::num_batches])
            optimiser.step(
                self.gradient(optimiser.weights, windows, targets[batch::num_batches])
            )
        return optimiser.weights

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the targets' mean negative log-likelihood."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers(weights)
        inputs, hidden, logits = self._forward(weights, windows)
        output_grad = np.exp(logits, out=logits)
        output_grad *= 1 / output_grad.sum(axis=0)
        output_grad[targets, np.arange(len(targets))] -= 1
        hidden_grad = (output_weights.T @ output_grad) * (hidden > 0)
        input_grad = (hidden_weights.T @ hidden_grad).reshape(
            -1, self.width, len(targets)
        )
        context_tokens = windows.T.ravel()
        embedding_grad = [
            np.bincount(context_tokens, input_grad[:, column].ravel(), len(embeddings))
            for column in range(self.width)
        ]
        layer_grads = (
            np.column_stack(embedding_grad),
            hidden_grad @ inputs,
            hidden_grad.sum(axis=1),
            output_grad @ hidden.T,
            output_grad.sum(axis=1),
        )
        return np.concatenate(layer_grads, axis=None, dtype=weights.dtype) / len(
            targets
        )

    def _forward(
        self, weights: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return inputs (a row per window), hidden activations and logits (a column per window)."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.maximum(hidden_weights @ inputs.T + hidden_bias, 0)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _pad(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with ``BOUNDARY_TOKEN``; return the result and the new token positions."""
        positions = np.arange(len(tokens)) + self.radius * (arrays.run_ids(lengths) + 1)
        padded = np.full(
            len(tokens) + self.radius * (len(lengths) + 1), BOUNDARY_TOKEN, np.intp
        )
        padded[positions] = tokens
        return padded, positions

    def _windows(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        offsets = [offset for offset in range(-self.radius, self.radius + 1) if offset]
        return np.column_stack([padded.take(positions + offset) for offset in offsets])

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.tokens, self.width),
            (self.hidden, 2 * self.radius * self.width),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers = []
        for rows, columns in self._shapes():
            layers.append(weights[: rows * columns].reshape(rows, columns))
            weights = weights[rows * columns :]
        return layers
