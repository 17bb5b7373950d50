"""A small neural network that predicts a masked token's class from its context window."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from matchlake.llm import arrays

# Input id for window positions that fall outside the document.
PADDING = 0


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of `radius` tokens on each side, one ReLU layer, and a softmax over classes.

    All weights are stored in one flat float32 vector so they can be averaged across tasks.
    """

    inputs: int = 2048
    radius: int = 2
    dimension: int = 12
    hidden: int = 32
    classes: int = 48

    def initial_weights(self, class_priors: np.ndarray) -> np.ndarray:
        """Return initial weights that predict `class_priors` regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embedding, w_hidden, _, _, class_bias = self._layers(weights)
        rng = np.random.default_rng(0)
        embedding[:] = rng.normal(0, 0.1, embedding.shape)
        w_hidden[:] = rng.normal(0, math.sqrt(2 / w_hidden.shape[1]), w_hidden.shape)
        class_bias[:, 0] = np.log(np.maximum(class_priors, 1e-12))
        return weights

    def windows(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's context window within its document, excluding the token itself."""
        starts = np.arange(len(inputs)) + self.radius * arrays.segment_ids(bounds)
        padded = np.full(len(inputs) + self.radius * len(bounds), PADDING, inputs.dtype)
        padded[self.radius :][starts] = inputs
        offsets = [
            offset for offset in range(2 * self.radius + 1) if offset != self.radius
        ]
        return np.stack([padded[offset:].take(starts) for offset in offsets], axis=1)

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        *_, logits = self._forward(self._layers(weights), windows)
        target_logits = logits.take(_flat_indices(targets))
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of `targets`."""
        embedding, w_hidden, _, w_output, _ = layers = self._layers(weights)
        embedded, hidden, logits = self._forward(layers, windows)
        logit_grads = np.exp(logits, out=logits)
        logit_grads /= logit_grads.sum(axis=0) * len(targets)
        logit_grads.ravel()[_flat_indices(targets)] -= 1 / len(targets)
        hidden_grads = w_output.T @ logit_grads
        hidden_grads *= hidden > 0
        layer_grads = [
            _sum_by_row(embedding.shape, windows, hidden_grads.T @ w_hidden),
            hidden_grads @ embedded,
            hidden_grads.sum(axis=1),
            logit_grads @ hidden.T,
            logit_grads.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=weights.dtype
        )

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.dimension),
            (self.hidden, 2 * self.radius * self.dimension),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers = []
        for shape in self._shapes:
            layers.append(weights[: math.prod(shape)].reshape(shape))
            weights = weights[math.prod(shape) :]
        return layers

    def _forward(
        self, layers: list[np.ndarray], windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass. Later layers use one column per token to speed up softmax sums."""
        embedding, w_hidden, hidden_bias, w_output, class_bias = layers
        embedded = embedding.take(windows, axis=0).reshape(
            len(windows), w_hidden.shape[1]
        )
        hidden = w_hidden @ embedded.T
        hidden += hidden_bias
        logits = w_output @ np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)
        logits += class_bias
        logits -= logits.max(axis=0)
        return embedded, hidden, logits


class RmsProp:
    """RMSProp optimizer with per-weight adaptive learning rates. Updates a copy of `weights`."""

    _DECAY = 0.99

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self.weights, self._rate = weights.copy(), rate
        self._mean_squares = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        scratch = np.square(gradient)
        scratch += 1e-12
        scratch -= self._mean_squares
        scratch *= 1 - self._DECAY
        self._mean_squares += scratch
        np.multiply(
            gradient, self._rate * math.sqrt(1 - self._DECAY**self._steps), out=scratch
        )
        scratch /= np.sqrt(self._mean_squares)
        self.weights -= scratch


def _flat_indices(rows: np.ndarray) -> np.ndarray:
    """Convert per-token row indices to flat indices into a matrix with one column per token."""
    return rows * len(rows) + np.arange(len(rows))


def _sum_by_row(
    shape: tuple[int, int], rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum `values` by row index. For even widths, a complex view adds two columns at once."""
    dtype = float if shape[1] % 2 else complex
    sums = np.zeros(shape).view(dtype)
    indices = _flat_index_grid(sums.shape).take(rows, axis=0)
    np.add.at(sums.ravel(), indices.ravel(), values.astype(float).ravel().view(dtype))
    return sums.view(float)


@lru_cache(maxsize=1)
def _flat_index_grid(shape: tuple[int, int]) -> np.ndarray:
    return np.arange(math.prod(shape)).reshape(shape)
