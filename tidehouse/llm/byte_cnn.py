"""A small convolutional network that classifies byte windows (based on Kim, 2014), trained with NumPy.

The layers are a byte embedding, convolutions of several widths, global max pooling and a softmax output.
All widths are computed in one matrix multiplication by masking the trailing weights of narrow filters to zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 256
FILTER_WIDTHS = (2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_FILTER_MASK = np.arange(MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[
    :, None
] // _EMBEDDING_SIZE < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_WINDOWS = 32


class ByteCNN(NamedTuple):
    """Network weights. Input windows are rows of byte values, padded with ``PADDING``."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> ByteCNN:
        """Create a network with randomly initialised weights."""
        num_filters = _FILTER_MASK.shape[1]
        weights = (
            rng.normal(0, 0.5, (PADDING + 1, _EMBEDDING_SIZE)),
            rng.normal(0, 1, _FILTER_MASK.shape)
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(axis=0)),
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._responses(windows[batch]).max(axis=0)
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteCNN:
        """Compute the gradients of the mean cross-entropy loss. They flow only through the max-pooled positions."""
        activations = self._responses(windows)
        rows = np.arange(len(windows))
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logit_grad = self._classify(pooled)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)

        pooled_grad = logit_grad @ self.output.T * (pooled > 0)
        max_ngrams = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1)[
            rows[:, None], activations.argmax(axis=0)
        ]
        inputs = self.embedding[max_ngrams].reshape(*pooled.shape, -1)
        input_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        embedding_grad = np.column_stack(
            [
                np.bincount(max_ngrams.ravel(), grad, PADDING + 1)
                for grad in input_grad.T
            ]
        )
        filter_grad = np.einsum("wfi,wf->if", inputs, pooled_grad) * _FILTER_MASK
        return ByteCNN(
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=0),
            pooled.T @ logit_grad,
            logit_grad.sum(axis=0),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, windows, filters)."""
        inputs = self.embedding.take(
            sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0), axis=0
        )
        return (inputs.reshape(-1, len(self.filters)) @ self.filters).reshape(
            len(inputs), len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates a network's weights in place."""

    def __init__(self, network: ByteCNN) -> None:
        self._network = network
        self._moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        self._steps = 0

    def step(self, gradients: ByteCNN, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for weights, (mean, mean_square), gradient in zip(
            self._network, self._moments, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            weights -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
