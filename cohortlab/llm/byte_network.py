"""A small byte-level convolutional network (based on Kim, 2014), trained and run with NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WINDOWS_PER_MATMUL = 24


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``filters`` filters per kernel width, over ``window`` embedded bytes."""

    window: int = 128
    embedding: int = 8
    widths: Sequence[int] = (2, 3, 5)
    filters: int = 16

    @property
    def span(self) -> int:
        """Input length in bytes: the window plus the bytes the widest filter reads past its end."""
        return self.window + max(self.widths) - 1


class ByteNetwork:
    """Embedding, convolutions, max pooling, ReLU and softmax, for windows of ``shape.span`` bytes.

    Filters of all widths share one weight matrix, with rows beyond each filter's width masked to
    zero, so a single matrix multiplication applies them all.
    """

    def __init__(self, shape: NetworkShape, n_classes: int, rng: np.random.Generator):
        self.shape = shape
        widths = np.repeat(shape.widths, shape.filters)
        kernel_offsets = np.repeat(np.arange(max(shape.widths)), shape.embedding)
        self._mask = kernel_offsets[:, None] < widths
        weights = {
            "embedding": rng.normal(0, 0.5, (256, shape.embedding)),
            "filters": rng.normal(0, 0.2, self._mask.shape) * self._mask,
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, 0.1, (len(widths), n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), self._mask.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_MATMUL):
            batch = slice(start, start + _WINDOWS_PER_MATMUL)
            pooled[batch] = self._convolve(windows[batch]).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only to bytes selected by max pooling."""
        weights = self.weights
        rows = np.arange(len(windows))
        feature_maps = self._convolve(windows)
        hidden, logit_grad = self._classify(feature_maps.max(axis=0))
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ weights["output"].T) * (hidden > 0)

        spans = sliding_window_view(windows, max(self.shape.widths), axis=1)
        argmax_bytes = spans[rows[:, None], feature_maps.argmax(axis=0)]
        patches = weights["embedding"][argmax_bytes].reshape(*pooled_grad.shape, -1)
        byte_grad = (pooled_grad[:, :, None] * weights["filters"].T).reshape(
            argmax_bytes.size, -1
        )
        embedding_grads = [
            np.bincount(argmax_bytes.ravel(), column, 256) for column in byte_grad.T
        ]
        return {
            "embedding": np.stack(embedding_grads, axis=1),
            "filters": np.einsum("nft,nf->tf", patches, pooled_grad) * self._mask,
            "filter_bias": pooled_grad.sum(axis=0),
            "output": hidden.T @ logit_grad,
            "output_bias": logit_grad.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return feature maps shaped (position, window, filter); pooling over axis 0 is fastest."""
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(filters), axis=1)[
            :, :: self.shape.embedding
        ]
        flat = np.ascontiguousarray(patches.transpose(1, 0, 2)).reshape(
            -1, len(filters)
        )
        return (flat @ filters).reshape(self.shape.window, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
