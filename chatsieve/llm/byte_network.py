"""A small convolutional classifier over byte windows, implemented in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads windows past the end of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Number of windows convolved at once, small enough for their activations to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 16


@dataclass(frozen=True)
class Architecture:
    """Network and training hyperparameters. Increase ``filters`` when there are many languages."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    steps: int = 600
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def span(self) -> int:
        """Window length in bytes plus the overlap with the next window for the widest filter."""
        return self.window + max(self.widths) - 1


class ByteNetwork:
    """A byte-level CNN: embeddings, filters of several widths, max pooling, ReLU and softmax.

    All filters share one weight matrix, with rows beyond each filter's width masked to zero.
    """

    def __init__(self, config: Architecture, num_classes: int) -> None:
        self._shape = config
        self._random = np.random.default_rng(config.seed)
        fan_in = np.repeat(config.widths, config.filters) * config.embedding
        self._mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = {
            "embedding": self._random.normal(size=(256, config.embedding)) / 10,
            "filters": self._random.normal(size=self._mask.shape)
            * self._mask
            / np.sqrt(fan_in),
            "bias": np.zeros(len(fan_in)),
            "output": self._random.normal(size=(len(fan_in), num_classes))
            / np.sqrt(len(fan_in)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window of ``span`` bytes."""
        pooled = np.empty((len(windows), len(self.weights["bias"])), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch_slice] = self._convolve(
                self._patches(windows[batch_slice])
            ).max(axis=0)
        return self._classify(pooled)[1]

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Minimize cross-entropy with Adam, using class-balanced sampling for the mini-batches.

        Some windows are randomly truncated to calibrate the network's confidence on short inputs.
        """
        config, rng = self._shape, self._random
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (config.steps, config.batch),
            p=sample_weights / sample_weights.sum(),
        )
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step, rows in enumerate(batches, 1):
            lengths = rng.integers(1, 3 * config.span, (config.batch, 1))
            truncated = np.where(
                np.arange(config.span) < lengths, windows[rows], PADDING
            )
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, gradient in self.gradients(truncated, labels[rows]).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    lr * first_moments[name] / (1 - 0.9**step) / denominator
                )
        return self

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, backpropagating through each filter's argmax."""
        weights = self.weights
        rows = np.arange(len(windows))
        patches = self._patches(windows)
        activations = self._convolve(patches)
        max_positions = activations.argmax(axis=0)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = (grad_logits @ weights["output"].T) * (hidden > 0)
        filter_offsets = np.arange(max(self._shape.widths))
        patch_bytes = windows[
            rows[:, None, None], max_positions[:, :, None] + filter_offsets
        ]
        grad_patches = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, self._shape.embedding
        )
        grad_embedding = [
            np.bincount(patch_bytes.ravel(), column, 256) for column in grad_patches.T
        ]
        grad_filters = np.einsum(
            "bfk,bf->kf", patches[max_positions, rows[:, None]], grad_pooled
        )
        return {
            "embedding": np.column_stack(grad_embedding),
            "filters": grad_filters * self._mask,
            "bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings under the widest filter, indexed by position and window."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(self._mask), axis=1)
        return np.ascontiguousarray(patches[:, :: self._shape.embedding].swapaxes(0, 1))

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        num_positions, num_windows, patch_size = patches.shape
        return (patches.reshape(-1, patch_size) @ self.weights["filters"]).reshape(
            num_positions, num_windows, -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["bias"], 0)
        logits = (
            hidden.astype(np.float64) @ self.weights["output"]
            + self.weights["output_bias"]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
