"""Two small network architectures for categorical inputs, each with one ReLU hidden layer.

MLlib's perceptron supports neither embeddings nor mini-batches, so the forward and backward passes
are implemented here. `network_training` distributes the batches and accepts any other `Network`.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from clickmill.models.scoring import sigmoid

Weights = dict[str, np.ndarray]

_INITIAL_SCALE = 0.05


class Network(Protocol):
    """The network interface required by the trainer. `inputs` has one row per click."""

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        """Return newly initialized weights."""

    def predict(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted conversion probabilities."""

    def gradients(
        self, weights: Weights, inputs: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Return the gradient of the batch's mean log loss with respect to each weight."""


@dataclass(frozen=True)
class SparseNetwork:
    """A network over `width` one-hot features. Inputs are each click's active feature indices."""

    width: int
    n_hidden: int = 32

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        first_layer = rng.normal(0.0, _INITIAL_SCALE, (self.width, self.n_hidden))
        return {"first": first_layer, **_initial_head(rng, self.n_hidden)}

    def predict(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        return _head_forward(weights, weights["first"][inputs].sum(axis=1))[1]

    def gradients(
        self, weights: Weights, inputs: np.ndarray, labels: np.ndarray
    ) -> Weights:
        gradients, deltas = _head_gradients(
            weights, weights["first"][inputs].sum(axis=1), labels
        )
        gradients["first"] = sum(
            _sum_by_row(indices, deltas, self.width) for indices in inputs.T
        )
        return gradients


@dataclass(frozen=True)
class EmbeddingNetwork:
    """A network of category embeddings; input i has `sizes[i]` vectors of dimension `widths[i]`.

    Each embedding table has an extra all-zero row, never trained, for the unknown index -1.
    """

    sizes: tuple[int, ...]
    widths: tuple[int, ...]
    n_hidden: int = 32

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        weights = _initial_head(rng, self.n_hidden)
        scale = np.sqrt(2 / sum(self.widths))
        for i, (size, width) in enumerate(zip(self.sizes, self.widths)):
            embeddings = rng.normal(0.0, _INITIAL_SCALE, (size, width))
            weights[f"embedding{i}"] = np.vstack([embeddings, np.zeros(width)])
            weights[f"dense{i}"] = rng.normal(0.0, scale, (width, self.n_hidden))
        return weights

    def _summed(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        # Multiply the tables rather than the batch so identical clicks get exactly the same score.
        return sum(
            (weights[f"embedding{i}"] @ weights[f"dense{i}"])[indices]
            for i, indices in enumerate(inputs.T)
        )

    def predict(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        return _head_forward(weights, self._summed(weights, inputs))[1]

    def gradients(
        self, weights: Weights, inputs: np.ndarray, labels: np.ndarray
    ) -> Weights:
        gradients, deltas = _head_gradients(
            weights, self._summed(weights, inputs), labels
        )
        for i, indices in enumerate(inputs.T):
            embeddings = weights[f"embedding{i}"]
            category_deltas = _sum_by_row(
                indices % len(embeddings), deltas, len(embeddings)
            )
            gradients[f"dense{i}"] = embeddings.T @ category_deltas
            gradients[f"embedding{i}"] = category_deltas @ weights[f"dense{i}"].T
        return gradients


def _initial_head(rng: np.random.Generator, n_hidden: int) -> Weights:
    return {
        "hidden_bias": np.zeros(n_hidden),
        "output": rng.normal(0.0, np.sqrt(1 / n_hidden), n_hidden),
        "output_bias": np.zeros(1),
    }


def _head_forward(
    weights: Weights, weighted_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the hidden activations and scores from the first layer's weighted sums."""
    hidden = np.maximum(weighted_sums + weights["hidden_bias"], 0.0)
    return hidden, sigmoid(
        (hidden * weights["output"]).sum(axis=1) + weights["output_bias"]
    )


def _head_gradients(
    weights: Weights, weighted_sums: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients for the head's weights and the first layer's weighted sums."""
    hidden, scores = _head_forward(weights, weighted_sums)
    output_deltas = (scores - labels) / len(labels)
    hidden_deltas = np.outer(output_deltas, weights["output"]) * (hidden > 0)
    gradients = {
        "hidden_bias": hidden_deltas.sum(axis=0),
        "output": output_deltas @ hidden,
        "output_bias": output_deltas.sum(keepdims=True),
    }
    return gradients, hidden_deltas


def _sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add `values` into a matrix of `n_rows` rows at the given `row_indices`."""
    width = values.shape[1]
    flat_indices = row_indices[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), n_rows * width).reshape(
        n_rows, width
    )
