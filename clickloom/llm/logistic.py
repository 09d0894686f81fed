"""Regularised logistic regression on a bounded sample, via accelerated proximal gradient descent."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_log = logging.getLogger(__name__)

# A differentiable objective term that maps weights to (value, gradient).
ObjectiveTerm = Callable[[np.ndarray], tuple[float, np.ndarray]]

_TOLERANCE = 1e-5
_MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format that supports left and right multiplication by a vector."""

    row: np.ndarray
    column: np.ndarray
    amount: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @classmethod
    def of(cls, vectors: pa.Table, n_columns: int) -> SparseMatrix:
        """Build a matrix from a table with the list columns ``indices`` and ``amounts``."""
        row_indices = np.repeat(
            np.arange(len(vectors)), pc.list_value_length(vectors["indices"])
        )
        col_indices, values = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("indices", "amounts")
        )
        return cls(row_indices, col_indices, values, (len(vectors), n_columns))

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.amount * weights[self.column], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.amount * vector[self.row], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(
    features: np.ndarray | SparseMatrix, labels: np.ndarray, counts: np.ndarray
) -> ObjectiveTerm:
    """Build the mean log loss term, weighting rows by ``counts``. The loss is 0 for empty input."""
    sample_weights = counts / max(counts.sum(), 1)

    def value_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        losses = np.logaddexp(0, logits) - labels * logits
        return (
            sample_weights @ losses,
            (sample_weights * (sigmoid(logits) - labels)) @ features,
        )

    return value_and_grad


def ridge(
    strength: float | np.ndarray, centre: float | np.ndarray = 0.0
) -> ObjectiveTerm:
    """Build the L2 penalty term ``sum(strength * (weights - centre) ** 2) / 2``."""

    def value_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = strength * (weights - centre)
        return gradient @ (weights - centre) / 2, gradient

    return value_and_grad


def minimize(
    terms: list[ObjectiveTerm],
    l1_penalty: np.ndarray,
    lower_bound: float | np.ndarray = -np.inf,
) -> np.ndarray:
    """Return the weights that minimise the sum of ``terms`` plus ``l1_penalty @ abs(weights)``.

    Weights are constrained to be at least ``lower_bound``. Uses FISTA (Beck and Teboulle, 2009)
    with adaptive restarts and a backtracking step size that can also grow.
    """

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray]:
        values, gradients = zip(*(term(point) for term in terms))
        return sum(values), sum(gradients)

    weights = lookahead = np.zeros(len(l1_penalty))
    step, momentum_steps = 1.0, 0
    for _ in range(_MAX_ITERATIONS):
        value, gradient = evaluate(lookahead)
        while True:
            updated = lookahead - step * gradient
            candidate = np.maximum(
                updated - np.clip(updated, -step * l1_penalty, step * l1_penalty),
                lower_bound,
            )
            delta = candidate - lookahead
            if np.abs(delta).max() <= _TOLERANCE * step:
                return candidate
            if evaluate(candidate)[0] <= value + gradient @ delta + delta @ delta / (
                2 * step
            ):
                break
            step /= 2
        momentum_steps = 0 if delta @ (candidate - weights) < 0 else momentum_steps + 1
        weights, lookahead = candidate, candidate + momentum_steps / (
            momentum_steps + 3
        ) * (candidate - weights)
        step *= 1.1
    _log.warning("the fit stopped at its limit of %d iterations", _MAX_ITERATIONS)
    return weights
