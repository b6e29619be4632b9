"""L2-regularised logistic regression on an in-memory sparse matrix, fitted with Newton-CG."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 25
_CONJUGATE_GRADIENT_STEPS = 20
_TOLERANCE = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        """Return the transpose."""
        return self._replace(
            rows=self.columns, columns=self.rows, shape=self.shape[::-1]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise log loss plus ``penalties @ weights**2 / 2``. Penalties must be positive."""
    features_t = features.transposed()
    signs = 1 - 2 * targets

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, signs * features.times(weights)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        gradient = features_t.times(probabilities - targets) + penalties * weights
        curvature = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda x: features_t.times(curvature * features.times(x)) + penalties * x,
            gradient,
        )
        if step @ gradient < _TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``A @ x = rhs`` for a positive definite ``A``, where ``matvec(x)`` computes ``A @ x``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
