"""The gradient descent update rule, shared by all training code."""

import math
from dataclasses import dataclass

import numpy as np

PENALTY_TYPES = ("none", "l1", "l2")


@dataclass(frozen=True)
class Descent:
    """Hyperparameters for full-batch gradient descent on the regularized log loss.

    Weights start at 0 and the intercept at 1. Iteration ``t`` subtracts the mean gradient times
    the learning rate ``step / sqrt(t)``. An ``l2`` penalty adds ``penalty`` times the coefficients
    to that gradient. An ``l1`` penalty soft-thresholds the updated coefficients by the learning
    rate times ``penalty``. Both include the intercept. From the second iteration on, training
    stops once the relative change in the coefficients is below ``tolerance``.
    """

    iterations: int = 50
    step: float = 10.0
    penalty: float = 1e-6
    intercept: bool = True
    tolerance: float = 1e-3
    penalty_type: str = "l2"

    def __post_init__(self) -> None:
        if (
            self.iterations < 1
            or not self.step > 0
            or not min(self.penalty, self.tolerance) >= 0
        ):
            raise ValueError(
                f"iterations and step must be positive, the rest not negative: {self}"
            )
        if self.penalty_type not in PENALTY_TYPES:
            raise ValueError(f"penalty_type must be one of {PENALTY_TYPES}: {self}")

    @property
    def ridge(self) -> float:
        return self.penalty if self.penalty_type == "l2" else 0.0

    @property
    def lasso(self) -> float:
        return self.penalty if self.penalty_type == "l1" else 0.0

    @property
    def first_intercept(self) -> float:
        return 1.0 if self.intercept else 0.0

    def updated(
        self,
        coefficients: np.ndarray,
        gradient: np.ndarray,
        t: int,
        has_intercept: bool = True,
    ) -> np.ndarray:
        """Return the coefficients after iteration ``t``. The intercept, if present, comes first."""
        learning_rate = self.step / math.sqrt(t)
        updated = coefficients - learning_rate * (gradient + self.ridge * coefficients)
        updated -= np.clip(
            updated, -learning_rate * self.lasso, learning_rate * self.lasso
        )
        if has_intercept and not self.intercept:
            updated[0] = coefficients[0]
        return updated

    def has_settled(self, update_norm: float, coefficient_norm: float, t: int) -> bool:
        """Return whether training has converged, given the update and coefficient norms."""
        return t > 1 and update_norm < self.tolerance * max(coefficient_norm, 1.0)


def norm(vector: np.ndarray) -> float:
    """Return the L2 norm. ``np.linalg.norm`` would start BLAS threads in every task."""
    return math.sqrt(np.square(vector).sum())
