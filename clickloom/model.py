"""A linear click model and its feature encoding metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

ONEHOT = "onehot"
HASHED = "hashed"

# Sentinel key for the intercept when weights are keyed by ``(feature_id, value)``.
INTERCEPT_CATEGORY = (-1, "")


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A model whose margin is ``intercept`` plus the dot product of the features and ``weights``.

    Attributes:
        encoder: Whether vector indices are dictionary indices (``onehot``) or buckets (``hashed``).
        width: The feature vector size.
        intercept: The margin of a row with no features.
        weights: ``(idx, weight)`` rows. Missing indices have weight 0.
        dictionary: ``(feature_id, value, idx)`` rows, for a one-hot model.
        binned_counters: The number of leading features binned by magnitude before hashing.
        iterations: The number of training iterations, if known.
        converged: Whether the solver, if one was used, met its tolerance within its limit.
    """

    encoder: str
    width: int
    intercept: float
    weights: DataFrame
    dictionary: DataFrame | None = None
    binned_counters: int = 0
    iterations: int | None = None
    converged: bool | None = None
