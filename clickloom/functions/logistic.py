"""Column expressions for click probability and log loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    exp,
    greatest,
    isnan,
    least,
    lit,
    log,
    try_divide,
    when,
)

# Maximum absolute log odds, and the offset applied to probabilities of exactly 0 or 1.
MARGIN_LIMIT = 20.0
EPSILON = 1e-11


def click_probability(margin: Column) -> Column:
    """Return the sigmoid of the clamped margin. The result is never exactly 0 or 1.

    A null or NaN margin returns null. Clamping alone would map it to the maximum probability.
    """
    clamped = greatest(least(margin, lit(MARGIN_LIMIT)), lit(-MARGIN_LIMIT))
    return when(margin.isNotNull() & ~isnan(margin), 1 / (1 + exp(-clamped)))


def is_probability(value: Column) -> Column:
    """Check whether the value is in [0, 1]. Returns false for null and NaN."""
    # Parquet statistics ignore NaN, so a negated range filter alone could skip row groups with NaNs.
    return value.isNotNull() & ~isnan(value) & value.between(0, 1)


def _log_loss_terms(probability: Column) -> tuple[Column, Column]:
    """Return the log loss for a positive label and for a negative label."""
    adjusted = (
        when(probability == 0, EPSILON)
        .when(probability == 1, 1 - EPSILON)
        .otherwise(probability)
    )
    return -log(adjusted), -log(1 - adjusted)


def log_loss(probability: Column, label: Column) -> Column:
    """Compute the natural log loss of one prediction. Labels other than 0 or 1 have zero loss.

    Only probabilities of exactly 0 or 1 are adjusted by ``EPSILON``; others are not clipped.
    """
    pos_loss, neg_loss = _log_loss_terms(probability)
    return when(label == 1, pos_loss).when(label == 0, neg_loss).otherwise(0.0)


def constant_log_loss(probability: Column, n_rows: Column, n_clicks: Column) -> Column:
    """Compute the mean log loss of a constant prediction from row and click counts."""
    pos_loss, neg_loss = _log_loss_terms(probability)
    return try_divide(n_clicks * pos_loss + (n_rows - n_clicks) * neg_loss, n_rows)
