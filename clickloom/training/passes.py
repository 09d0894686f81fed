"""Input types, result types and the coefficient store interface for training passes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from clickloom.tasks.blocks import ScoreTotals

COEFFICIENT_SCHEMA = "fit int, idx long, weight double"


class FitAssignment(NamedTuple):
    """A fit and the part of the examples it scores, and also trains on if ``learns`` is set."""

    fit: int
    part: str
    learns: bool


class Update(NamedTuple):
    """A fit's intercept and weight norm after an iteration, and the L2 norm of the update."""

    intercept: float
    weight_norm: float
    change: float


class PassReport(NamedTuple):
    """Pre-update score totals for each ``(fit, part)``, and the update for each trained fit."""

    tallies: dict[tuple[int, str], ScoreTotals]
    updates: dict[int, Update]


class CoefficientStore(Protocol):
    """Storage for the coefficients of all fits between passes."""

    def run_pass(
        self, assignments: Sequence[FitAssignment], n_rows: dict[int, int], t: int
    ) -> PassReport:
        """Run the assignments, then apply iteration ``t`` to each fit with a count in ``n_rows``."""

    def table(self) -> DataFrame:
        """Return ``(fit, idx, weight)`` rows, including intercepts, valid until the next pass."""

    def snapshot(self) -> DataFrame:
        """Return the same rows as ``table``, valid for as long as they are referenced."""

    def release(self) -> None:
        """Release the data cached or stored for subsequent passes."""
