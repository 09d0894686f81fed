"""Training passes with broadcast coefficients: one job per pass, with no shuffle of examples."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.limits import BROADCAST_BYTES
from clickloom.tasks.blocks import Block, ScoreTotals
from clickloom.tasks.descent import Descent, norm
from clickloom.tasks.sums import (
    SCORE_TOTALS_SIZE,
    VECTOR_SCHEMA,
    FitLayout,
    merge_vectors,
    sum_into_vector,
    sum_sparse_vectors,
)
from clickloom.training.passes import PassReport, Update, FitAssignment

# An 8-byte index plus an 8-byte weight.
COEFFICIENT_BYTES = 16

# Caps the iteration estimate so that a long run alone never causes a small model to be sharded.
_DEFAULT_ITERATIONS = Descent().iterations


def can_broadcast(
    spark: SparkSession, n_coefficients: int, settings: Sequence[Descent]
) -> bool:
    """Return whether the coefficients fit the broadcast limit and a run's gradients fit 4x that."""
    is_small = n_coefficients * COEFFICIENT_BYTES <= BROADCAST_BYTES.of(spark)
    return (
        is_small
        and _max_vectors_in_budget(
            spark, n_coefficients * _estimate_iterations(settings)
        )
        > 0
    )


def _estimate_iterations(settings: Sequence[Descent]) -> int:
    return min(max(descent.iterations for descent in settings), _DEFAULT_ITERATIONS)


def _max_vectors_in_budget(spark: SparkSession, length: int) -> int:
    """Return how many vectors of this length fit in four times the broadcast limit."""
    return 4 * BROADCAST_BYTES.of(spark) // (COEFFICIENT_BYTES * length)


class BroadcastCoefficients:
    """The coefficients of all fits, concatenated into one array.

    Each task returns one sparse vector of sums: the gradients in the same layout, followed by
    each assignment's score totals. Unless the vectors are few and small, they are pre-aggregated
    on the executors.
    """

    def __init__(
        self,
        blocks: DataFrame,
        n_tasks: int,
        start: DataFrame,
        settings: Sequence[Descent],
    ) -> None:
        self._blocks = blocks.select("part", *Block._fields).coalesce(n_tasks).persist()
        self._n_tasks = n_tasks
        self._settings = settings
        self._context = blocks.sparkSession.sparkContext
        self._schema = StructType.fromDDL(VECTOR_SCHEMA)
        self._layout = start.toArrow().sort_by(
            [("fit", "ascending"), ("idx", "ascending")]
        )
        self._weights = self._layout["weight"].to_numpy().copy()
        self._indices = self._context.broadcast(self._layout["idx"].to_numpy())
        offsets = np.searchsorted(
            self._layout["fit"].to_numpy(), range(len(settings) + 1)
        ).tolist()
        self._spans = [slice(begin, end) for begin, end in zip(offsets, offsets[1:])]
        # Limit the input of each merge to four times the broadcast limit.
        self._fan_in = max(
            2, _max_vectors_in_budget(blocks.sparkSession, len(self._weights))
        )
        # The same budget applies to everything the driver collects over a whole run.
        values_per_run = len(self._weights) * _estimate_iterations(settings)
        self._n_collected = max(
            1, _max_vectors_in_budget(blocks.sparkSession, values_per_run)
        )

    def run_pass(
        self, assignments: Sequence[FitAssignment], n_rows: dict[int, int], t: int
    ) -> PassReport:
        sums = self._add_up(assignments)
        score_totals = (
            sums[len(self._weights) :].reshape(-1, SCORE_TOTALS_SIZE).tolist()
        )
        updates = {}
        for fit, n in n_rows.items():
            span = self._spans[fit]
            new_weights = self._settings[fit].updated(
                self._weights[span], sums[span] / max(n, 1), t
            )
            updates[fit] = Update(
                float(new_weights[0]),
                norm(new_weights[1:]),
                norm(new_weights - self._weights[span]),
            )
            self._weights[span] = new_weights
        return PassReport(
            {
                (a.fit, a.part): ScoreTotals(*x)
                for a, x in zip(assignments, score_totals)
            },
            updates,
        )

    def table(self) -> DataFrame:
        coefficients = self._layout.select(["fit", "idx"]).append_column(
            "weight", [self._weights.copy()]
        )
        return self._blocks.sparkSession.createDataFrame(coefficients)

    def snapshot(self) -> DataFrame:
        return self.table()

    def release(self) -> None:
        self._blocks.unpersist()
        self._indices.destroy()

    def _add_up(self, assignments: Sequence[FitAssignment]) -> np.ndarray:
        size = len(self._weights) + SCORE_TOTALS_SIZE * len(assignments)
        layouts_by_part = defaultdict(list)
        for offset, assignment in zip(
            range(len(self._weights), size, SCORE_TOTALS_SIZE), assignments
        ):
            layouts_by_part[assignment.part].append(
                FitLayout(self._spans[assignment.fit], assignment.learns, offset)
            )
        weights = self._context.broadcast(self._weights)
        try:
            sum_partition = partial(
                sum_into_vector, self._indices, weights, layouts_by_part, size
            )
            vectors, n_partitions = (
                self._blocks.mapInArrow(sum_partition, self._schema),
                self._n_tasks,
            )
            while n_partitions > self._n_collected:
                n_partitions = math.ceil(n_partitions / self._fan_in)
                repartitioned = vectors.repartition(n_partitions)
                vectors = repartitioned.mapInArrow(
                    partial(merge_vectors, size), self._schema
                )
            return sum_sparse_vectors(size, vectors.toArrow().to_batches())
        finally:
            weights.destroy()
