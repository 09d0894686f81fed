"""Full-batch gradient descent that trains multiple models in shared passes over the data.

The examples are packed once into compact blocks, checkpointed and cached. Every example belongs
to a named ``part``, such as a split, a fold or a day, and each fit trains on a subset of the
parts. A grid search or five-fold cross-validation therefore needs no more scans than one model.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode_outer,
    lit,
    monotonically_increasing_id,
)

from clickloom.limits import SAVE_SECONDS
from clickloom.model import LinearModel
from clickloom.operators.splits import TRAIN
from clickloom.sources.folder import Folder
from clickloom.sources.memory import create_local_df
from clickloom.sources.workspace import checkpoint
from clickloom.tasks.blocks import (
    BLOCK_SCHEMA,
    INTERCEPT_INDEX,
    ScoreTotals,
    pack_blocks,
)
from clickloom.tasks.descent import Descent
from clickloom.training.broadcast import BroadcastCoefficients, can_broadcast
from clickloom.training.passes import (
    COEFFICIENT_SCHEMA,
    CoefficientStore,
    PassReport,
    FitAssignment,
)
from clickloom.training.sharded import ShardedCoefficients

_log = logging.getLogger(__name__)

# Below the minimum, task startup costs more than compute. Above the maximum, a task can top 200 MB.
_MIN_TASK_ENTRIES = 1_000_000
_MAX_TASK_ENTRIES = 50_000_000


@dataclass(frozen=True)
class Fit:
    """Configuration for one model: optimizer settings, training parts and optional warm start."""

    descent: Descent = Descent()
    parts: Sequence[str] = (TRAIN,)
    start: LinearModel | None = None

    @property
    def first_intercept(self) -> float:
        return (
            self.descent.first_intercept if self.start is None else self.start.intercept
        )


class FitState(NamedTuple):
    """A fit's latest iteration, its intercept, and whether it has converged."""

    iteration: int
    intercept: float
    settled: bool


class Trainer:
    """Context manager that trains ``fits``, each identified by its index in that list.

    Args:
        examples: Rows with a ``label`` of 0 or 1 and ``indices``. Duplicate indices are additive.
        fits: The models to train.
        part: The column name or expression that gives each example's part.
        amounts: The column of feature values aligned with ``indices``. If omitted, each is 1.
        progress: The checkpoint folder for long runs. A trainer with the same examples and fits
            resumes from the latest checkpoint there.

    Attributes:
        part_sizes: The number of examples in each non-empty part.
        states: The current state of each fit.
        notes: Small caller-defined JSON metadata, saved and restored with each checkpoint.
    """

    def __init__(
        self,
        examples: DataFrame,
        fits: Sequence[Fit],
        part: str | Column = "split",
        amounts: str | None = None,
        progress: Folder | None = None,
    ) -> None:
        self._fits = list(fits)
        self._progress = progress
        self._save_seconds = SAVE_SECONDS.of(examples.sparkSession)

        blocks = _build_blocks(examples, part, amounts)
        part_counts = blocks.groupBy("part").sum("n_rows", "n_entries").collect()
        self.part_sizes: dict[str, int] = {
            name: n_rows for name, n_rows, _ in part_counts
        }

        saved_iterations = [] if progress is None else progress.numbered("iteration")
        if saved_iterations:
            checkpoint_dir = progress / f"iteration={saved_iterations[-1]}"
            start = checkpoint_dir.read()
            metadata = checkpoint_dir.properties()
            self.states = [FitState(*state) for state in metadata["states"]]
            self.notes: dict[str, Any] = metadata["notes"]
        else:
            start = checkpoint(_initialize_coefficients(blocks, self._fits))
            self.states = [
                FitState(0, fit.first_intercept, False) for fit in self._fits
            ]
            self.notes = {}
        entries = {name: n_entries for name, _, n_entries in part_counts}
        self._coefficients = _choose_coefficient_store(
            blocks, entries, start, self._fits
        )

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_: object) -> None:
        self._coefficients.release()

    def run(self, include_empty_fits: bool = False) -> Trainer:
        """Iterate until every fit has converged or reached its iteration limit.

        By default, a fit with no training examples keeps its initial coefficients.
        """
        active = {
            fit_id: fit.parts
            for fit_id, fit in enumerate(self._fits)
            if include_empty_fits or self._size_of(fit.parts)
        }
        last_save_time = time.monotonic()
        while active := {
            i: parts for i, parts in active.items() if not self.is_finished(i)
        }:
            self.step(self._latest_iteration() + 1, active)
            if (
                self._progress is not None
                and time.monotonic() - last_save_time >= self._save_seconds
            ):
                self.save()
                last_save_time = time.monotonic()
        return self

    def step(
        self,
        t: int,
        train_parts: Mapping[int, Sequence[str]],
        eval_pairs: Iterable[tuple[int, str]] = (),
    ) -> PassReport:
        """Run iteration ``t`` for each fit in ``train_parts``, on a subset of its configured parts.

        The same pass scores those parts, and the ``(fit, part)`` pairs in ``eval_pairs``, using
        the coefficients from before the update.
        """
        for fit, parts in train_parts.items():
            if not set(parts) <= set(self._fits[fit].parts):
                raise ValueError(
                    f"fit {fit} was not set up to learn from all of {parts}"
                )
        assignments = [
            FitAssignment(fit, part, True)
            for fit, parts in train_parts.items()
            for part in parts
        ]
        assignments += [
            FitAssignment(fit, part, False)
            for fit, part in dict.fromkeys(eval_pairs)
            if part not in train_parts.get(fit, ())
        ]
        n_rows = {fit: self._size_of(parts) for fit, parts in train_parts.items()}
        report = self._coefficients.run_pass(assignments, n_rows, t)
        for fit, update in report.updates.items():
            norm = math.hypot(update.intercept, update.weight_norm)
            converged = self._fits[fit].descent.has_settled(update.change, norm, t)
            self.states[fit] = FitState(t, update.intercept, converged)
        if train_parts:
            max_change = max(update.change for update in report.updates.values())
            _log.info(
                "iteration %d moved %d fit(s) by at most %.4g",
                t,
                len(train_parts),
                max_change,
            )
        return report

    def evaluate(
        self, pairs: Iterable[tuple[int, str]]
    ) -> dict[tuple[int, str], ScoreTotals]:
        """Score each ``(fit, part)`` with the current coefficients in a single pass."""
        return self.step(0, {}, pairs).tallies

    def is_finished(self, fit: int = 0) -> bool:
        """Return whether a fit has converged or reached its iteration limit."""
        state = self.states[fit]
        return state.settled or state.iteration >= self._fits[fit].descent.iterations

    def save(self) -> None:
        """Checkpoint the coefficients, states and notes to the ``progress`` folder."""
        if self._progress is None:
            raise ValueError("this trainer was given no folder for its progress")
        checkpoint_dir = self._progress / f"iteration={self._latest_iteration()}"
        properties = {"states": self.states, "notes": self.notes}
        checkpoint_dir.write(self._coefficients.table(), properties=properties)

    def weights(self) -> DataFrame:
        """Return ``(fit, idx, weight)`` for each index in a fit's warm start or training data."""
        return self._coefficients.snapshot().filter(col("idx") != INTERCEPT_INDEX)

    def model(
        self,
        encoder: str,
        width: int,
        dictionary: DataFrame | None = None,
        fit: int = 0,
    ) -> LinearModel:
        """Build a model from a fit's current coefficients, given the examples' encoding."""
        weights = self.weights().filter(col("fit") == fit).drop("fit")
        iteration, intercept, _ = self.states[fit]
        return LinearModel(
            encoder, width, intercept, weights, dictionary, iterations=iteration
        )

    def _latest_iteration(self) -> int:
        return max(state.iteration for state in self.states)

    def _size_of(self, parts: Sequence[str]) -> int:
        return sum(self.part_sizes.get(part, 0) for part in parts)


def _build_blocks(
    examples: DataFrame, part: str | Column, amounts: str | None
) -> DataFrame:
    part_col = (
        (col(part) if isinstance(part, str) else part).cast("string").alias("part")
    )
    amount_cols = [] if amounts is None else [col(amounts).alias("amounts")]
    input_df = examples.select(part_col, "label", "indices", *amount_cols)
    blocks = input_df.mapInArrow(pack_blocks, BLOCK_SCHEMA)
    return checkpoint(blocks.withColumn("block", monotonically_increasing_id()))


def _choose_coefficient_store(
    blocks: DataFrame, entries: Mapping[str, int], start: DataFrame, fits: Sequence[Fit]
) -> CoefficientStore:
    """Choose a broadcast or sharded store based on the number of coefficients."""
    spark = blocks.sparkSession
    settings = [fit.descent for fit in fits]
    n_tasks = _choose_task_count(entries, fits, spark.sparkContext.defaultParallelism)
    n_coefficients = start.count()
    use_broadcast = can_broadcast(spark, n_coefficients, settings)
    _log.info(
        "%d coefficients are %s",
        n_coefficients,
        "broadcast" if use_broadcast else "sharded",
    )
    store_cls = BroadcastCoefficients if use_broadcast else ShardedCoefficients
    return store_cls(blocks, n_tasks, start, settings)


def _choose_task_count(
    entries: Mapping[str, int], fits: Sequence[Fit], cores: int
) -> int:
    """Scale the task count with the work per pass, adding tasks if they would be too large."""
    entries_per_pass = sum(entries.get(part, 0) for fit in fits for part in fit.parts)
    parallelism = min(cores, math.ceil(entries_per_pass / _MIN_TASK_ENTRIES))
    return max(2, parallelism, math.ceil(sum(entries.values()) / _MAX_TASK_ENTRIES))


def _initialize_coefficients(blocks: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Return each fit's intercept and warm-start weights, with 0 for its other training indices."""
    spark = blocks.sparkSession
    fit_parts = [
        (fit_id, part) for fit_id, fit in enumerate(fits) for part in fit.parts
    ]
    fit_parts_df = create_local_df(spark, fit_parts, "fit int, part string")
    zero_weights = blocks.join(broadcast(fit_parts_df), "part").select(
        "fit", explode_outer("vocabulary").alias("idx"), lit(0.0).alias("weight")
    )
    intercepts = [
        (fit_id, INTERCEPT_INDEX, fit.first_intercept)
        for fit_id, fit in enumerate(fits)
    ]
    warm_start_dfs = [
        fit.start.weights.select(lit(fit_id).alias("fit"), "idx", "weight")
        for fit_id, fit in enumerate(fits)
        if fit.start is not None
    ]
    dfs = [
        zero_weights,
        create_local_df(spark, intercepts, COEFFICIENT_SCHEMA),
        *warm_start_dfs,
    ]
    combined_df = reduce(DataFrame.unionByName, dfs)
    return combined_df.groupBy("fit", "idx").agg(F.sum("weight").alias("weight"))
