"""Incremental training of a hashed model: evaluate on each day's data, then train on it."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickloom.model import HASHED, LinearModel
from clickloom.operators.features import parse_lines, valid_lines
from clickloom.operators.hashing import with_buckets
from clickloom.sources.batches import AppendTable
from clickloom.sources.folder import Folder
from clickloom.sources.memory import create_local_df
from clickloom.sources.models import has_model, load_model, load_model_notes, save_model
from clickloom.streaming.runner import StreamOptions, deduplicate_impressions, start
from clickloom.tasks.descent import Descent
from clickloom.training.single import check_can_continue
from clickloom.training.trainer import Fit, Trainer

_HISTORY_SCHEMA = (
    "day date, n_rows long, log_loss double, intercept double, weight_norm double"
)


class _TrainingDay(NamedTuple):
    """A day with data, the first batch containing it, and the path of its trained model."""

    name: str
    first_batch: int
    model: Folder


class DailyLearning:
    """Runs one gradient step per ``received_at`` day and saves the model after each step.

    Hashed vectors are partitioned by day, and a day is trained on once a later day has begun.
    Each day's model is versioned by the cumulative row count through that day. Late data for a
    trained day changes those counts, so training is replayed from the last model whose count
    still matches. This ensures that no update is skipped or applied twice.
    """

    def __init__(
        self, folder: Folder, initial_model: LinearModel, descent: Descent
    ) -> None:
        check_can_continue(initial_model)
        self._folder = folder
        self._first_model = initial_model
        self._descent = descent
        self._vectors = AppendTable(
            folder / "vectors", "label double, indices array<int>, day date", ["day"]
        )

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the query on a live log stream, or resume it from its checkpoint."""
        impressions = parse_lines(deduplicate_impressions(valid_lines(log)))
        examples = impressions.select(
            "label", "features", col("received_at").cast("date").alias("day")
        )
        vectors = with_buckets(examples, self._first_model.width)
        return start(vectors, self._store_and_learn, self._folder, options)

    def catch_up(self) -> DataFrame:
        """Train through the latest day, even if incomplete, and return one summary row per day."""
        days = self._days()
        self._learn(days)
        history = [
            (date.fromisoformat(d.name), *load_model_notes(d.model)["summary"])
            for d in days
        ]
        return create_local_df(self._folder.spark, history, _HISTORY_SCHEMA)

    def current_model(self) -> LinearModel:
        """Return the model as of the last trained day."""
        return self._resume(self._days())[1]

    def _store_and_learn(self, vectors: DataFrame, batch_id: int) -> None:
        daily_stats = self._ledger(batch_id - 1)
        for day, n_rows in vectors.groupBy(col("day").cast("string")).count().collect():
            daily_stats.setdefault(day, {"n_rows": 0, "first_batch": batch_id})[
                "n_rows"
            ] += n_rows
        self._vectors.append(vectors, batch_id, daily_stats)
        self._learn(self._days()[:-1])

    def _ledger(self, batch_id: int) -> dict[str, dict[str, int]]:
        """Read each day's ``n_rows`` and ``first_batch`` from batch metadata to avoid a rescan."""
        return self._vectors.properties(batch_id) if batch_id >= 0 else {}

    def _days(self) -> list[_TrainingDay]:
        days, cumulative_rows = [], 0
        for name, stats in sorted(self._ledger(self._vectors.next_batch() - 1).items()):
            cumulative_rows += stats["n_rows"]
            model_folder = (
                self._folder / "models" / f"day={name}" / f"rows={cumulative_rows}"
            )
            days.append(_TrainingDay(name, stats["first_batch"], model_folder))
        return days

    def _resume(self, days: list[_TrainingDay]) -> tuple[int, LinearModel]:
        """Return the number of days already trained on and the resulting model."""
        for n_trained in range(len(days), 0, -1):
            if has_model(days[n_trained - 1].model):
                return n_trained, load_model(days[n_trained - 1].model)
        return 0, self._first_model

    def _learn(self, days: list[_TrainingDay]) -> None:
        n_trained, model = self._resume(days)
        pending = days[n_trained:]
        if not pending:
            return
        day_names = [day.name for day in pending]
        batch_ids = range(
            min(day.first_batch for day in pending), self._vectors.next_batch()
        )
        vectors = self._vectors.read_batches(batch_ids).filter(
            col("day").isin(day_names)
        )
        with Trainer(vectors, [Fit(self._descent, day_names, model)], "day") as trainer:
            for iteration, day in enumerate(pending, n_trained + 1):
                report = trainer.step(iteration, {0: [day.name]})
                totals, update = report.tallies[0, day.name], report.updates[0]
                summary = [
                    int(totals.n_rows),
                    totals.log_loss,
                    update.intercept,
                    update.weight_norm,
                ]
                save_model(
                    trainer.model(HASHED, model.width), day.model, {"summary": summary}
                )
