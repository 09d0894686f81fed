"""Streaming join of predictions with their subsequent outcome reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.lookup import lookup
from clickloom.operators.metrics import with_loss
from clickloom.operators.outcomes import valid_predictions
from clickloom.sources.batches import AppendTable, UpsertTable
from clickloom.sources.folder import Folder
from clickloom.sources.tables import SCHEMAS
from clickloom.sources.workspace import checkpoint
from clickloom.streaming.runner import StreamOptions, start, deduplicate_stream


class PredictionReportJoin:
    """Joins predictions to reports at most ``max_delay`` later and appends them to ``pairs``.

    An impression has one prediction per scorer but any number of reports, and a stream-stream join
    would hold them all in one task's state. Both inputs are instead stored in tables sorted by
    impression. Each batch reads only the relevant id ranges and looks up each report's predictions.
    """

    def __init__(self, folder: Folder, max_delay: timedelta) -> None:
        self._folder = folder
        self._within = max_delay
        self._predictions, self._reports = (
            UpsertTable(
                folder / table, SCHEMAS[table], ["impression_id", key], ranged=True
            )
            for table, key in (
                ("served_predictions", "scorer"),
                ("click_reports", "report_id"),
            )
        )
        self.pairs = AppendTable(
            folder / "pairs",
            "report_id long, scorer string, impression_id long, probability double, label double,"
            " loss double",
        )

    def start(
        self,
        predictions: DataFrame,
        reports: DataFrame,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Start the query on both streams, or resume it from its checkpoint."""
        labelled_reports = reports.filter(col("label").isNotNull())
        combined_df = valid_predictions(predictions).unionByName(
            labelled_reports, allowMissingColumns=True
        )
        deduped_df = deduplicate_stream(
            combined_df, ["impression_id", "scorer", "report_id"]
        )
        return start(deduped_df, self._pair_up, self._folder, options)

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write pairs before upserting the inputs, so the join never reads back its own batch."""
        predictions = batch_df.filter(col("report_id").isNull()).select(
            self._predictions.columns
        )
        reports = batch_df.filter(col("report_id").isNotNull()).select(
            self._reports.columns
        )
        stored_predictions = self._predictions.versions_near(reports).drop("batch")
        stored_reports = self._reports.versions_near(predictions).drop("batch")
        pairs = join_reports_to_predictions(
            predictions, reports.unionByName(stored_reports), self._within
        )
        if batch_id:
            pairs = pairs.unionByName(
                join_reports_to_predictions(stored_predictions, reports, self._within)
            )
        self.pairs.append(with_loss(pairs), batch_id)
        self._predictions.upsert(predictions, batch_id)
        self._reports.upsert(reports, batch_id)


def join_reports_to_predictions(
    predictions: DataFrame, reports: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join reports to predictions at most ``max_delay`` earlier, without shuffling hot keys."""
    predictions_agg = collect_list(struct("scorer", "scored_at", "probability")).alias(
        "served"
    )
    predictions_by_impression = checkpoint(
        predictions.groupBy("impression_id").agg(predictions_agg)
    )
    return (
        lookup(reports, predictions_by_impression, ["impression_id"], "inner")
        .select(*reports.columns, inline("served"))
        .filter(
            col("reported_at").between(
                col("scored_at"), col("scored_at") + lit(max_delay)
            )
        )
    )
