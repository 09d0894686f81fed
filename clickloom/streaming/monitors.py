"""Streaming jobs that maintain tables of running aggregates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.clock import as_instant, hour_start
from clickloom.functions.lines import rejection
from clickloom.functions.logistic import constant_log_loss
from clickloom.model import LinearModel
from clickloom.operators.features import (
    CATEGORY_KEY,
    explode_features,
    parse_lines,
    valid_lines,
)
from clickloom.operators.lookup import fits_broadcast
from clickloom.operators.metrics import click_rates, loss_summary
from clickloom.operators.scoring import score
from clickloom.sources.batches import AppendTable, UpsertTable
from clickloom.sources.folder import Folder
from clickloom.sources.tables import SCHEMAS
from clickloom.streaming.runner import (
    StreamOptions,
    deduplicate_impressions,
    start,
    deduplicate_within_partitions,
)

_HOURLY_LOSS_SCHEMA = "hour_start timestamp_ntz, n_rows long, n_clicks long, expected_clicks double, log_loss double"


class HourlyLoss:
    """Maintains a model's loss per event-time hour in ``hours``. Late rows update their own hour.

    Scoring with a wide model requires an aggregation, and the stream cannot chain a second one.
    Each batch's totals are therefore merged into the table instead of kept in streaming state.
    """

    def __init__(self, folder: Folder, model: LinearModel) -> None:
        self._folder = folder
        self._model = model
        self.hours = UpsertTable(folder / "hours", _HOURLY_LOSS_SCHEMA, ["hour_start"])

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the query on a live log stream, or resume it from its checkpoint."""
        valid_df = valid_lines(log).filter(col("logged_at").isNotNull())
        impressions = deduplicate_impressions(valid_df).select(
            "impression_id", hour_start(col("logged_at")).alias("hour_start"), "line"
        )
        return start(impressions, self._revise, self._folder, options)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics = loss_summary(
            score(parse_lines(batch_df), self._model), "hour_start"
        )
        _upsert_hourly_loss(self.hours, batch_metrics, batch_df, batch_id)


class BoundedHourlyLoss:
    """``HourlyLoss`` with watermark-bounded state, for a source ordered by ``received_at``.

    An impression received more than ``lateness_bound`` after it was logged is not scored, but is
    counted in ``n_late`` and written to ``late``. Ids are evicted from state once the stream is
    ``lateness_bound`` past their ``received_at``. Rows behind that watermark cannot be
    deduplicated, so they go to ``quarantine`` as ``expired``, along with invalid lines and rows
    with no event time. No impression is dropped silently.
    """

    def __init__(
        self, folder: Folder, model: LinearModel, lateness_bound: timedelta
    ) -> None:
        if lateness_bound < timedelta(seconds=1):
            raise ValueError(
                f"the bound must be a second at least, not {lateness_bound}"
            )
        self._folder = folder
        self._model = model
        self._bound = lateness_bound // timedelta(microseconds=1)
        self.hours = UpsertTable(
            folder / "hours", f"{_HOURLY_LOSS_SCHEMA}, n_late long", ["hour_start"]
        )
        self.late = AppendTable(folder / "late", SCHEMAS["live_log"])
        self.quarantine = AppendTable(
            folder / "quarantine", f"{SCHEMAS['live_log']}, problem string"
        )

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the query on a live log stream, or resume it from its checkpoint."""
        deduped_df = (
            deduplicate_within_partitions(log, ["impression_id"])
            .withColumn("receipt", as_instant(col("received_at")))
            .withWatermark("receipt", f"{self._bound} microseconds")
            .dropDuplicates(["impression_id", "receipt"])
        )
        # The watermark drops rows silently, so union in the raw rows to identify the dropped ones.
        combined_df = deduped_df.select(
            *log.columns, lit(True).alias("is_first")
        ).unionByName(log.withColumn("is_first", lit(False)))
        return start(combined_df, self._settle, self._folder, options)

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        received_us = unix_micros(as_instant(col("received_at")))
        logged_us = unix_micros(as_instant(col("logged_at")))
        watermark = (
            self.quarantine.properties(batch_id - 1)["watermark"] if batch_id else 0
        )
        next_watermark = batch_df.agg(
            greatest(F.max(received_us) - self._bound, lit(watermark))
        ).first()[0]

        missing_time_reason = when(logged_us.isNull(), "missing_time")
        impressions = batch_df.filter(
            col("is_first") & (received_us > watermark)
        ).withColumn("problem", coalesce(rejection(col("line")), missing_time_reason))
        expired_df = batch_df.filter(
            ~col("is_first") & (received_us <= watermark)
        ).distinct()
        quarantine_df = impressions.dropna(subset="problem").unionByName(
            expired_df.withColumn("problem", lit("expired"))
        )
        self.quarantine.append(quarantine_df, batch_id, {"watermark": next_watermark})

        is_late = received_us - logged_us > self._bound
        event_hour = hour_start(col("logged_at"))
        valid_df = impressions.filter(col("problem").isNull()).withColumn(
            "hour_start", event_hour
        )
        self.late.append(valid_df.filter(is_late), batch_id)
        on_time_df = parse_lines(
            valid_df.filter(~is_late).select("impression_id", "hour_start", "line")
        )
        late_counts = (
            valid_df.filter(is_late)
            .groupBy("hour_start")
            .agg(count("*").alias("n_late"))
        )
        batch_metrics = loss_summary(
            score(on_time_df, self._model), "hour_start"
        ).unionByName(late_counts, True)
        _upsert_hourly_loss(self.hours, batch_metrics, valid_df, batch_id)


def _upsert_hourly_loss(
    table: UpsertTable, batch_metrics: DataFrame, batch_df: DataFrame, batch_id: int
) -> None:
    """Upsert the hours in ``batch_df``, summing counts and weighting mean losses by row count."""
    existing_metrics = table.rows_for(batch_df.select("hour_start").distinct())
    sum_cols = [
        name for name in table.columns if name not in ("hour_start", "log_loss")
    ]
    mean_loss = try_divide(F.sum(col("log_loss") * col("n_rows")), F.sum("n_rows"))
    merged_metrics = (
        batch_metrics.unionByName(existing_metrics)
        .groupBy("hour_start")
        .agg(
            *(F.sum(zeroifnull(c)).alias(c) for c in sum_cols),
            mean_loss.alias("log_loss"),
        )
    )
    table.upsert(merged_metrics, batch_id)


class SiteClickRates:
    """Maintains each site's click rate and constant-prediction baseline loss in ``sites``."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.sites = UpsertTable(
            folder / "sites",
            "site_id long, n_rows long, n_clicks long, click_rate double, baseline_loss double",
            ["site_id"],
        )

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the query on a live log stream, or resume it from its checkpoint."""
        labels = parse_lines(log).select(
            "impression_id", "site_id", "received_at", "label"
        )
        loss = constant_log_loss(col("click_rate"), col("n_rows"), col("n_clicks"))
        rates = click_rates(deduplicate_impressions(labels), "site_id")
        site_metrics = rates.withColumn("baseline_loss", loss)
        return start(site_metrics, self.sites.upsert, self._folder, options, "update")


class NewCategories:
    """Tracks ``categories`` missing from a dictionary, with counts and first-received times."""

    def __init__(self, folder: Folder, dictionary: DataFrame) -> None:
        self._folder = folder
        self._known = dictionary.select(CATEGORY_KEY)
        self.categories = UpsertTable(
            folder / "categories",
            "feature_id int, value string, n_rows long, first_received timestamp_ntz",
            CATEGORY_KEY,
        )

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the query on a live log stream, or resume it from its checkpoint.

        A small dictionary is broadcast and anti-joined before aggregation. A large one is
        anti-joined afterwards, when each category has one row and the join key cannot be skewed.
        """
        features = explode_features(
            parse_lines(deduplicate_impressions(valid_lines(log)))
        )
        if fits_broadcast(self._known):
            features = features.join(broadcast(self._known), CATEGORY_KEY, "left_anti")
            write_batch = self.categories.upsert
        else:
            write_batch = self._store_unknown
        counts = features.groupBy(CATEGORY_KEY).agg(
            count("*").alias("n_rows"), F.min("received_at").alias("first_received")
        )
        return start(counts, write_batch, self._folder, options, "update")

    def _store_unknown(self, counts: DataFrame, batch_id: int) -> None:
        self.categories.upsert(
            counts.join(self._known, CATEGORY_KEY, "left_anti"), batch_id
        )
