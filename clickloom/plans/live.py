"""Streaming jobs on the live tables.

By default, each job processes all available files and returns its output table. Rerunning with the
same ``output`` processes only new files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.hashing import DEFAULT_WIDTH
from clickloom.plans.inputs import HASHED_MODEL, LOG_DICTIONARY
from clickloom.sources.models import Catalog
from clickloom.sources.tables import stream_table
from clickloom.sources.workspace import resolve_job_folder
from clickloom.streaming.backlog import start_ordered_backfill
from clickloom.streaming.impressions import HashEncoding, Scoring
from clickloom.streaming.learning import DailyLearning
from clickloom.streaming.monitors import (
    BoundedHourlyLoss,
    HourlyLoss,
    NewCategories,
    SiteClickRates,
)
from clickloom.streaming.outcomes import PredictionReportJoin
from clickloom.streaming.runner import StreamOptions
from clickloom.tasks.descent import Descent


def _stream_live_log(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return stream_table(spark, data_dir, "live_log", options.batch_bytes)


def stream_hash_encode(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    width: int = DEFAULT_WIDTH,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Hash-encode incoming lines into a table of labelled vectors, and quarantine invalid lines."""
    folder = resolve_job_folder(
        spark, "stream_hash_encode", output, data_dir, width=width
    )
    job = HashEncoding(folder, width)
    job.start(_stream_live_log(spark, data_dir, options), options).awaitTermination()
    return job.vectors.read()


def stream_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = HASHED_MODEL,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score incoming impressions with a stored model and write the predictions to a table."""
    folder = resolve_job_folder(spark, "stream_score", output, data_dir, model=model)
    job = Scoring(folder, Catalog(spark, data_dir).model(model))
    job.start(_stream_live_log(spark, data_dir, options), options).awaitTermination()
    return job.predictions.read()


def stream_hourly_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = HASHED_MODEL,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Monitor a stored model's log loss and expected clicks per event hour."""
    folder = resolve_job_folder(
        spark, "stream_hourly_loss", output, data_dir, model=model
    )
    job = HourlyLoss(folder, Catalog(spark, data_dir).model(model))
    job.start(_stream_live_log(spark, data_dir, options), options).awaitTermination()
    return job.hours.read()


def stream_bounded_hourly_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = HASHED_MODEL,
    bound_hours: float = 24,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Monitor hourly loss with bounded state, and record events more than ``bound_hours`` late."""
    folder = resolve_job_folder(
        spark,
        "stream_bounded_hourly_loss",
        output,
        data_dir,
        model=model,
        bound_hours=bound_hours,
    )
    stored_model = Catalog(spark, data_dir).model(model)
    job = BoundedHourlyLoss(folder, stored_model, timedelta(hours=bound_hours))
    # Backfill in ``received_at`` order, or a batch could advance the watermark past unread rows.
    log_df = stream_table(spark, data_dir, "live_log")
    start_ordered_backfill(
        log_df, "received_at", job.start, folder / "backlog", options
    ).awaitTermination()
    return job.hours.read()


def stream_site_click_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each site's running click rate, which serves as its baseline prediction."""
    job = SiteClickRates(
        resolve_job_folder(spark, "stream_site_click_rate", output, data_dir)
    )
    job.start(_stream_live_log(spark, data_dir, options), options).awaitTermination()
    return job.sites.read()


def stream_new_categories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dictionary: str = LOG_DICTIONARY,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track categories missing from a supplied dictionary to help decide when to refit it."""
    folder = resolve_job_folder(
        spark, "stream_new_categories", output, data_dir, dictionary=dictionary
    )
    job = NewCategories(folder, Catalog(spark, data_dir).dictionary(dictionary))
    job.start(_stream_live_log(spark, data_dir, options), options).awaitTermination()
    return job.categories.read()


def stream_join_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    within_minutes: int = 60,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join served predictions to click reports and compute the loss for each pair.

    A report matches if it follows the prediction by at most ``within_minutes``.
    """
    folder = resolve_job_folder(
        spark, "stream_join_reports", output, data_dir, within_minutes=within_minutes
    )
    job = PredictionReportJoin(folder, timedelta(minutes=within_minutes))
    predictions_df = stream_table(
        spark, data_dir, "served_predictions", options.batch_bytes
    )
    reports_df = stream_table(spark, data_dir, "click_reports", options.batch_bytes)
    job.start(predictions_df, reports_df, options).awaitTermination()
    return job.pairs.read()


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = HASHED_MODEL,
    step: float = 1.0,
    penalty: float = 1e-6,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Evaluate a hashed model on each day's incoming data, then train on it and save the model."""
    folder = resolve_job_folder(
        spark,
        "stream_online_training",
        output,
        data_dir,
        model=model,
        step=step,
        penalty=penalty,
    )
    initial_model = Catalog(spark, data_dir).model(model)
    job = DailyLearning(folder, initial_model, Descent(step=step, penalty=penalty))
    job.start(_stream_live_log(spark, data_dir, options), options).awaitTermination()
    return job.catch_up()
