"""Join served predictions with the outcomes reported by a click tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, struct, when

from clickloom.functions.logistic import is_probability
from clickloom.operators.metrics import with_loss

REPORT_ORDER = ["reported_at", "report_id"]


def valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions whose probability is in [0, 1]."""
    return predictions.filter(is_probability(col("probability")))


def rejected_predictions(predictions: DataFrame) -> DataFrame:
    """Return the distinct predictions with an invalid probability."""
    return predictions.filter(~is_probability(col("probability"))).distinct()


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest labelled report per impression, by ``reported_at`` then ``report_id``.

    Uses an aggregate rather than a window so that an impression with many reports is partially
    aggregated before the shuffle.
    """
    latest = F.max(struct(*REPORT_ORDER, "label")).alias("last")
    labelled = reports.filter(col("label").isNotNull())
    return (
        labelled.groupBy("impression_id").agg(latest).select("impression_id", "last.*")
    )


def _join_labels(predictions: DataFrame, reports: DataFrame, how: str) -> DataFrame:
    deduped = predictions.select("impression_id", "scorer", "probability").distinct()
    return deduped.join(
        get_latest_reports(reports).select("impression_id", "label"),
        "impression_id",
        how,
    )


def labelled_predictions(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(impression_id, scorer, probability, label)`` for valid predictions with a label."""
    return _join_labels(valid_predictions(predictions), reports, "inner")


def scorer_report(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Count rejected, unlabelled and matched predictions per scorer, and evaluate the matches."""
    is_valid = is_probability(col("probability"))
    label = col("label")
    is_matched = is_valid & label.isNotNull()
    return (
        with_loss(_join_labels(predictions, reports, "left"))
        .groupBy("scorer")
        .agg(
            count_if(~is_valid).alias("n_rejected"),
            count_if(is_valid & label.isNull()).alias("n_unlabelled"),
            count_if(is_matched).alias("n_matched"),
            F.sum(when(is_matched, col("probability")).otherwise(0.0)).alias(
                "expected_clicks"
            ),
            count_if(is_valid & (label == 1)).alias("n_clicks"),
            avg(when(is_matched, col("loss"))).alias("log_loss"),
        )
    )


def compute_label_upserts(current_labels: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the label rows to upsert for ``reports``, which must have one row per impression.

    A report applies only if it is newer than the one recorded in ``current_labels``, so
    replayed and superseded reports are ignored. ``logged_label`` is preserved.
    """
    existing = current_labels.select(
        "impression_id", "logged_label", struct(*REPORT_ORDER).alias("decided_by")
    )
    is_newer = col("decided_by.report_id").isNull() | (
        struct(*REPORT_ORDER) > col("decided_by")
    )
    return (
        reports.join(existing, "impression_id", "left")
        .filter(is_newer)
        .drop("decided_by")
    )
