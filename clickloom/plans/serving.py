"""Jobs that evaluate served predictions against the click outcomes reported later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators import calibration, outcomes, ranking
from clickloom.operators.metrics import with_loss
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import resolve_job_folder


def _read_predictions_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "served_predictions"),
        read_table(spark, data_dir, "click_reports"),
    )


def _read_binary_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = outcomes.labelled_predictions(
        *_read_predictions_and_reports(spark, data_dir)
    )
    return labelled_df.filter(col("label").isin(0, 1))


def prediction_row_loss(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute log loss per labelled prediction and write invalid predictions to ``rejected``."""
    predictions_df, reports_df = _read_predictions_and_reports(spark, data_dir)
    folder = resolve_job_folder(spark, "prediction_row_loss", output, data_dir)
    (folder / "rejected").keep(lambda: outcomes.rejected_predictions(predictions_df))
    return with_loss(outcomes.labelled_predictions(predictions_df, reports_df))


def scorer_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected clicks, log loss, and rejected and unlabelled counts for each scorer."""
    return outcomes.scorer_report(*_read_predictions_and_reports(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compare predicted probability with the observed click rate in each probability bin."""
    return calibration.calibration_bins(
        _read_binary_labelled_rows(spark, data_dir), bands
    )


def recalibrate_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from predicted probability to click rate for each scorer."""
    return calibration.fit_isotonic_calibration(
        _read_binary_labelled_rows(spark, data_dir)
    )


def scorer_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer."""
    return ranking.auc(_read_binary_labelled_rows(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives, precision and recall at each candidate threshold."""
    return ranking.threshold_curve(_read_binary_labelled_rows(spark, data_dir))


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's lift and cumulative share of clicks by descending score decile."""
    return ranking.lift_by_decile(_read_binary_labelled_rows(spark, data_dir))
