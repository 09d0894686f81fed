"""Jobs that score logged impressions with stored models and evaluate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickloom.functions import lines
from clickloom.operators import scoring
from clickloom.operators.metrics import loss_summary, paired_loss_difference
from clickloom.operators.splits import SplitRule
from clickloom.plans.inputs import (
    HASHED_MODEL,
    ONEHOT_MODEL,
    PREVIOUS_HASHED_MODEL,
    impressions,
    live_impressions,
    split_impressions,
)
from clickloom.sources.click_log import LINES
from clickloom.sources.folder import Folder
from clickloom.sources.models import Catalog
from clickloom.sources.text_log import load_or_ingest_text_log
from clickloom.sources.workspace import resolve_job_folder


def score_hashed_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = HASHED_MODEL,
) -> DataFrame:
    """Score every valid line with a hashed model and write the click probabilities."""
    loaded_model = Catalog(spark, data_dir).model(model)
    impressions_df = impressions(spark, data_dir).select("row_id", "label", "features")
    folder = resolve_job_folder(
        spark, "score_hashed_model", output, data_dir, model=model
    )
    return (folder / "predictions").keep(
        lambda: scoring.score(impressions_df, loaded_model)
    )


def score_text_log(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    model: str = HASHED_MODEL,
    catalog: str = ".",
) -> DataFrame:
    """Score every line of a text log, labelled or not, and write the click probabilities.

    ``location`` contains text files or the output of ``ingest_text_log``. ``model`` is a path or
    a model name to look up in the ``catalog`` folder. Invalid labels are returned as null.
    """
    loaded_model = Catalog(spark, catalog).model(model)
    folder = resolve_job_folder(
        spark, "score_text_log", output, location, model=model, catalog=catalog
    )

    def predict() -> DataFrame:
        line = col("line")
        source = Folder(spark, str(location))
        ingested = next(
            (table for table in (source / LINES, source) if table.has_table()), None
        )
        parsed_df = load_or_ingest_text_log(
            [location], ingested or folder / LINES
        ).select(
            "line_no",
            when(lines.is_valid(line), lines.label(line)).alias("label"),
            lines.feature_values(line).alias("features"),
        )
        return scoring.score(parsed_df, loaded_model)

    return (folder / "predictions").keep(predict)


def score_onehot_model(
    spark: SparkSession, data_dir: str, model: str = ONEHOT_MODEL
) -> DataFrame:
    """Return a one-hot model's click probability for every valid line."""
    impressions_df = impressions(spark, data_dir).select("row_id", "features")
    return scoring.score_onehot(impressions_df, Catalog(spark, data_dir).model(model))


def stored_model_log_loss(
    spark: SparkSession, data_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Compute expected clicks and log loss for each stored click model and split."""
    models = Catalog(spark, data_dir).click_models()
    scored_df = scoring.score_with_models(
        split_impressions(spark, data_dir, rule), models
    )
    return loss_summary(scored_df, "model_name", "split")


def loss_by_site_day(
    spark: SparkSession, data_dir: str, model: str = HASHED_MODEL
) -> DataFrame:
    """Aggregate a model's log loss and expected clicks by site and day for error analysis."""
    impressions_df = impressions(spark, data_dir).select(
        "row_id",
        "site_id",
        col("logged_at").cast("date").alias("day"),
        "label",
        "features",
    )
    scored_df = scoring.score(impressions_df, Catalog(spark, data_dir).model(model))
    return loss_summary(scored_df, "site_id", "day")


def compare_stored_models(
    spark: SparkSession,
    data_dir: str,
    current: str = HASHED_MODEL,
    previous: str = PREVIOUS_HASHED_MODEL,
) -> DataFrame:
    """Compare two hashed models on live traffic using their paired log loss differences."""
    catalog = Catalog(spark, data_dir)
    models = {"current": catalog.model(current), "previous": catalog.model(previous)}
    impressions_df = live_impressions(spark, data_dir).select(
        "impression_id", "label", "features"
    )
    return paired_loss_difference(scoring.score_hashed(impressions_df, models), *models)


def feature_ablation(
    spark: SparkSession, data_dir: str, model: str = ONEHOT_MODEL
) -> DataFrame:
    """Compute a one-hot model's log loss with each feature removed in turn, without retraining."""
    impressions_df = impressions(spark, data_dir).select("row_id", "label", "features")
    return scoring.ablate_features(
        impressions_df, Catalog(spark, data_dir).model(model)
    )
