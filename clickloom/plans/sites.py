"""Jobs that train and apply per-site click models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators.scoring import score_per_group
from clickloom.operators.splits import TEST, SplitRule, filter_splits, with_split
from clickloom.plans.inputs import impressions
from clickloom.sources.workspace import resolve_job_folder
from clickloom.tasks.descent import Descent
from clickloom.training.grouped import fit_per_group


def _load_or_fit_site_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    descent: Descent,
    rule: SplitRule,
) -> DataFrame:
    folder = resolve_job_folder(
        spark, "per_site_models", output, data_dir, descent=descent, rule=rule
    )
    impressions_df = with_split(impressions(spark, data_dir), rule).drop("logged_at")
    return (folder / "coefficients").keep(
        lambda: fit_per_group(impressions_df, "site_id", descent, folder / "progress")
    )


def per_site_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Train and save a one-hot model per site, and return a summary of each."""
    coefficients_df = _load_or_fit_site_models(spark, data_dir, output, descent, rule)
    return coefficients_df.filter(col("n_train").isNotNull()).select(
        "site_id",
        "n_train",
        col("iterations").alias("rounds"),
        col("weight").alias("intercept"),
        "validation_loss",
    )


def score_site_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Score each test line with its site's model. Sites without a model get null predictions.

    Pass the ``output`` of ``per_site_models`` to reuse those models instead of retraining.
    """
    coefficients_df = _load_or_fit_site_models(spark, data_dir, output, descent, rule)
    test_df = filter_splits(with_split(impressions(spark, data_dir), rule), TEST)
    features_df = test_df.select("row_id", "site_id", "label", "features")
    return score_per_group(features_df, coefficients_df, "site_id").drop("n_unseen")
