"""Ingestion, validation and parsing of the raw log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from clickloom.functions import lines
from clickloom.operators import features
from clickloom.plans.inputs import impressions
from clickloom.sources.click_log import LINES, ClickLog
from clickloom.sources.text_log import load_or_ingest_text_log
from clickloom.sources.workspace import resolve_job_folder


def ingest_text_log(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    fallbacks: Sequence[str] = (),
) -> DataFrame:
    """Ingest a tab- or comma-separated log with normalized delimiters and stable line numbers.

    If ``location`` does not exist, the first existing path in ``fallbacks`` is read. Any job that
    reads the archived log can use ``output`` as its input.
    """
    locations = [str(path) for path in (location, *fallbacks)]
    folder = resolve_job_folder(spark, "ingest_text_log", output, locations)
    return load_or_ingest_text_log(locations, folder / LINES)


def normalize_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace tabs with commas and remove line feeds in all raw lines, including invalid ones."""
    log_df = ClickLog(spark, data_dir).rows()
    return log_df.select("row_id", lines.normalize_line(col("line")).alias("line"))


def validate_click_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    usual_features: int = features.DEFAULT_N_FEATURES,
) -> DataFrame:
    """Split the log into clean and quarantine tables, and return the lines with validation issues.

    A line with an unexpected field count is flagged but not rejected, as it is still usable.
    """
    folder = resolve_job_folder(
        spark, "validate_click_log", output, data_dir, features=usual_features
    )
    validated_df = features.with_problems(
        ClickLog(spark, data_dir).rows(), usual_features
    )
    validated_df = validated_df.withColumn("rejected", ~lines.is_valid(col("line")))
    quarantine_df = (folder / "quarantine").keep(
        lambda: validated_df.filter("rejected")
    )
    clean_df = (folder / "clean").keep(lambda: validated_df.filter("NOT rejected"))
    flagged_df = quarantine_df.unionByName(clean_df.filter(col("problem").isNotNull()))
    return flagged_df.select("row_id", "problem", "n_features", "rejected")


def parse_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into a numeric label and a positional array of feature values."""
    return features.parse_lines(ClickLog(spark, data_dir).rows()).select(
        "row_id",
        "label",
        size("features").alias("n_features"),
        col("features").alias("feature_values"),
    )


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid lines into long format, with one row per feature."""
    exploded_df = features.explode_features(impressions(spark, data_dir))
    return exploded_df.select("row_id", "feature_id", "value", "label")
