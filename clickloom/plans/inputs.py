"""Shared readers that load and parse the input tables used by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators.features import (
    parse_lines,
    parse_observations,
    rejected_lines,
    valid_lines,
)
from clickloom.operators.splits import SplitRule
from clickloom.sources.click_log import ClickLog
from clickloom.sources.tables import read_repartitioned, read_table

# Names of the supplied dictionaries and models that jobs use by default.
LOG_DICTIONARY = "log_base"
OBSERVATION_DICTIONARY = "traits"
HASHED_MODEL = "hashed_current"
PREVIOUS_HASHED_MODEL = "hashed_previous"
ONEHOT_MODEL = "onehot_base"


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid archived log lines as ``(row_id, site_id, logged_at, label, features)``."""
    log = ClickLog(spark, data_dir)
    return parse_lines(log.spread(log.rows()))


def split_impressions(spark: SparkSession, data_dir: str, rule: SplitRule) -> DataFrame:
    """Read valid archived log lines as ``(row_id, split, label, features)``."""
    log = ClickLog(spark, data_dir)
    parsed_df = parse_lines(log.spread(log.split_rows(rule)))
    return parsed_df.select("row_id", "split", "label", "features")


def invalid_log_lines(spark: SparkSession, data_dir: str, rule: SplitRule) -> DataFrame:
    """Return the raw rows that ``split_impressions`` drops, with the reason in ``problem``."""
    return rejected_lines(ClickLog(spark, data_dir).split_rows(rule)).drop("split")


def dated_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid archived log lines with a non-null timestamp as ``(row_id, day, features)``."""
    dated_df = impressions(spark, data_dir).filter(col("logged_at").isNotNull())
    return dated_df.select(
        "row_id", col("logged_at").cast("date").alias("day"), "features"
    )


def live_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid live log lines, deduplicating queue redeliveries by ``impression_id``."""
    log_df = read_table(spark, data_dir, "live_log")
    return parse_lines(valid_lines(log_df).dropDuplicates(["impression_id"]))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all observations as ``(obs_id, label, features)``."""
    return parse_observations(
        read_repartitioned(spark, data_dir, "observations", "obs_id")
    )
