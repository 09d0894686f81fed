"""Feature hashing for logs, variable-length lists and typed tables, with collision analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, weekday

from clickloom.functions.categories import columns_to_feature_values, bin_counters
from clickloom.functions.hashing import DEFAULT_WIDTH
from clickloom.model import HASHED
from clickloom.operators import hashing
from clickloom.operators.splits import SplitRule
from clickloom.plans.inputs import (
    HASHED_MODEL,
    impressions,
    invalid_log_lines,
    observations,
    split_impressions,
)
from clickloom.sources.encoded import keep_hashed_vectors
from clickloom.sources.models import Catalog
from clickloom.sources.tables import read_repartitioned
from clickloom.sources.workspace import resolve_job_folder


def hash_encode_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: SplitRule = SplitRule(),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Write labelled hashed vectors for every split, and quarantine invalid lines."""
    encoded_df = hashing.hash_encode(split_impressions(spark, data_dir, rule), width)
    folder = resolve_job_folder(
        spark, "hash_encode_log", output, data_dir, rule=rule, width=width
    )
    (folder / "quarantine").keep(lambda: invalid_log_lines(spark, data_dir, rule))
    return keep_hashed_vectors(folder / "vectors", lambda: encoded_df, width)


def hash_bucket_mapping(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (4, 100)
) -> DataFrame:
    """Map each observation's hash keys to their buckets at each width."""
    return hashing.bucket_mapping(observations(spark, data_dir).drop("label"), widths)


def hash_bucket_counts(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (4, 100, DEFAULT_WIDTH)
) -> DataFrame:
    """Hash every observation into one count vector per width."""
    buckets_df = hashing.with_buckets_at_widths(
        observations(spark, data_dir).drop("label"), widths
    )
    return hashing.count_buckets(buckets_df).withColumnRenamed("width", "n_buckets")


def hash_encode_typed_columns(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Hash-encode the events table, producing the same vectors as an equivalent text log."""
    features = columns_to_feature_values(
        col("user_id"), hour("ts"), weekday("ts"), col("props")
    )
    events_df = read_repartitioned(spark, data_dir, "events").select(
        "event_id",
        col("event_type").eqNullSafe("click").cast("double").alias("label"),
        features.alias("features"),
    )
    return hashing.hash_encode(events_df, width)


def hash_collision_sweep(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (4, 100, DEFAULT_WIDTH, 2**20, 2**24),
) -> DataFrame:
    """Count bucket collisions over the log's full vocabulary to help choose a width."""
    return hashing.collision_sweep(impressions(spark, data_dir), widths)


def merged_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct categories that share a hash key and therefore collide at every width."""
    return hashing.find_key_collisions(impressions(spark, data_dir))


def explain_hashed_weights(
    spark: SparkSession, data_dir: str, model: str = HASHED_MODEL
) -> DataFrame:
    """Map a hashed model's buckets back to categories, applying its counter binning if any."""
    stored_model = Catalog(spark, data_dir).model(model)
    if stored_model.encoder != HASHED:
        raise ValueError(
            f"{model!r} has no buckets: its encoder is {stored_model.encoder!r}"
        )
    features = bin_counters(col("features"), stored_model.binned_counters).alias(
        "features"
    )
    features_df = impressions(spark, data_dir).select(features)
    return hashing.explain_buckets(
        features_df, stored_model.weights, stored_model.width
    )
