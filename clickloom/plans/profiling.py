"""Exact statistics on the log's categories, for choosing and sizing an encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, size, struct

from clickloom.functions.hashing import DEFAULT_WIDTH
from clickloom.model import HASHED, ONEHOT
from clickloom.operators import profiling
from clickloom.operators.dictionary import distinct_categories
from clickloom.operators.features import CATEGORY_KEY, explode_features
from clickloom.operators.hashing import hash_encode
from clickloom.operators.metrics import click_rates, sparsity
from clickloom.operators.ordering import with_position
from clickloom.operators.splits import TRAIN, SplitRule, filter_splits
from clickloom.plans.inputs import (
    dated_impressions,
    impressions,
    live_impressions,
    split_impressions,
)


def feature_cardinality(
    spark: SparkSession, data_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Count categories per feature in the training split. The counts sum to the one-hot width."""
    return profiling.cardinality(
        filter_splits(split_impressions(spark, data_dir, rule), TRAIN)
    )


def sorted_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct category with its position when sorted by feature id, then value."""
    return with_position(
        distinct_categories(impressions(spark, data_dir)), CATEGORY_KEY
    )


def category_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression count and unsmoothed click rate of each category."""
    return click_rates(explode_features(impressions(spark, data_dir)), *CATEGORY_KEY)


def category_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each feature's one-hot width comes from rare categories."""
    return profiling.frequency_histogram(impressions(spark, data_dir))


def unseen_feature_rates(
    spark: SparkSession, data_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Compute the rate of values unseen in training, per held-out split and feature."""
    held_out_splits = [name for name in rule.names if name != TRAIN]
    unseen_df = profiling.unseen_in_train(
        split_impressions(spark, data_dir, rule), held_out_splits
    )
    return unseen_df.withColumn("unseen_rate", col("n_unseen") / col("n_rows"))


def nonzero_counts(
    spark: SparkSession,
    data_dir: str,
    rule: SplitRule = SplitRule(),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Report how unseen categories and key or bucket collisions reduce nonzero counts per split."""
    return profiling.encoding_losses(
        split_impressions(spark, data_dir, rule), rule.names, width
    )


def sparsity_report(
    spark: SparkSession,
    data_dir: str,
    rule: SplitRule = SplitRule(),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Compare the width and mean nonzero fraction of one-hot and hashed training vectors."""
    train_df = filter_splits(split_impressions(spark, data_dir, rule), TRAIN)
    # Every training category is in the dictionary, so one-hot entries are counted without encoding.
    encodings = [
        (ONEHOT, distinct_categories(train_df).count(), col("n_features")),
        (HASHED, width, size("indices")),
    ]
    summaries = [
        struct(
            lit(encoder).alias("encoder"),
            lit(vector_width).cast("long").alias("width"),
            count("*").alias("n_rows"),
            coalesce(F.sum(n_entries), lit(0)).alias("n_entries"),
        )
        for encoder, vector_width, n_entries in encodings
    ]
    return (
        hash_encode(train_df.withColumn("n_features", size("features")), width)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("sparsity", sparsity(col("n_entries"), col("n_rows"), col("width")))
    )


def dictionary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily growth of the one-hot dictionary to help decide when hashing is needed."""
    return profiling.growth_by_day(dated_impressions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the archived log and live traffic."""
    return profiling.compute_feature_drift(
        impressions(spark, data_dir), live_impressions(spark, data_dir)
    )
