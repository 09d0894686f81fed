"""Exact category statistics for parsed rows.

Each statistic starts with a count per category. Counts are partially aggregated before the
shuffle, so a frequent category contributes only one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from clickloom.operators.dictionary import distinct_categories
from clickloom.operators.features import CATEGORY_KEY, explode_features
from clickloom.operators.hashing import with_buckets
from clickloom.operators.lookup import lookup
from clickloom.operators.ordering import running_totals
from clickloom.operators.splits import TRAIN
from clickloom.sources.workspace import checkpoint


def categories_per_feature(categories: DataFrame) -> DataFrame:
    """Return ``n_categories`` per feature, given a table of distinct categories."""
    return categories.groupBy("feature_id").agg(count("*").alias("n_categories"))


def cardinality(df: DataFrame) -> DataFrame:
    """Count the distinct values of each feature, ordered by feature."""
    return categories_per_feature(distinct_categories(df)).orderBy("feature_id")


def frequency_histogram(df: DataFrame) -> DataFrame:
    """Count categories per feature and ``band``, their frequency rounded down to a power of two."""
    counts = (
        explode_features(df).groupBy(CATEGORY_KEY).agg(count("*").alias("frequency"))
    )
    band = expr("shiftleft(1L, length(bin(frequency)) - 1)").alias("band")
    return counts.groupBy("feature_id", band).agg(
        count("*").alias("n_categories"), F.sum("frequency").alias("n_occurrences")
    )


def unseen_in_train(df: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Count the categories unseen in training, and their occurrences, per split and feature.

    All splits are counted in one aggregation to avoid a join with the training dictionary.
    """
    by_split = [
        struct(lit(name).alias("split"), count_if(col("split") == name).alias("n_rows"))
        for name in splits
    ]
    counts = (
        explode_features(df)
        .groupBy(CATEGORY_KEY)
        .agg(
            every(col("split") != TRAIN).alias("unseen"),
            array(*by_split).alias("tallies"),
        )
        .select("feature_id", "unseen", inline("tallies"))
        .filter(col("n_rows") > 0)
    )
    return counts.groupBy("split", "feature_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(col("unseen"), col("n_rows")).otherwise(0)).alias("n_unseen"),
        count_if("unseen").alias("n_unseen_categories"),
    )


def encoding_losses(df: DataFrame, splits: Sequence[str], width: int) -> DataFrame:
    """Compare each split's raw feature count with its one-hot and hashed vector entry counts."""
    with_counts = df.select("split", "features", size("features").alias("n_features"))
    hashed = (
        with_buckets(with_counts, width)
        .groupBy("split")
        .agg(
            F.sum("n_features").alias("n_features"),
            F.sum(size("indices")).alias("n_keys"),
            F.sum(size(array_distinct("indices"))).alias("hashed_entries"),
        )
    )
    unseen = (
        unseen_in_train(df, splits)
        .groupBy("split")
        .agg(F.sum("n_unseen").alias("n_unseen"))
    )
    onehot_entries = col("n_features") - coalesce("n_unseen", lit(0))
    return hashed.join(unseen, "split", "left").select(
        "split",
        "n_features",
        onehot_entries.alias("onehot_entries"),
        "n_keys",
        "hashed_entries",
    )


def growth_by_day(df: DataFrame) -> DataFrame:
    """Return the log line count, new category count and cumulative dictionary size per ``day``.

    The day is prepended as a synthetic feature so that one aggregation counts both categories
    and log lines.
    """
    with_day = array_prepend("features", col("day").cast("string"))
    is_day = col("feature_id") == 0
    daily_counts = (
        explode_features(df.withColumn("features", with_day))
        .groupBy(CATEGORY_KEY)
        .agg(F.min("day").alias("day"), count("*").alias("n_rows"))
        .groupBy("day")
        .agg(
            F.sum(when(is_day, col("n_rows"))).alias("n_rows"),
            count_if(~is_day).alias("new_categories"),
        )
    )
    return running_totals(daily_counts, ["day"], {"dictionary_size": "new_categories"})


def compute_feature_drift(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Measure the distribution drift of each feature present in both DataFrames.

    ``distance`` is the total variation distance between the feature's two value distributions.
    ``new_share`` is the fraction of its occurrences in ``after_df`` with a value not in
    ``before_df``.
    """
    combined = before_df.select("features", lit(False).alias("is_after")).unionByName(
        after_df.select("features", lit(True).alias("is_after"))
    )
    counts = checkpoint(
        explode_features(combined)
        .groupBy(CATEGORY_KEY)
        .agg(
            count_if(~col("is_after")).alias("before"),
            count_if("is_after").alias("after"),
        )
    )
    totals = (
        counts.groupBy("feature_id")
        .agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))
        .filter(least("all_before", "all_after") > 0)
    )
    share_before = col("before") / col("all_before")
    share_after = col("after") / col("all_after")
    n_new = F.sum(when(col("before") == 0, col("after")).otherwise(0))
    return (
        lookup(counts, totals, ["feature_id"], "inner")
        .groupBy("feature_id")
        .agg(
            least(F.sum(F.abs(share_before - share_after)) / 2, lit(1.0)).alias(
                "distance"
            ),
            (n_new / F.sum("after")).alias("new_share"),
        )
    )
