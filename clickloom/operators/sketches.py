"""Approximate statistics that use small mergeable sketches to avoid shuffling the vocabulary."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from clickloom.operators.features import CATEGORY_KEY, explode_features
from clickloom.sources.workspace import checkpoint

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, with a standard error below 0.6%.
_LOG_REGISTERS = 15

# A frequent-items sketch with m counters over n items has an error of at most this times n/m.
_FREQUENT_ITEMS_ERROR = 3.5

# One task merges a group's partial sketches, so inputs are coalesced to this many partitions.
_MAX_SUMMARIES = 16_384


def _line_count() -> Column:
    """Count log lines after exploding: each has one row with feature id 0, or null if empty."""
    return count_if(col("feature_id").isNull() | (col("feature_id") == 0))


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return exact ``n_rows`` and ``n_empty`` and an approximate distinct count per feature."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), _LOG_REGISTERS)
    return (
        explode_features(df.coalesce(_MAX_SUMMARIES))
        .groupBy("feature_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value") == "").alias("n_empty"),
            hll_sketch_estimate(sketch).alias("approx_categories"),
        )
    )


def frequent_categories(df: DataFrame, min_share: float) -> DataFrame:
    """Find all categories in at least ``min_share`` of the log lines, and none below half that.

    Each feature uses a fixed number of counters, which limits the error of ``approx_rows`` to
    ``min_share / 8`` of the lines. This is a worst-case bound, not a probabilistic one.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be in (0, 1], not {min_share}")
    n_counters = math.ceil(8 * _FREQUENT_ITEMS_ERROR / min_share)
    # A line has one value per feature, so at most this many values can reach min_share / 2.
    n_candidates = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", col("value"), lit(n_candidates), lit(n_counters)
    )
    summaries = checkpoint(
        explode_features(df.coalesce(_MAX_SUMMARIES), keep_empty=True)
        .groupBy("feature_id")
        .agg(top_k.alias("top"), _line_count().alias("n_lines"))
    )
    total_rows = summaries.agg(F.sum("n_lines")).first()[0] or 0
    return (
        summaries.filter(col("feature_id").isNotNull())
        .select("feature_id", inline("top").alias("value", "approx_rows"))
        .filter(col("approx_rows") >= 0.75 * min_share * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )


def approx_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], rank_error: float = 1e-4
) -> DataFrame:
    """Estimate percentiles of ``column`` with a rank error of at most ``rank_error * n_rows``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = df.coalesce(_MAX_SUMMARIES).agg(
        count("*").alias("n_rows"),
        percentile_approx(column, fractions, math.ceil(1 / rank_error)).alias("found"),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "found")).alias("pct", column)
    return summary.select("n_rows", pairs).select("pct", "n_rows", column)


def daily_sketches(df: DataFrame) -> DataFrame:
    """Return the exact ``n_rows`` and a HyperLogLog ``sketch`` of the categories per ``day``."""
    category_hash = when(col("feature_id").isNotNull(), xxhash64(*CATEGORY_KEY))
    return (
        explode_features(df.coalesce(_MAX_SUMMARIES), keep_empty=True)
        .groupBy("day")
        .agg(
            _line_count().alias("n_rows"),
            hll_sketch_agg(category_hash, _LOG_REGISTERS).alias("sketch"),
        )
    )


def merge_sketches(daily_df: DataFrame, *group_by: str) -> DataFrame:
    """Merge daily sketches into total ``n_rows`` and the dictionary's ``approx_size`` per group."""
    return daily_df.groupBy(*group_by).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_size"),
    )


def rolling_cardinality(daily_df: DataFrame, days: int) -> DataFrame:
    """Merge sketches over a trailing window of ``days`` calendar days for each input day."""
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    window_ends = explode(sequence("day", date_add("day", days - 1))).alias("day")
    windows = merge_sketches(daily_df.select(window_ends, "n_rows", "sketch"), "day")
    return windows.join(daily_df.select("day"), "day", "left_semi")
