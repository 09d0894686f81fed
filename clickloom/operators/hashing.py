"""Feature hashing, which needs no fitting or shuffle, and hash collision reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from clickloom.functions.hashing import (
    DEFAULT_WIDTH,
    digest_bucket,
    digest_buckets,
    digests,
    hash_key,
    md5_digits,
    count_occurrences,
)
from clickloom.operators.features import (
    CATEGORY_KEY,
    explode_features,
    hash_keys,
    passthrough_columns,
)
from clickloom.sources.memory import create_local_df


def _category_key() -> Column:
    return hash_key(col("feature_id"), col("value"))


def with_digests(df: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``digests`` of the row's distinct keys."""
    distinct_keys = array_distinct(hash_keys(df))
    return df.select(*passthrough_columns(df), digests(distinct_keys).alias("digests"))


def with_buckets(df: DataFrame, width: int) -> DataFrame:
    """Replace ``features`` with unsorted bucket ``indices``, one per distinct key (may repeat)."""
    hashed = with_digests(df).withColumn(
        "indices", digest_buckets(col("digests"), width)
    )
    return hashed.drop("digests")


def with_buckets_at_widths(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Like ``with_buckets``, with one row per ``width``. Each key is hashed only once."""
    variants = [
        struct(
            lit(width).alias("width"),
            digest_buckets(col("digests"), width).alias("indices"),
        )
        for width in dict.fromkeys(widths)
    ]
    return with_digests(df).select(
        *passthrough_columns(df), inline_outer(array(*variants))
    )


def count_buckets(df: DataFrame) -> DataFrame:
    """Sort and deduplicate ``indices``, and add the frequency of each index as ``counts``."""
    sorted_indices = col("_ascending")
    return (
        df.withColumn("_ascending", sort_array("indices"))
        .withColumn("indices", array_distinct(sorted_indices))
        .withColumn("counts", count_occurrences(sorted_indices, col("indices")))
        .drop("_ascending")
    )


def hash_encode(df: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Replace ``features`` with a sparse vector: ``counts`` of distinct keys at ``indices``."""
    return count_buckets(with_buckets(df, width))


def bucket_mapping(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each row by distinct ``hash_key`` and add a ``bucket_<width>`` column per width."""
    key = explode_outer(array_distinct(hash_keys(df))).alias("hash_key")
    keyed = df.select(*passthrough_columns(df), key).filter(col("hash_key").isNotNull())
    return keyed.withColumns(
        {
            f"bucket_{width}": digest_bucket(md5_digits(col("hash_key")), width)
            for width in widths
        }
    )


def collision_sweep(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """How the distinct keys of all rows crowd into buckets, for each number of buckets."""
    widths = list(dict.fromkeys(widths))
    keys = explode_features(df).select(_category_key().alias("key")).distinct()
    bucket_assignments = [
        struct(
            lit(width).alias("n_buckets"),
            digest_bucket(col("digest"), width).alias("bucket"),
        )
        for width in widths
    ]
    bucket_loads = (
        keys.select(md5_digits(col("key")).alias("digest"))
        .select(inline(array(*bucket_assignments)))
        .groupBy("n_buckets", "bucket")
        .agg(count("*").alias("load"))
        .drop("bucket")
    )
    zero_loads = create_local_df(
        df.sparkSession, [(w, 0) for w in widths], "n_buckets int, load long"
    )
    load = col("load")
    return (
        bucket_loads.unionByName(zero_loads)
        .groupBy("n_buckets")
        .agg(
            F.sum(load).alias("n_keys"),
            count_if(load > 0).alias("used_buckets"),
            F.sum(when(load > 1, load).otherwise(0)).alias("colliding_keys"),
            F.max(load).alias("max_load"),
        )
    )


def find_key_collisions(df: DataFrame) -> DataFrame:
    """Find categories that share a hash key, and count the rows in which they co-occur."""
    keys = col("keys")
    duplicate_keys = F.filter(keys, lambda key, i: key == get(keys, i + 1))
    annotated = df.select("features", sort_array(hash_keys(df)).alias("keys")).select(
        "features", duplicate_keys.alias("repeated")
    )
    counts = (
        explode_features(annotated)
        .groupBy(CATEGORY_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if(array_contains("repeated", _category_key())).alias(
                "n_merged_rows"
            ),
        )
    )
    # A key maps to at most one category per feature id digit, so these window partitions are tiny.
    categories_per_key = count("*").over(Window.partitionBy("hash_key"))
    return (
        counts.withColumn("hash_key", _category_key())
        .withColumn("spellings", categories_per_key)
        .filter(col("spellings") > 1)
        .select(*CATEGORY_KEY, "hash_key", "n_rows", "n_merged_rows")
    )


def explain_buckets(df: DataFrame, weights: DataFrame, width: int) -> DataFrame:
    """Return the weight, category count and most frequent category of each non-empty bucket."""
    counts = explode_features(df).groupBy(CATEGORY_KEY).agg(count("*").alias("n_rows"))
    most_frequent = F.min(struct(-col("n_rows"), *CATEGORY_KEY, "n_rows"))
    bucket = digest_bucket(md5_digits(_category_key()), width).alias("bucket")
    buckets = counts.groupBy(bucket).agg(
        count("*").alias("n_categories"), most_frequent.alias("top")
    )
    return buckets.join(weights, col("bucket") == col("idx"), "left").select(
        "bucket",
        coalesce("weight", lit(0.0)).alias("weight"),
        "n_categories",
        col("top.feature_id").alias("top_feature_id"),
        col("top.value").alias("top_value"),
        col("top.n_rows").alias("top_rows"),
    )
