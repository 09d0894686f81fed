"""One-hot dictionaries: ``(feature_id, value, idx)`` tables with one index space for all features.

A dictionary grows with the click log, so it is always kept as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from clickloom.operators.features import CATEGORY_KEY, explode_features
from clickloom.operators.lookup import USES, lookup
from clickloom.operators.ordering import with_position


def distinct_categories(df: DataFrame) -> DataFrame:
    """Return the distinct ``(feature_id, value)`` pairs in ``df``."""
    return explode_features(df.select("features")).distinct()


def fit_dictionary(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Index categories from 0 in sorted order, so the indices are deterministic.

    Each entry includes its frequency in ``USES``, which lookups use to detect hot keys. With
    ``group_cols``, each group gets its own entries.
    """
    key_cols = [*group_cols, *CATEGORY_KEY]
    counts = explode_features(df).groupBy(key_cols).agg(count("*").alias(USES))
    return with_position(counts, key_cols, "idx").select(*key_cols, "idx", USES)


def index_new_categories(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Return entries for unseen categories, with indices starting after the current maximum."""
    max_idx = dictionary.agg(coalesce(F.max("idx"), lit(-1))).first()[0]
    unseen = distinct_categories(df).join(dictionary, CATEGORY_KEY, "left_anti")
    return with_position(unseen, CATEGORY_KEY, "idx").withColumn(
        "idx", col("idx") + max_idx + 1
    )


def with_dictionary_size(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the dictionary's entry count, which is also the vector width, as ``size``."""
    return df.withColumn("size", lit(dictionary.count()).cast("long"))


def has_duplicate_indices(dictionary: DataFrame) -> bool:
    """Return whether any two categories share an index."""
    return not dictionary.groupBy("idx").count().filter(col("count") > 1).isEmpty()


def audit_dictionary(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Check that the indices of each dictionary in ``entries`` are exactly ``0..size-1``."""
    sizes = entries.groupBy(*group_cols).agg(
        count("*").alias("size"), count_distinct("feature_id").alias("n_features")
    )
    index_counts = entries.groupBy(*group_cols, "idx").agg(
        count("*").alias("n_holders")
    )
    in_range = col("idx").between(0, col("size") - 1)
    violations = (
        lookup(index_counts, sizes, group_cols, "inner")
        .groupBy(*group_cols, "size", "n_features")
        .agg(
            count_if(col("n_holders") > 1).alias("n_shared"),
            F.sum(when(in_range, 0).otherwise(col("n_holders"))).alias(
                "n_out_of_range"
            ),
            (col("size") - count_if(in_range)).alias("n_unused"),
        )
    )
    return violations.withColumn(
        "usable", greatest("n_shared", "n_out_of_range", "n_unused") == 0
    )
