"""Build categorical feature arrays from inputs other than raw log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    length,
    lit,
    struct,
    transform,
    when,
)


def clean_pairs(pairs: Column) -> Column:
    """Clean and deduplicate a variable-length array of ``(feature_id, value)`` pairs.

    A null array becomes empty, pairs with a null feature id are dropped and null values become ``''``.
    """
    pairs_with_id = F.filter(pairs, lambda pair: pair["feature_id"].isNotNull())
    filled_pairs = transform(
        pairs_with_id,
        lambda pair: struct(
            pair["feature_id"].alias("feature_id"),
            coalesce(pair["value"], lit("")).alias("value"),
        ),
    )
    return coalesce(array_distinct(filled_pairs), array())


def columns_to_feature_values(*columns: Column) -> Column:
    """Convert typed columns to an array of positional strings, as in the text log format."""
    return array(*(coalesce(column.cast("string"), lit("")) for column in columns))


def bin_counters(values: Column, n_counters: int) -> Column:
    """Replace non-negative integers in the first ``n_counters`` values with their log2 bin.

    Counter cardinality is too high to learn one weight per value, and adjacent values carry
    nearly the same signal. All other values are left unchanged.
    """

    def bin_value(value: Column, feature_id: Column) -> Column:
        is_count = (feature_id < n_counters) & value.rlike(r"\A[0-9]{1,18}\z")
        magnitude = length(F.bin(value.cast("long") + 1)).cast("string")
        return when(is_count, concat(lit("["), magnitude, lit("]"))).otherwise(value)

    return transform(values, bin_value) if n_counters else values
