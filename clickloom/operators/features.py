"""Parse raw lines and ragged arrays into a ``features`` column, and explode it to long form.

``features`` is either an array of values whose positions are the feature ids, as in a log line,
or an array of distinct ``(feature_id, value)`` pairs. Every encoder accepts both formats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    inline_outer,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from clickloom.functions import lines
from clickloom.functions.categories import clean_pairs
from clickloom.functions.hashing import hash_key
from clickloom.operators.long_form import ITEM, PLACE, unnested

CATEGORY_KEY = ["feature_id", "value"]

# A standard log line has 13 counters followed by 26 tokens.
DEFAULT_N_COUNTERS = 13
DEFAULT_N_FEATURES = 39


def valid_lines(log_df: DataFrame) -> DataFrame:
    """Return the rows whose ``line`` starts with a valid label."""
    return log_df.filter(lines.is_valid(col("line")))


def rejected_lines(log_df: DataFrame) -> DataFrame:
    """Return the invalid rows with the rejection reason added as ``problem``."""
    line = col("line")
    return log_df.filter(~lines.is_valid(line)).withColumn(
        "problem", lines.rejection(line)
    )


def with_problems(
    log_df: DataFrame, expected_n_features: int = DEFAULT_N_FEATURES
) -> DataFrame:
    """Add ``n_features`` and ``problem`` (``field_count`` for valid lines of unexpected length)."""
    line = col("line")
    count_mismatch = when(col("n_features") != expected_n_features, "field_count")
    counted = log_df.withColumn("n_features", lines.feature_count(line))
    return counted.withColumn(
        "problem", coalesce(lines.rejection(line), count_mismatch)
    )


def parse_lines(log_df: DataFrame) -> DataFrame:
    """Return the valid rows, replacing ``line`` with the parsed ``label`` and ``features``."""
    line = col("line")
    parsed_cols = {"label": lines.label(line), "features": lines.feature_values(line)}
    return valid_lines(log_df).withColumns(parsed_cols).drop("line")


def parse_observations(observations: DataFrame) -> DataFrame:
    """Replace the ragged array ``feats`` with cleaned ``features``, keeping all rows."""
    return observations.withColumn("features", clean_pairs(col("feats"))).drop("feats")


def passthrough_columns(rows: DataFrame) -> list[str]:
    """Return the columns that an encoder passes through unchanged."""
    return [name for name in rows.columns if name != "features"]


def explode_features(rows: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``features`` into one row per feature, with ``feature_id`` and ``value`` columns.

    With ``keep_empty``, a row without features is kept as one row with nulls in both columns.
    """
    # For an inner explode Spark adds a size filter that would parse every line two more times.
    if _is_positional(rows):
        category = posexplode_outer("features").alias(*CATEGORY_KEY)
    else:
        category = inline_outer("features")
    exploded = rows.select(*passthrough_columns(rows), category)
    return exploded if keep_empty else exploded.filter(col("feature_id").isNotNull())


def feature_entries(rows: DataFrame) -> DataFrame:
    """Explode features into entries that ``regroup_entries`` can aggregate back into rows."""
    entries = unnested(rows, "features")
    if _is_positional(rows):
        return entries.withColumn("feature_id", col(PLACE)).withColumnRenamed(
            ITEM, "value"
        )
    return entries.select("*", f"{ITEM}.*").drop(ITEM)


def transform_features(
    rows: DataFrame, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(feature_id, value)`` to each of a row's features, returning an array."""
    if _is_positional(rows):
        return transform("features", lambda value, feature_id: func(feature_id, value))
    return transform("features", lambda pair: func(pair["feature_id"], pair["value"]))


def feature_count(rows: DataFrame) -> Column:
    """Count a row's features, ignoring pairs with a null feature id."""
    features = (
        "features" if _is_positional(rows) else array_compact("features.feature_id")
    )
    return zeroifnull(array_size(features))


def hash_keys(rows: DataFrame) -> Column:
    """Return the hash key of each feature in a row. Different features can produce the same key."""
    return transform_features(rows, hash_key)


def _is_positional(rows: DataFrame) -> bool:
    return isinstance(rows.schema["features"].dataType.elementType, StringType)
