"""One-hot encoding with a dictionary.

A vector is stored as sorted ``indices``, each with an implicit value of 1. A dictionary within the
broadcast limit is broadcast to avoid a shuffle. Otherwise, rows are batched and the distinct
categories of each batch are joined to the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from clickloom.operators.features import (
    CATEGORY_KEY,
    transform_features,
    explode_features,
    feature_entries,
    passthrough_columns,
)
from clickloom.operators.long_form import regroup_entries
from clickloom.operators.lookup import fits_broadcast, lookup, lookup_array
from clickloom.sources.workspace import checkpoint
from clickloom.tasks.categories import bundle_rows, unbundle_rows


def known_features(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per feature found in the dictionary, with its ``idx``."""
    return lookup(df, dictionary, CATEGORY_KEY, "inner", explode_features)


def lookup_categories(
    df: DataFrame, table: DataFrame, *value_cols: str
) -> Column | None:
    """Look up each row's features with ``lookup_array``, in a table with one row per category."""

    def build_key(feature_id: Column, value: Column) -> Column:
        return concat(feature_id.cast("string"), lit(":"), value)

    return lookup_array(
        transform_features(df, build_key),
        table,
        build_key(*map(col, CATEGORY_KEY)),
        *value_cols,
    )


def map_features_to_values(
    df: DataFrame, table: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each feature with its ``value_col`` from ``table``, dropping unmatched features.

    ``table`` can be any size and must be unique on ``group_cols`` plus the category key.
    Categories are deduplicated per batch before the join, avoiding hot keys and row explosion.
    """
    join_keys = [*group_cols, *CATEGORY_KEY]
    output_schema = StructType()
    values_type = ArrayType(table.schema[value_col].dataType)
    for field in df.schema:
        output_schema.add(
            field.name, values_type if field.name == "features" else field.dataType
        )
    key_ddl = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in explode_features(df).select(join_keys).dtypes
    )

    def unpack_batch(batch: pa.Table, batch_matches: pa.Table) -> pa.Table:
        return unbundle_rows(batch, batch_matches)

    batch_schema = f"categories array<struct<{key_ddl}>>, rows binary"
    batches = df.mapInArrow(partial(bundle_rows, group_cols), batch_schema)
    batches = checkpoint(batches.withColumn("_bundle", monotonically_increasing_id()))
    batch_keys = batches.select(
        col("_bundle").alias("_asker"),
        posexplode_outer("categories").alias("_code", "_key"),
    ).select("_asker", "_code", "_key.*")
    table = table.select(*join_keys, value_col)
    table = broadcast(table) if fits_broadcast(table) else table.hint("merge")
    matches = batch_keys.join(table, join_keys).select(
        "_asker", col("_code").alias("code"), col(value_col).alias("entry")
    )
    grouped_batches = batches.drop("categories").groupBy("_bundle")
    return grouped_batches.cogroup(matches.groupBy("_asker")).applyInArrow(
        unpack_batch, output_schema
    )


def encode_with_unknown(
    df: DataFrame, dictionary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace ``features`` with ``indices`` and ``unknown``, a sorted array of unmatched pairs.

    ``group_cols`` are additional join keys that match each row to its group's dictionary entries.
    """
    matches = None if group_cols else lookup_categories(df, dictionary, "idx")
    if matches is None:
        unknown = _pair_if_unknown(struct(*CATEGORY_KEY), col("idx"))
        return regroup_entries(
            lookup(
                df, dictionary, [*group_cols, *CATEGORY_KEY], "left", feature_entries
            ),
            passthrough_columns(df),
            sort_array(collect_set("idx")).alias("indices"),
            sort_array(collect_set(unknown)).alias("unknown"),
        )
    unknown = zip_with(transform_features(df, _pair), "_found.idx", _pair_if_unknown)
    return df.withColumn("_found", matches).select(
        *passthrough_columns(df),
        _sorted_set(col("_found.idx")).alias("indices"),
        _sorted_set(unknown).alias("unknown"),
    )


def onehot_encode(
    df: DataFrame,
    dictionary: DataFrame,
    unseen: Literal["ignore", "error"] = "ignore",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace ``features`` with one-hot ``indices``, keeping rows whose vector is empty.

    Categories missing from the dictionary are dropped, or fail the query if ``unseen="error"``.
    ``group_cols`` are additional join keys that match each row to its group's dictionary entries.
    """
    if unseen not in ("ignore", "error"):
        raise ValueError(f"unseen must be 'ignore' or 'error', not {unseen!r}")
    if unseen == "error":
        error = raise_error(concat(lit("unknown categories: "), to_json("unknown")))
        validated_indices = when(size("unknown") == 0, col("indices")).otherwise(error)
        encoded = encode_with_unknown(df, dictionary, group_cols)
        return encoded.withColumn("indices", validated_indices).drop("unknown")
    passthrough_cols = passthrough_columns(df)
    matches = None if group_cols else lookup_categories(df, dictionary, "idx")
    if matches is not None:
        return df.select(
            *passthrough_cols, _sorted_set(matches["idx"]).alias("indices")
        )
    indices = sort_array(array_distinct("features")).alias("indices")
    return map_features_to_values(df, dictionary, "idx", group_cols).select(
        *passthrough_cols, indices
    )


def _pair(feature_id: Column, value: Column) -> Column:
    return struct(feature_id.alias("feature_id"), value.alias("value"))


def _pair_if_unknown(pair: Column, idx: Column) -> Column:
    return when(idx.isNull() & pair["feature_id"].isNotNull(), pair)


def _sorted_set(items: Column) -> Column:
    return coalesce(sort_array(array_distinct(array_compact(items))), array())
