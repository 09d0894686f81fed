"""Helpers for creating DataFrames from in-memory Python data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Category = tuple[int, str]
Observations = DataFrame | Iterable[Sequence[Category]]
Dictionary = DataFrame | Mapping[Category, int] | Iterable[tuple[int, str, int]]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not start Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_observations_df(spark: SparkSession, observations: Observations) -> DataFrame:
    """Convert lists of ``(feature_id, value)`` pairs to ``(obs_id, feats)`` rows.

    IDs start at 0. A DataFrame input is returned unchanged.
    """
    if isinstance(observations, DataFrame):
        return observations
    schema = "obs_id long, feats array<struct<feature_id:int,value:string>>"
    return create_local_df(spark, enumerate(observations), schema)


def to_dictionary_df(spark: SparkSession, dictionary: Dictionary) -> DataFrame:
    """Convert a DataFrame, triples or a mapping to ``(feature_id, value, idx)`` rows."""
    if isinstance(dictionary, DataFrame):
        return dictionary.select("feature_id", "value", "idx")
    if isinstance(dictionary, Mapping):
        dictionary = [(*category, idx) for category, idx in dictionary.items()]
    return create_local_df(spark, dictionary, "feature_id int, value string, idx long")
