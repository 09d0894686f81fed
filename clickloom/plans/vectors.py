"""Jobs that process raw numeric vectors and stored model weight vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode

from clickloom.operators import vectors
from clickloom.operators.lookup import lookup
from clickloom.sources.tables import read_table


def assemble_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw vectors and convert the well-formed ones to sparse format, sorted by index."""
    assembled_df = vectors.assemble(read_table(spark, data_dir, "raw_vectors"))
    return assembled_df.select("vector_id", "size", "well_formed", "indices", "amounts")


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well-formed vector's dot product with every stored model of the same size."""
    models_by_size_df = (
        read_table(spark, data_dir, "stored_models")
        .groupBy(col("width").alias("size"))
        .agg(collect_list("model_name").alias("model_names"))
    )
    pairs_df = (
        lookup(
            assemble_sparse_vectors(spark, data_dir),
            models_by_size_df,
            ["size"],
            "inner",
        )
        .filter("well_formed")
        .select(
            "vector_id",
            explode("model_names").alias("model_name"),
            "indices",
            "amounts",
        )
    )
    weights_df = read_table(spark, data_dir, "model_weights")
    return vectors.dot(pairs_df, weights_df, "amounts", per=["model_name"])


def lowest_weights(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each stored model's ``k`` lowest weights, which reduce click probability the most."""
    widths_df = read_table(spark, data_dir, "stored_models").select(
        "model_name", "width"
    )
    return vectors.lowest_weights(
        read_table(spark, data_dir, "model_weights"), widths_df, k
    )
