"""Corpus tables, each stored as a ``<name>.parquet`` file or folder in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.folder import Folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    folder = Folder(spark, str(data_dir)) / f"{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(folder.path)
