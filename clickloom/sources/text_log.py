"""Ingestion of text logs, which have one impression per line and no header or ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from clickloom.functions import lines
from clickloom.operators.lookup import lookup
from clickloom.operators.ordering import running_totals
from clickloom.sources.folder import Folder
from clickloom.sources.workspace import checkpoint, create_scratch_space

_FILE_SPLIT_COLUMNS = ["file", "offset"]


def find_first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first file or folder in ``paths`` that exists."""
    for path in map(str, paths):
        if Folder(spark, path).exists():
            return path
    raise FileNotFoundError(f"no log at any of: {', '.join(map(str, paths))}")


def load_or_ingest_text_log(paths: Sequence[str], table: Folder) -> DataFrame:
    """Return ``(line_no, line)`` rows from the first existing path, replacing tabs with commas.

    The log is ingested into ``table`` unless that already exists. Lines are numbered from 0 by
    file name and then by position in the file, regardless of how Spark splits the files.
    """
    spark = table.spark
    if not table.exists():
        lines_df = spark.read.text(find_first_existing_path(spark, paths)).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("serial"),
            lines.normalize_line(col("value")).alias("line"),
        )
        # The generated ids are nondeterministic across queries, so materialize them first.
        with create_scratch_space(spark) as scratch:
            table.write(_add_line_numbers(scratch.store(lines_df)))
    return table.read()


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Offset each split's consecutive ids to get line numbers, sorting only per-split counts."""
    # Hashing the paths in the join key keeps even a million splits within the broadcast limit.
    join_keys = {
        "task": shiftright("serial", 33),
        "piece": xxhash64(*_FILE_SPLIT_COLUMNS),
    }
    keyed_df = lines_df.withColumns(join_keys)
    split_stats = keyed_df.groupBy(*_FILE_SPLIT_COLUMNS, *join_keys).agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    offsets = running_totals(
        split_stats, _FILE_SPLIT_COLUMNS, {"lines_so_far": "n_lines"}
    ).select(*join_keys, (col("lines_so_far") - 1 - col("last_serial")).alias("shift"))
    joined_df = lookup(keyed_df, checkpoint(offsets), list(join_keys), "inner")
    return joined_df.select((col("serial") + col("shift")).alias("line_no"), "line")
