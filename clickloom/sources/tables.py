"""Input table readers. Each table is a ``<name>.parquet`` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.sources.folder import Folder

SCHEMAS = {
    "click_log": "row_id long, site_id long, logged_at timestamp_ntz, line string",
    "live_log": (
        "impression_id long, site_id long, logged_at timestamp_ntz, received_at timestamp_ntz,"
        " line string"
    ),
    "served_predictions": (
        "impression_id long, scorer string, scored_at timestamp_ntz, probability double"
    ),
    "click_reports": "report_id long, impression_id long, reported_at timestamp_ntz, label double",
    "observations": "obs_id long, label double, feats array<struct<feature_id:int,value:string>>",
    "raw_vectors": "vector_id long, size int, indices array<int>, amounts array<double>",
    "feature_dictionaries": "dictionary_name string, feature_id int, value string, idx long",
    "stored_models": (
        "model_name string, encoder string, width long, intercept double, dictionary_name string"
    ),
    "model_weights": "model_name string, idx long, weight double",
    "events": (
        "event_id long, ts timestamp_ntz, user_id long, event_type string, value double,"
        " props string"
    ),
}

# The Parquet bytes per core at which Spark's default file splits use every core, and the
# minimum input size that justifies a separate task.
_SPLITTABLE_BYTES = 32 << 20
_TASK_BYTES = 192 << 10


def _table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _table_folder(spark, data_dir, name).path
    )


def spread(df: DataFrame, source: Folder, *unique_key: str) -> DataFrame:
    """Repartition a small DataFrame read from ``source`` ahead of expensive processing.

    Spark sizes scan tasks by bytes, which leaves most cores idle on a small table. Small tables
    are repartitioned across the cores, by ``unique_key`` if given. Large tables are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = source.size_in_bytes()
    n_partitions = min(cores, size_bytes // _TASK_BYTES)
    if n_partitions < 2 or size_bytes >= cores * _SPLITTABLE_BYTES:
        return df
    return df.repartition(n_partitions, *unique_key)


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *unique_key: str
) -> DataFrame:
    """Read a table and repartition it with ``spread`` if needed."""
    df = read_table(spark, data_dir, name)
    return spread(df, _table_folder(spark, data_dir, name), *unique_key)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema, using ``stream_files``."""
    folder = _table_folder(spark, data_dir, name)
    if folder.is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        folder = Folder(spark, str(data_dir)) / f"{{{name}.parquet}}"
    return stream_files(folder, SCHEMAS[name], batch_bytes)


def stream_files(
    folder: Folder, schema: StructType | str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files, limiting each micro-batch to about ``batch_bytes`` if given."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = folder.spark.readStream.options(maxFileAge="36500d")
    if batch_bytes is not None:
        reader = reader.options(maxBytesPerTrigger=batch_bytes)
    return reader.schema(schema).parquet(folder.path)
