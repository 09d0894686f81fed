"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.folder import Folder, ScratchSpace

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        path = tempfile.mkdtemp(prefix="clickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_unique_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path in the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_job_folder(
    spark: SparkSession,
    job: str,
    output: str | None,
    source: Any = None,
    **settings: Any,
) -> Folder:
    """Return a job's output folder: ``output`` if given, or a new path in the shared folder.

    Reusing ``output`` resumes the job, and requires the same ``source`` and settings.
    """
    folder = (
        new_unique_folder(spark, job) if output is None else Folder(spark, str(output))
    )
    folder.pin({"job": job, "source": source, **settings})
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, preserving its partitions."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_scratch_space(spark: SparkSession) -> ScratchSpace:
    """Create scratch space for a temporary table in the shared folder."""
    return ScratchSpace(get_shared_folder(spark))
