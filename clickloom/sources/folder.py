"""Parquet table folders with atomic writes.

Each table is written to a sibling staging folder and then renamed, so an interrupted job leaves
no partial table and a restarted job can detect completed outputs. Nothing is ever overwritten.
Like streaming checkpoints, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, is_dataclass
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

# Spark's readers skip files and folders whose names start with an underscore.
_METADATA_FILE = "_table.json"
_STAGING_PREFIX = "_staging-"


@dataclass(frozen=True)
class Folder:
    """A file system path and the SparkSession used to read and write it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._location.getParent().toString() or ".")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def has_table(self) -> bool:
        return (self / _METADATA_FILE).exists()

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def numbered(self, partition_column: str) -> list[int]:
        """Return the sorted integer values of the ``<partition_column>=<number>`` subfolders."""
        if not self.exists():
            return []
        # A long-running stream has thousands of batches, so fetch the listing as a single string
        # to avoid a Py4J round trip per entry.
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(map(int, re.findall(rf"/{partition_column}=(\d+)[,}}]", listing)))

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically write ``df`` with small JSON ``properties``. The folder must not exist."""
        with self._staged() as staging:
            df.write.partitionBy(*partition_by).parquet(staging.path)
            metadata = {"schema": df.schema.jsonValue(), "properties": properties or {}}
            (staging / _METADATA_FILE)._write_json(metadata)
        _log.info("stored %s", self.path)

    def read(self) -> DataFrame:
        """Read the table with its original schema and column order, even if it is empty."""
        schema = StructType.fromJson(self._description()["schema"])
        return self.spark.read.schema(schema).parquet(self.path).select(schema.names)

    def properties(self) -> dict[str, Any]:
        """Return the properties saved with the table."""
        return self._description()["properties"]

    def keep(
        self,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Read the table, calling ``build`` to materialise it only if it does not exist yet."""
        if self.exists():
            _log.info("kept %s from an earlier run", self.path)
        else:
            self.write(build(), partition_by, properties)
        return self.read()

    def rename(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"could not publish {target.path}; is another job writing it?"
            )

    def pin(self, settings: Mapping[str, Any]) -> None:
        """Record the job's settings, rejecting changes once this folder contains results."""
        requested = json.loads(json.dumps(settings, default=_as_json))
        settings_folder = self / "_settings"
        n_versions = len(settings_folder.numbered("version"))
        if n_versions:
            existing = (settings_folder / f"version={n_versions - 1}")._read_json()
            if existing == requested:
                return
            if self._has_results():
                raise ValueError(
                    f"{self.path} holds results for {existing}, not for {requested}"
                )
        with (settings_folder / f"version={n_versions}")._staged() as staging:
            staging._write_json(requested)

    def _has_results(self) -> bool:
        statuses = self._files.listStatus(self._location)
        return any(
            not status.getPath().getName().startswith("_") for status in statuses
        )

    def _description(self) -> dict[str, Any]:
        if not self.has_table():
            raise FileNotFoundError(f"no job has stored a table at {self.path}")
        return (self / _METADATA_FILE)._read_json()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @contextmanager
    def _staged(self) -> Iterator[Folder]:
        """Yield a sibling staging path and rename it to this path if the block succeeds."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        staging = self.parent / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            yield staging
            staging.rename(self)
        finally:
            self._files.delete(staging._location, True)

    def _write_json(self, content: Mapping[str, Any]) -> None:
        stream = self._files.create(self._location, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def _read_json(self) -> dict[str, Any]:
        stream = self._files.open(self._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def _as_json(setting: Any) -> dict[str, Any] | str:
    return asdict(setting) if is_dataclass(setting) else str(setting)


class ScratchSpace:
    """Context manager for one temporary table at a time, at a unique path under ``parent``.

    Unlike a checkpoint, the table supports column and partition pruning and is deleted promptly.
    """

    def __init__(self, parent: Folder) -> None:
        self._parent = parent
        self._stored: Folder | None = None

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the temporary table with ``df``, which may be derived from the previous one."""
        folder = self._parent / f"scratch-{uuid.uuid4().hex}"
        folder.write(df, partition_by)
        self.clear()
        self._stored = folder
        return folder.read()

    def clear(self) -> None:
        """Delete the current temporary table, if any."""
        if self._stored is not None:
            self._stored._files.delete(self._stored._location, True)
            self._stored = None
