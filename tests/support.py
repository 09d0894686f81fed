"""Helpers for writing input tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.tables import SCHEMAS


@dataclass(eq=False)
class Case:
    """A job test case. ``tables`` and ``session`` name its input data and session fixtures."""

    job: Callable[..., DataFrame]
    tables: str
    session: str = "spark"
    settings: dict = field(default_factory=dict)

    def __str__(self) -> str:
        return "-".join([self.job.__name__, self.tables, self.session, *self.settings])


def parametrize_cases(cases: Iterable[Case]):
    """Parametrize a test by ``case``. The ``outcome`` fixture provides the job's result."""
    return pytest.mark.parametrize("case", list(cases), ids=str)


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to a table to simulate an incoming batch."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def describe_schema(table: pa.Table) -> str:
    """Return a table's column names and Spark types as a string."""
    fields = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in fields
    )


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def read_rows(data_dir: Path | str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(Path(data_dir) / f"{table_name}.parquet"))


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return pa.table(conn.sql(sql).arrow())


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.12g}"))
    return (0,) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that tables or tuple lists match in any order, with a relative float tolerance."""
    actual, expected = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
