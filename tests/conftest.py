from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clickloom import limits
from clickloom.session import build_session
from tests.by_hand import split_of
from tests.odd_tables import START, odd_tables
from tests.support import add_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.driver.memory": "6g",
            # For thousands of tiny queries, JIT optimisation costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with limits low enough that tiny tables exercise the large-scale code paths.

    It also overrides settings that must not affect results.
    """
    session = spark.newSession()
    settings = {
        limits.BROADCAST_BYTES.setting: "256",
        limits.INLINE_WIDTH.setting: "0",
        limits.GROUP_BYTES.setting: "4000",
        limits.HOT_KEY_SAMPLING.setting: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample() -> str:
    """The smallest realistic sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """A realistic sample dataset large enough to train a meaningful model."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    """Small tables of edge-case rows, each split across two files."""
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables().items():
        add_file(folder, table, rows[::2])
        add_file(folder, table, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """A dataset in which every table except ``stored_models`` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for table, rows in odd_tables().items():
        add_file(folder, table, rows if table == "stored_models" else [])
    return str(folder)


def _write_tables_with_log(folder: Path, click_log: list[tuple]) -> str:
    for table, rows in (odd_tables() | {"click_log": click_log}).items():
        add_file(folder, table, rows)
    return str(folder)


@pytest.fixture(scope="session")
def bare_clicks(spark, tmp_path_factory) -> str:
    """A click log with only positive labels and no features, all in the train split."""
    click_log = [
        (row_id, 1, START, "1") for row_id in range(9) if split_of(row_id) == "train"
    ]
    return _write_tables_with_log(tmp_path_factory.mktemp("bare"), click_log)


@pytest.fixture(scope="session")
def no_train(spark, tmp_path_factory) -> str:
    """A click log with only held-out rows."""
    click_log = [
        row for row in odd_tables()["click_log"] if split_of(row[0]) != "train"
    ]
    return _write_tables_with_log(tmp_path_factory.mktemp("held_out"), click_log)


@pytest.fixture(scope="module")
def running_cases(request, spark):
    """Run the module's selected cases concurrently, since a single tiny job is mostly idle."""

    def run_case(case, session, data_dir):
        return case.job(session, data_dir, **case.settings).toArrow()

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(
            run_case, case, *map(request.getfixturevalue, (case.session, case.tables))
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
    spark.catalog.clearCache()


@pytest.fixture
def outcome(running_cases, case):
    """The result of the test's ``case``, as an Arrow table."""
    return running_cases[case].result()


@pytest.fixture
def data_dir(request, case) -> str:
    """The input data directory for the test's ``case``."""
    return request.getfixturevalue(case.tables)
