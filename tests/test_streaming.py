"""Streaming jobs across multiple micro-batches, worst-case failures and restarts."""

from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from functools import wraps
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickloom import Descent
from clickloom.plans import live, live_sql
from clickloom.sources.folder import Folder
from clickloom.sources.models import Catalog
from clickloom.sources.tables import SCHEMAS, stream_table
from clickloom.sources.workspace import new_unique_folder
from clickloom.streaming.impressions import HashEncoding
from clickloom.streaming.learning import DailyLearning
from clickloom.streaming.monitors import BoundedHourlyLoss
from clickloom.streaming.outcomes import join_reports_to_predictions
from clickloom.streaming.runner import StreamOptions
from tests.expected_training import daily_learning
from tests.support import (
    Case,
    add_file,
    assert_same_rows,
    parametrize_cases,
    read_rows,
    collect_rows,
    run_sql,
)

STREAMED_TABLES = ("live_log", "served_predictions", "click_reports")
ONE_FILE_PER_BATCH = StreamOptions(batch_bytes=1)
DAY = datetime(2025, 1, 1)


def with_restart(job):
    """Wrap a job to restart with its first batch written but not committed.

    Each streamed table is split into three files whose rows arrive out of order.
    """

    @wraps(job)
    def wrapper(spark, source):
        data_dir = Path(new_unique_folder(spark, "arrivals").path)
        output = data_dir / "output"
        for table in SCHEMAS:
            rows = read_rows(source, table)
            add_file(data_dir, table, rows[::3] if table in STREAMED_TABLES else rows)
        job(spark, data_dir, output, options=ONE_FILE_PER_BATCH)
        for commit_file in (output / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        for table in STREAMED_TABLES:
            for offset in (1, 2):
                add_file(data_dir, table, read_rows(source, table)[offset::3])
        return job(spark, data_dir, output, options=ONE_FILE_PER_BATCH)

    return wrapper


@parametrize_cases(
    Case(with_restart(job), "odd")
    for job in (
        live.stream_join_reports,
        live.stream_hash_encode,
        live.stream_score,
        live.stream_hourly_loss,
        live.stream_site_click_rate,
        live.stream_new_categories,
    )
)
def test_restarts_and_batch_boundaries_do_not_change_result(case, data_dir, outcome):
    assert_same_rows(
        outcome, run_sql(getattr(live_sql, case.job.__name__.upper()), data_dir)
    )


@parametrize_cases([Case(with_restart(live.stream_online_training), "odd")])
def test_trains_on_each_day_once_with_out_of_order_rows(case, data_dir, outcome):
    assert_same_rows(outcome, daily_learning(data_dir), tolerance=1e-6)


def test_running_stream_trains_on_day_after_next_day_starts(spark, odd, tmp_path):
    model = Catalog(spark, odd).model("hashed_current")
    job = DailyLearning(Folder(spark, str(tmp_path)), model, Descent(step=1.0))
    job.start(stream_table(spark, odd, "live_log", 2**30)).awaitTermination()
    *_, intercept_before_last_day, _ = daily_learning(odd)[-2]
    assert job.current_model().intercept == pytest.approx(intercept_before_last_day)


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_running_stream_quarantines_invalid_rows_and_accepts_late_rows(spark, tmp_path):
    options = StreamOptions(every="100 milliseconds")
    early_rows = [(n, None, DAY, DAY, "1,a" if n else "?,a") for n in range(5)]
    add_file(
        tmp_path,
        "live_log",
        [*early_rows, (5, None, DAY, DAY + timedelta(days=9), "0")],
    )
    job = HashEncoding(Folder(spark, str(tmp_path / "output")), width=4)
    query = job.start(
        stream_table(spark, tmp_path, "live_log", options.batch_bytes), options
    )
    try:
        query.processAllAvailable()
        add_file(tmp_path, "live_log", [*early_rows, (6, None, DAY, DAY, "0")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.vectors.read().select("impression_id"), [(n,) for n in range(1, 7)]
    )
    assert_same_rows(job.quarantine.read(), [(0, "?,a", "bad_label")])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_bounded_monitor_evicts_state_and_accounts_for_every_impression(
    cramped, odd, tmp_path
):
    bound = timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    later = DAY + timedelta(days=9)
    model = Catalog(cramped, odd).model("hashed_small")
    job = BoundedHourlyLoss(Folder(cramped, str(tmp_path / "output")), model, bound)
    late_row = (2, None, DAY, DAY + bound + epsilon, "1,late")
    first_batch = [(1, None, DAY, DAY + bound, "1,a"), late_row]
    first_batch += [(3, None, None, DAY, "0"), (4, None, DAY, DAY, "?")]
    newest_row = (5, None, later, later, "0")
    for batch in (
        first_batch,
        [late_row, newest_row],
        [newest_row, (6, None, DAY, DAY, "1")],
    ):
        add_file(tmp_path, "live_log", batch)
        query = job.start(stream_table(cramped, tmp_path, "live_log", 2**20))
        query.awaitTermination()
    assert count_state_rows(query) == 1
    counts_df = job.hours.read().select("hour_start", "n_rows", "n_clicks", "n_late")
    assert_same_rows(counts_df, [(DAY, 1, 1, 1), (later, 1, 0, 0)])
    assert_same_rows(job.late.read(), [late_row])
    quarantine_df = job.quarantine.read().select("impression_id", "problem")
    assert_same_rows(
        quarantine_df, [(3, "missing_time"), (4, "bad_label"), (6, "expired")]
    )


def test_bounded_monitor_resumes_only_with_same_lateness_bound(spark, odd, tmp_path):
    rows = sorted(read_rows(odd, "live_log"), key=lambda row: row[3])
    output = tmp_path / "output"
    for table in ("stored_models", "model_weights"):
        add_file(tmp_path, table, read_rows(odd, table))
    add_file(tmp_path, "live_log", rows[:150])
    live.stream_bounded_hourly_loss(spark, tmp_path, output)
    commits_dir = output / "checkpoint" / "commits"
    for commit_file in commits_dir.glob(
        f"*{max(path.name for path in commits_dir.glob('[0-9]*'))}*"
    ):
        commit_file.unlink()
    add_file(tmp_path, "live_log", rows[150:])
    with pytest.raises(ValueError, match="bound_hours"):
        live.stream_bounded_hourly_loss(spark, tmp_path, output, bound_hours=12)
    hourly_df = live.stream_bounded_hourly_loss(spark, tmp_path, output)
    assert_same_rows(hourly_df, run_sql(live_sql.STREAM_BOUNDED_HOURLY_LOSS, odd))


def test_bounded_monitor_counts_entire_unsorted_backlog(
    cramped, odd, tmp_path, monkeypatch
):
    rows = read_rows(odd, "live_log")
    output = tmp_path / "output"
    for table in ("stored_models", "model_weights"):
        add_file(tmp_path, table, read_rows(odd, table))
    for offset in range(3):
        add_file(tmp_path, "live_log", rows[offset::3])
    original_start = BoundedHourlyLoss.start
    call_counter = count(1)

    def fail_on_third_start(job, log, *options):
        if next(call_counter) == 3:
            raise OSError("stopped before the last piece")
        return original_start(job, log, *options)

    monkeypatch.setattr(BoundedHourlyLoss, "start", fail_on_third_start)
    with suppress(StreamingQueryException):
        live.stream_bounded_hourly_loss(
            cramped, tmp_path, output, options=ONE_FILE_PER_BATCH
        )
    hourly_df = live.stream_bounded_hourly_loss(
        cramped, tmp_path, output, options=ONE_FILE_PER_BATCH
    )
    assert_same_rows(hourly_df, run_sql(live_sql.STREAM_BOUNDED_HOURLY_LOSS, odd))
    assert next(call_counter) == 5


def test_report_join_keeps_hot_key_spread_across_partitions(cramped):
    timestamp = lit(DAY).cast("timestamp_ntz")
    predictions_df = cramped.range(600).select("id", lit("s"), timestamp, lit(0.5))
    impression_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    reports_df = cramped.range(600, numPartitions=10).select(
        "id", impression_id, timestamp
    )
    joined_df = join_reports_to_predictions(
        predictions_df.toDF("impression_id", "scorer", "scored_at", "probability"),
        reports_df.toDF("report_id", "impression_id", "reported_at"),
        timedelta(hours=1),
    )
    rows = collect_rows(
        joined_df.select("report_id", "impression_id", spark_partition_id())
    )
    assert sorted(report_id for report_id, *_ in rows) == list(range(600))
    assert max(Counter(row[1:] for row in rows).values()) == 20
