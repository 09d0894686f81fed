"""Test that interrupted or rerun batch jobs neither lose nor duplicate data."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pytest

from clickloom.limits import BROADCAST_BYTES
from clickloom.operators.scoring import score
from clickloom.plans import (
    deliveries,
    deliveries_sql,
    onehot,
    onehot_sql,
    sites,
    sketches,
)
from clickloom.plans.experiment import click_experiment, run_experiment
from clickloom.sources.folder import Folder
from clickloom.sources.tables import read_table
from clickloom.tasks.descent import Descent
from clickloom.training.trainer import Trainer
from tests import by_hand, expected_training
from tests.odd_tables import START
from tests.support import (
    add_file,
    assert_same_rows,
    get_file_mtimes,
    read_rows,
    collect_rows,
    run_sql,
)

SHORT_DESCENT = Descent(iterations=3)


@contextmanager
def stopped_before(ending: str) -> Iterator[None]:
    """Interrupt the job just before it writes the table whose path ends with ``ending``."""
    original_write = Folder.write

    def write_or_interrupt(folder, *args, **kwargs):
        if folder.path.endswith(ending):
            raise InterruptedError
        original_write(folder, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write", write_or_interrupt)
        yield


def test_experiment_resumes_without_rerunning_completed_stages(spark, odd, tmp_path):
    with stopped_before("model/weights"):
        click_experiment(spark, odd, tmp_path, SHORT_DESCENT)
    partial_mtimes = get_file_mtimes(tmp_path)
    report_df = click_experiment(spark, odd, tmp_path, SHORT_DESCENT)
    assert_same_rows(report_df, expected_training.experiment_report(odd, 3))
    assert partial_mtimes.items() <= get_file_mtimes(tmp_path).items()

    n_valid = len(by_hand.archived(odd))
    counts = {
        "splits": n_valid,
        "quarantine": len(read_rows(odd, "click_log")) - n_valid,
    }
    counts |= {
        "onehot_vectors": n_valid,
        "hashed_vectors": n_valid,
        "categories_per_feature": 120,
    }
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in counts
    } == counts

    final_mtimes = get_file_mtimes(tmp_path)
    click_experiment(spark, odd, tmp_path, SHORT_DESCENT)
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_experiment_accepts_text_files(spark, tmp_path):
    lines = [f"{n % 3 // 2}\t{n % 6}\t{n % 5}" for n in range(60)] + ["label\ta\tb"]
    (tmp_path / "log.txt").write_text("\n".join(lines))
    add_file(
        tmp_path, "click_log", [(n, None, None, line) for n, line in enumerate(lines)]
    )
    report_df = run_experiment(
        spark, [tmp_path / "gone.txt", tmp_path / "log.txt"], descent=SHORT_DESCENT
    )
    assert_same_rows(report_df, expected_training.experiment_report(str(tmp_path), 3))


@pytest.fixture
def iterations_run(monkeypatch) -> list[int]:
    """Return a list that records each iteration number run by any trainer."""
    iterations, original_step = [], Trainer.step

    def record_step(trainer, iteration, training_specs, *args):
        iterations.extend([iteration] if training_specs else [])
        return original_step(trainer, iteration, training_specs, *args)

    monkeypatch.setattr(Trainer, "step", record_step)
    return iterations


def test_weights_are_written_for_every_site(cramped, odd, tmp_path):
    sites.per_site_models(cramped, odd, tmp_path, Descent(iterations=2))
    coefficients_df = Folder(cramped, str(tmp_path / "coefficients")).read()
    train = by_hand.splits(by_hand.archived(odd))[0]
    expected = []
    for site in {row.site for row in train} - {None}:
        model = by_hand.run_gradient_descent(
            by_hand.onehot([row for row in train if row.site == site]), 2
        )
        weights = model.weights | {(-1, ""): model.intercept}
        expected += [(site, *pair, weight) for pair, weight in weights.items()]
    assert_same_rows(
        coefficients_df.select("site_id", "feature_id", "value", "weight"), expected
    )


def test_incremental_load_resumes_appends_and_is_idempotent(spark, odd, tmp_path):
    rows = read_rows(odd, "live_log")
    output_dir = tmp_path / "output"
    add_file(tmp_path, "live_log", rows[:150])
    with stopped_before("batch=2"):
        deliveries.incremental_daily_encode(spark, tmp_path, output_dir)
    partial_mtimes = get_file_mtimes(output_dir)
    add_file(tmp_path, "live_log", rows[150:])
    report_df = deliveries.incremental_daily_encode(spark, tmp_path, output_dir)
    assert_same_rows(report_df, run_sql(deliveries_sql.INCREMENTAL_DAILY_ENCODE, odd))
    final_mtimes = get_file_mtimes(output_dir)
    assert partial_mtimes.items() < final_mtimes.items()
    deliveries.incremental_daily_encode(spark, tmp_path, output_dir)
    assert get_file_mtimes(output_dir) == final_mtimes


def test_incremental_load_ingests_all_parts_even_with_equal_row_counts(spark, tmp_path):
    totals = []
    for part, ids in enumerate(
        [range(3), range(3, 6), range(6, 10), range(3), range(2, 5)]
    ):
        add_file(
            tmp_path / str(part),
            "live_log",
            [(n, None, START, START, "1,a") for n in ids],
        )
        report_df = deliveries.incremental_daily_encode(
            spark, tmp_path / str(part), tmp_path / "out"
        )
        totals.append(report_df.first().n_rows)
    assert totals == [3, 6, 10, 10, 10]


def test_sketches_include_new_days_and_late_arriving_rows(spark, tmp_path):
    def append_and_run(*rows):
        log_rows = [
            (n, None, START + timedelta(days=day), line) for n, day, line in rows
        ]
        add_file(tmp_path, "click_log", log_rows)
        report_df = sketches.approx_rolling_dictionary_size(
            spark, tmp_path, tmp_path / "out"
        )
        return [counts for _, *counts in sorted(collect_rows(report_df))]

    assert append_and_run((1, 0, "1,a"), (5, 0, "0,b")) == [[2, 2]]
    assert (
        append_and_run((6, 1, "1,c"), (7, 0, "0,a"))
        == append_and_run()
        == [[3, 2], [4, 3]]
    )
    sketches_df = spark.read.parquet(str(tmp_path / "out" / "daily_sketches"))
    assert_same_rows(sketches_df.groupBy("batch").sum("n_rows"), [(0, 2), (1, 2)])
    assert append_and_run((2, 0, "1,an id out of order")) == [[4, 3], [5, 4]]


def test_extend_dictionary_preserves_existing_indices(spark, odd, tmp_path):
    rows = read_rows(odd, "live_log")
    output_dir = tmp_path / "output"
    add_file(tmp_path, "feature_dictionaries", read_rows(odd, "feature_dictionaries"))
    versions = []
    for batch in (rows[:30], rows[30:]):
        add_file(tmp_path, "live_log", batch)
        versions.append(
            set(collect_rows(onehot.extend_dictionary(spark, tmp_path, output_dir)))
        )
    assert versions[0] < versions[1]
    full_load_rows = collect_rows(run_sql(onehot_sql.EXTEND_DICTIONARY, odd))
    assert {row[:3] for row in versions[1]} == {row[:3] for row in full_load_rows}
    assert sorted(row[3] for row in versions[1]) == sorted(
        row[3] for row in full_load_rows
    )
    final_mtimes = get_file_mtimes(output_dir)
    onehot.extend_dictionary(spark, tmp_path, output_dir)
    assert get_file_mtimes(output_dir) == final_mtimes


def test_stale_and_replayed_reports_do_not_overwrite_newer_ones(spark, odd, tmp_path):
    labels = deliveries.Labels(Folder(spark, str(tmp_path)))
    reports_df = read_table(spark, odd, "click_reports")
    for batch_filter in (
        "hour(reported_at) >= 2",
        "hour(reported_at) < 2",
        "report_id < 150",
    ):
        labels.start_from(read_table(spark, odd, "live_log"))
        labels.apply(reports_df.filter(batch_filter))
    expected = run_sql(deliveries_sql.MERGE_LABEL_REPORTS, odd).drop_columns("outcome")
    assert_same_rows(labels.table.read().select(expected.schema.names), expected)
