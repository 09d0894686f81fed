"""Tests for the CLI and the README."""

from pathlib import Path

import pytest

from clickloom import cli
from clickloom.sources.tables import read_table
from tests.support import collect_rows

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_job_writes_output_tables_and_result(spark, odd, tmp_path):
    output_dir = tmp_path / "output"
    result_dir = tmp_path / "result"
    cli.main(
        [
            "hash_encode_log",
            odd,
            f"--output={output_dir}",
            f"--result={result_dir}",
            "--set=width=1",
        ]
    )
    assert (output_dir / "vectors" / "split=train").is_dir() and (
        output_dir / "quarantine"
    ).is_dir()
    buckets_df = spark.read.parquet(str(result_dir)).select("indices").distinct()
    assert sorted(collect_rows(buckets_df)) == [([],), ([0],)]


def test_readme_lists_every_job():
    assert [name for name in cli.all_jobs() if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, odd):
    namespace = {"log": read_table(spark, odd, "click_log")}
    exec(README.split("```python")[1].split("```")[0], namespace)
    assert sorted(row.split for row in namespace["report"].collect()) == [
        "test",
        "train",
        "validation",
    ]
