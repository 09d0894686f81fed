"""Tests that each pipeline stage consumes the previous stage's output and preserves row values."""

from collections import Counter

from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from clickloom.llm.tables import read_corpus
from tests.llm.corpus import generate_text, write_corpus, with_clashing_columns
from tests.support import (
    Case,
    assert_same_rows,
    parametrize_cases,
    get_file_mtimes,
    collect_rows,
)


def test_stages_drop_expected_rows_and_rerun_reuses_output(spark, tmp_path):
    # Synthetic documents: clean, low-quality, duplicate and benchmark-contaminated.
    clean = {n: generate_text(n, 100 + n) for n in range(120)} | {
        120: generate_text(120, 3000)
    }
    low_quality = {200: "too short", 201: "buy now " * 60}
    low_quality |= {
        202 + n: "$$$ ".join(generate_text(500 + n).split()) for n in range(4)
    }
    duplicates = {
        300: clean[5],
        301: clean[6].replace(" ", " \n", 3),
        302: f"{clean[120]} fin",
    }
    contaminated = {
        400: f"{generate_text(400)} {generate_text(401, 20)} {generate_text(402)}"
    }
    texts = clean | low_quality | duplicates | contaminated
    rows = [(n, text, "en", f"s{n % 3}", len(text)) for n, text in texts.items()]
    labels = [(n, int(n in clean), 0) for n in [*clean, 202, 203]]
    data_dir = write_corpus(
        tmp_path,
        {
            "documents": rows,
            "labels": labels,
            "benchmark": [(0, generate_text(401, 20))],
        },
    )
    sharded = corpus_pipeline.run(spark, data_dir, tmp_path / "out").collect()

    filtered, deduplicated, decontaminated, mixed, _ = (
        collect_rows(spark.read.parquet(f"{tmp_path}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES
    )
    assert_same_rows(filtered, [row for row in rows if row[0] not in low_quality])
    assert_same_rows(
        deduplicated, [row for row in filtered if row[0] not in duplicates]
    )
    assert_same_rows(decontaminated, [row for row in rows if row[0] in clean])
    counts = Counter(mixed)
    assert counts.keys() < set(decontaminated) and {
        counts[row] for row in decontaminated if row[3] == "s0"
    } == {2}
    assert_same_rows([row[:5] for row in sharded], mixed)
    total_size = sum(row.size for row in sharded)
    assert all(
        row.shard == (2 * row.byte_offset + row.size) * 8 // total_size
        for row in sharded
    )

    mtimes = get_file_mtimes(tmp_path / "out")
    corpus_pipeline.run(spark, data_dir, tmp_path / "out")
    assert get_file_mtimes(tmp_path / "out") == mtimes


def run_with_and_without_extra_columns(stage):
    """Build a job that unions a stage's output without (tag 0) and with (tag 1) extra columns."""

    def run(spark, data_dir):
        docs_df = read_corpus(spark, data_dir, "documents")
        wide_df = with_clashing_columns(docs_df).withColumn(
            "tags", create_map(lit(1), lit(2))
        )
        baseline_df = stage(spark, docs_df, data_dir)
        result_df = stage(spark, wide_df, data_dir)
        assert result_df.columns == wide_df.columns
        assert baseline_df.columns == docs_df.columns or stage is corpus_pipeline.shard
        preserved_df = result_df.filter(
            "copies = 'extra' AND text_hash = 'extra' AND tags[1] = 2"
        )
        return baseline_df.select(lit(0), "*").union(
            preserved_df.select(lit(1), *baseline_df.columns)
        )

    run.__name__ = stage.__name__
    return run


@parametrize_cases(
    Case(run_with_and_without_extra_columns(stage), "odd_texts")
    for _, stage in corpus_pipeline.STAGES
)
def test_stage_handles_edge_cases_and_preserves_extra_columns(case, outcome):
    baseline_rows, wide_rows = (
        [row[1:] for row in collect_rows(outcome) if row[0] == tag] for tag in (0, 1)
    )
    assert baseline_rows
    assert_same_rows(wide_rows, baseline_rows)
