"""Contract tests for all corpus jobs: edge cases, empty tables, data layout and extra columns."""

import re
from functools import wraps

import pytest

import corpus_pipeline
from clickloom.llm import jobs
from clickloom.llm.tables import read_corpus
from tests.llm.corpus import build_edge_case_corpus, with_clashing_columns
from tests.support import (
    Case,
    assert_same_rows,
    describe_schema,
    parametrize_cases,
    physical_plan,
)

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    jobs.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    jobs.document_likelihoods: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    ),
    jobs.threaded_conversations: "conv_id bigint, part bigint",
    jobs.benchmark_contamination: "doc_id bigint, contaminated boolean",
    jobs.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    jobs.toxicity_scores: PREDICTIONS_SCHEMA,
    jobs.shard_manifest: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,"
        " grown_shard int"
    ),
    jobs.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.source_mixture: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    jobs.quality_scores: PREDICTIONS_SCHEMA,
    corpus_pipeline.run: "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
NULLABLE = {
    "doc_id",
    "page_id",
    "conv_id",
    "url",
    "source",
    "component_id",
    "grown_shard",
}
EDGE_CASES = {job: Case(job, "odd_texts") for job in LEADING_COLUMNS}


@pytest.fixture(scope="module", autouse=True)
def clashing_columns_on_rearranged_tables():
    @wraps(read_corpus)
    def patched_read_corpus(spark, data_dir, name):
        df = read_corpus(spark, data_dir, name)
        return with_clashing_columns(df) if "rearranged" in str(data_dir) else df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "read_corpus", patched_read_corpus)
        yield


@parametrize_cases(EDGE_CASES.values())
def test_every_edge_case_row_has_defined_result(case, outcome):
    assert describe_schema(outcome).startswith(LEADING_COLUMNS[case.job])
    if case.job is corpus_pipeline.run:
        assert outcome.num_rows > 0
        return
    assert {
        name for name in outcome.column_names if outcome[name].null_count
    } <= NULLABLE
    table = "pages" if case.job is jobs.page_texts else "documents"
    ids = [row[:1] for row in build_edge_case_corpus()[table]]
    is_chat = case.job is jobs.threaded_conversations
    assert_same_rows(outcome.select([0]), [(None,), (1,), (2,)] if is_chat else ids)


@parametrize_cases(Case(job, "no_texts") for job in LEADING_COLUMNS)
def test_empty_tables_return_empty_result(case, outcome):
    assert describe_schema(outcome).startswith(LEADING_COLUMNS[case.job])
    assert outcome.num_rows == 0


@parametrize_cases(
    Case(job, "odd_texts_rearranged", "cramped") for job in LEADING_COLUMNS
)
def test_results_are_independent_of_layout_limits_and_clashing_columns(
    spark, odd_texts, case, outcome, running_cases
):
    baseline = running_cases.get(EDGE_CASES[case.job])
    assert_same_rows(
        outcome, baseline.result() if baseline else case.job(spark, odd_texts)
    )


@pytest.mark.parametrize(
    "job",
    [jobs.threaded_conversations, jobs.benchmark_contamination, jobs.shard_manifest],
)
def test_native_sql_jobs_avoid_python_udfs_and_cross_joins(
    spark, odd_texts, monkeypatch, job
):
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    plans.append(physical_plan(job(spark, odd_texts)))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
