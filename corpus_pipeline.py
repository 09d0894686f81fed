"""Convert raw documents to training shards in five stages, each persisted as Parquet.

A stage takes ``(spark, docs, sf_dir)``: ``docs`` is the output of the previous stage, and
``sf_dir`` is the directory of the other corpus tables. No stage modifies existing values. The
first three filter rows, mixing downsamples and upsamples them, and sharding adds columns. Every
stage accepts empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.jobs import N_SHARDS, SOURCE_WEIGHTS
from clickloom.llm.mixing import (
    apply_mixture,
    assign_cyclic_weights,
    plan_mixture,
    compute_document_weights,
)
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.quality_rules import drop_low_quality
from clickloom.llm.sharding import assign_shards
from clickloom.llm.tables import read_corpus
from clickloom.sources.workspace import resolve_job_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents. Null and empty texts count as short."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights, emitting a row at most twice."""
    plan = plan_mixture(
        compute_document_weights(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return apply_mixture(docs, plan)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot``. Duplicate rows get distinct slots."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents. Rerunning with the same ``output`` resumes the pipeline."""
    folder = resolve_job_folder(spark, "corpus_pipeline", output, sf_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (folder / name).keep(partial(stage, spark, docs, sf_dir))
    return docs
