"""Job entry points ``job(spark, data_dir, ...)`` that run corpus operators on a table directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from clickloom.llm.decontamination import OverlapConfig, contamination_report
from clickloom.llm.documents import text_or_empty
from clickloom.llm.extraction import extract_main_text, fit_block_classifier
from clickloom.llm.likelihood import AdaptationConfig, score_likelihood
from clickloom.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    plan_mixture,
    compute_document_weights,
)
from clickloom.llm.near_duplicates import SimHashConfig, near_duplicate_groups
from clickloom.llm.quality_rules import QualityRules, evaluate_quality
from clickloom.llm.quotations import format_conversations
from clickloom.llm.rule_ensemble import RuleFitConfig, score_quality
from clickloom.llm.samples import in_fold
from clickloom.llm.sharding import assign_shards
from clickloom.llm.tables import read_corpus
from clickloom.llm.toxicity import ToxicityFitConfig, fit_toxicity, score_toxicity
from clickloom.llm.vocabulary import Vocabulary
from clickloom.operators.long_form import repeated

N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)

# Held-out folds (a fifth of the documents each) for the classifiers and the language model.
_CLASSIFIER_FOLD, _LANGUAGE_MODEL_FOLD = 0, 1

_DEFAULT_VOCABULARY = "piece_bpe_32k.model"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block classifier trained on the pages' markup."""
    pages = read_corpus(spark, data_dir, "pages")
    n_chars = length("text").cast("long").alias("n_chars")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def document_likelihoods(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    adaptation: AdaptationConfig = AdaptationConfig(),
) -> DataFrame:
    """Score every document with a subword model trained on four of the five folds.

    ``vocabulary`` is the path to a SentencePiece model and defaults to one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(
        os.environ.get("TOKENIZER_DIR", ""), _DEFAULT_VOCABULARY
    )
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(_LANGUAGE_MODEL_FOLD)
    scores = score_likelihood(
        docs, Vocabulary.from_sentencepiece(path), held_out, adaptation
    )
    return scores.withColumn("held_out", held_out).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in reply order, with quoted text removed."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark, overlap).drop("text_hash")


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
        "threshold",
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    fit: ToxicityFitConfig = ToxicityFitConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Predict each document's toxicity probability, training on four of the five label folds."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir), fit)
    return _predictions(score_toxicity(docs, model), threshold)


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """List each document's shard, slot and checksum, with shards balanced by byte size.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard shifts every
    shard boundary.
    """
    return assign_shards(read_corpus(spark, data_dir, "documents"), n_shards).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"), simhash)
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return each document's sampled word count, assigning ``weights`` to sources round-robin."""
    docs = read_corpus(spark, data_dir, "documents")
    plan = plan_mixture(
        compute_document_weights(docs), assign_cyclic_weights(docs, weights), mixture
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return repeated(plan, col("n_rows")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "quality",
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    fit: RuleFitConfig = RuleFitConfig(),
    threshold: float = 0.3,
) -> DataFrame:
    """Predict each document's probability of high quality, training on four of five label folds."""
    docs = read_corpus(spark, data_dir, "documents")
    return _predictions(
        score_quality(docs, _read_training_labels(spark, data_dir), fit), threshold
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~in_fold(_CLASSIFIER_FOLD))


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(_CLASSIFIER_FOLD).alias("held_out"), "score", predicted
    )
