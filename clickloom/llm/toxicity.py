"""A toxicity classifier that mitigates bias against identity terms.

Abusive text often names its target group, so a naive classifier learns to treat the identity term
itself as toxic. Training uses counterfactual logit pairing (Garg et al., 2019): identity terms in
the labelled sentences are swapped, and any resulting change in the logit is penalized.

The model is a logistic regression on words and word prefixes. Their weights are non-negative, so
no word can offset a toxic one; only the length feature can lower the score, for very long texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    log,
    make_valid_utf8,
    try_divide,
    xxhash64,
)

from clickloom.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    map_text_batches,
    text_or_empty,
)
from clickloom.llm.identities import (
    IDENTITY_TERMS,
    find_identity_mentions,
    swap_identities,
)
from clickloom.llm.logistic import (
    SparseMatrix,
    ObjectiveTerm,
    log_loss,
    minimize,
    ridge,
)
from clickloom.llm.samples import clean_binary_labels, bounded_sample
from clickloom.llm.tasks.stems import (
    N_FIXED_FEATURES,
    count_stems,
    margins,
    vector_differences,
    vectorize,
)
from clickloom.sources.workspace import checkpoint, create_scratch_space

_VECTOR_SCHEMA = "indices array<long>, amounts array<double>"

# Minimum log-likelihood ratio for a stem to count as overrepresented in toxic texts (p < 0.001).
_MIN_EVIDENCE = 5.4

# Keeps the intercept finite when all labels belong to one class.
_FIXED_RIDGE = 0.05


@dataclass(frozen=True)
class ToxicityFitConfig:
    """Training settings. ``pairing`` is the penalty weight on squared logit differences.

    Training uses at most ``max_labels`` documents and ``max_mentions`` of their identity mentions.
    It selects up to ``max_stems`` top-ranked stems, capped at ``max_entries`` total occurrences.
    """

    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    lasso: float = 0.1
    ridge: float = 0.3
    max_labels: int = 20_000
    max_mentions: int = 20_000
    max_stems: int = 30_000
    max_entries: int = 3_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The selected stems and the weights for the intercept, text length and each stem."""

    stems: pa.Array
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityFitConfig = ToxicityFitConfig()
) -> ToxicityModel:
    """Train the classifier on ``(doc_id, toxic)`` labels. Identical texts are deduplicated.

    Null ids and null or conflicting labels are dropped. With no labels every score is 0.5, and
    with a single class every score is close to that label.
    """
    with create_scratch_space(docs.sparkSession) as scratch:
        examples = scratch.store(
            _sample_training_examples(docs, labels, config.max_labels)
        )
        stems = _select_toxic_stems(examples, config)
        vectors = map_text_batches(
            examples, partial(vectorize, stems), _VECTOR_SCHEMA
        ).toArrow()
        differences = _swap_differences(examples, stems, config)

    width = N_FIXED_FEATURES + len(stems)
    vectors = vectors.sort_by("text_hash")
    is_stem = np.arange(width) >= N_FIXED_FEATURES
    penalty_scale = 1 / max(len(vectors), 1)
    terms = [
        log_loss(
            SparseMatrix.of(vectors, width),
            vectors["label"].to_numpy(),
            np.ones(len(vectors)),
        ),
        _pairing_penalty(SparseMatrix.of(differences, width), config.pairing),
        ridge(np.where(is_stem, config.ridge, _FIXED_RIDGE) * penalty_scale),
    ]
    weights = minimize(
        terms, config.lasso * penalty_scale * is_stem, np.where(is_stem, 0, -np.inf)
    )
    is_active = ~is_stem | (weights > 0)
    return ToxicityModel(stems.filter(is_active[N_FIXED_FEATURES:]), weights[is_active])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's key and its toxicity probability as ``score``, without a shuffle.

    The score depends only on the full text, so duplicates score the same; no other column is read.
    Null and empty texts use only the intercept. Null ids are kept, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs).withColumn("text", _valid_text())
    scored = map_text_batches(
        texts, partial(margins, model.stems, model.weights), "margin double"
    )
    return scored.select(*DOC_KEY, (1 / (1 + exp(-col("margin")))).alias("score"))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` distinct texts, each with its mean label."""
    matched_labels = clean_binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        bounded_sample(checkpoint(matched_labels), ["doc_id"], max_labels)
    )
    texts = docs.select("doc_id", _valid_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(avg("label").alias("label"))
    return deduplicated.withColumn("text_hash", xxhash64("text"))


def _select_toxic_stems(examples: DataFrame, config: ToxicityFitConfig) -> pa.Array:
    """Select stems significantly associated with toxicity, by descending log-likelihood ratio."""
    counts = examples.mapInArrow(count_stems, "stem string, n_uses long, n_toxic long")
    sums = [F.sum(name).alias(name) for name in ("n_uses", "n_toxic")]
    totals = checkpoint(counts.groupBy("stem").agg(*sums))
    n_uses = col("n_uses")
    n_toxic = col("n_toxic")
    base_rate = lit(totals.agg(F.sum(n_toxic) / F.sum(n_uses)).first()[0]).cast(
        "double"
    )

    def llr_term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))

    llr = llr_term(n_toxic, n_uses * base_rate) + llr_term(
        n_uses - n_toxic, n_uses * (1 - base_rate)
    )
    significant = totals.filter((n_toxic > n_uses * base_rate) & (llr >= _MIN_EVIDENCE))
    top_stems = (
        significant.orderBy(llr.desc(), "stem").limit(config.max_stems).toArrow()
    )
    within_limit = np.cumsum(top_stems["n_uses"].to_numpy()) <= config.max_entries
    return top_stems["stem"].filter(within_limit).combine_chunks()


def _swap_differences(
    examples: DataFrame, stems: pa.Array, config: ToxicityFitConfig
) -> pa.Table:
    """Return the vector difference of each identity swap, affecting at most two words' stems."""
    mentions = checkpoint(find_identity_mentions(examples, config.identity_terms))
    keyed = mentions.withColumn("mention", xxhash64("text", "term"))
    sampled_keys = bounded_sample(
        keyed.select("mention"), ["mention"], config.max_mentions
    )
    sample = keyed.join(broadcast(sampled_keys), "mention", "left_semi").distinct()
    counterfactuals = swap_identities(sample, config.identity_terms)
    return counterfactuals.mapInArrow(
        partial(vector_differences, stems), _VECTOR_SCHEMA
    ).toArrow()


def _pairing_penalty(differences: SparseMatrix, strength: float) -> ObjectiveTerm:
    """Build the penalty term: ``strength`` times the mean squared logit difference of all swaps."""
    scale = strength / max(differences.shape[0], 1)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit_diffs = differences @ weights
        return scale * (logit_diffs @ logit_diffs), 2 * scale * (
            logit_diffs @ differences
        )

    return loss_and_gradient
