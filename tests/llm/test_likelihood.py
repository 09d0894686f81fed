"""Tests for lattice likelihoods against brute-force enumeration of segmentations."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.llm.jobs import document_likelihoods
from clickloom.llm.likelihood import AdaptationConfig, score_likelihood
from clickloom.llm.tasks.lattice import PieceTrie, word_marginals
from clickloom.llm.vocabulary import Vocabulary
from tests.llm.corpus import fold_of, split_lowercase_words, create_documents_df
from tests.support import assert_same_rows, read_rows

VOCABULARY = Vocabulary.from_scores(
    {
        "▁": -2.0,
        "▁a": -2.5,
        "▁ab": -3.0,
        "a": -1.5,
        "B": -2.0,
        "b": -2.2,
        "ba": -3.1,
        "é": -4.0,
    }
)


def segmentations(encoded: bytes):
    if not encoded:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if encoded.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(encoded[len(piece) :])
            )


def weighted_segmentations(text, model):
    """Return every segmentation of the text with its probability. Piece -1 marks end of text."""
    encoded = "".join(f" {word}" for word in split_lowercase_words(text)).encode()
    return [
        ([*pieces, -1], model[[*pieces, -1]].prod())
        for pieces in segmentations(encoded)
    ]


@pytest.mark.parametrize(
    ("session", "rounds"), [("spark", 0), ("spark", 2), ("cramped", 1)]
)
def test_scores_marginalize_segmentations_and_fit_on_training_rows_only(
    request, session, rounds
):
    training = ["ab ABa", "bab  é\nab", None, "ab ab"]
    held_out = ["baba z", "", "€ab"]
    prior = model = np.append(VOCABULARY.probabilities * 0.999, 0.001)
    for _ in range(rounds):
        piece_counts = prior * 5
        for paths in (weighted_segmentations(text, model) for text in training):
            for pieces, weight in paths:
                np.add.at(piece_counts, pieces, weight / sum(w for _, w in paths))
        model = piece_counts / piece_counts.sum()
    expected = [
        math.log10(sum(weight for _, weight in weighted_segmentations(text, model)))
        for text in training + held_out
    ]
    docs_df = create_documents_df(request.getfixturevalue(session), training + held_out)
    scores_df = score_likelihood(
        docs_df, VOCABULARY, col("doc_id") >= 4, AdaptationConfig(rounds, 5)
    )
    assert_same_rows(scores_df.select("doc_id", "score"), list(enumerate(expected)))


def test_vocabulary_is_distribution_over_lowercase_subwords():
    vocabulary = Vocabulary.from_scores({"Ab": -1.0, "ab": -1.0, "c": -1.0, "▁▁": -1.0})
    probs = dict(zip(vocabulary.pieces, vocabulary.probabilities))
    assert len(probs) == 257 and sum(probs.values()) == pytest.approx(1)
    assert probs[b"ab"] == pytest.approx(2 * probs[b"c"])


@pytest.mark.parametrize(
    "word", ["z" * 700_000, "ab" * 35_000], ids=["stretches", "unbroken"]
)
def test_long_word_marginal_matches_forward_algorithm(word):
    log_probs = np.log(VOCABULARY.probabilities)
    piece_log_probs = dict(zip(VOCABULARY.pieces, log_probs))
    encoded = f" {word}".encode()
    forward = [0.0]
    for end in range(1, len(encoded) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if encoded[start:end] in piece_log_probs
        ]
        path_scores = [
            forward[start] + piece_log_probs[encoded[start:end]] for start in starts
        ]
        forward.append(reduce(np.logaddexp, path_scores))
    actual = word_marginals(
        PieceTrie.of(VOCABULARY.pieces), log_probs, pa.array(["a", word])
    )
    assert actual["log_marginal"][1] == pytest.approx(forward[-1], rel=1e-9)


@pytest.mark.parametrize("tables", ["sample", "odd_texts"])
def test_counts_and_base_scores_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs = [
        (row[0], [*split_lowercase_words(row[1]), None])
        for row in read_rows(data_dir, "documents")
    ]
    counts = Counter(
        token for doc_id, tokens in docs if fold_of(doc_id) != 1 for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            fold_of(doc_id) == 1,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in tokens
            ),
        )
        for doc_id, tokens in docs
    ]
    assert_same_rows(document_likelihoods(spark, data_dir).drop("score"), expected)


def test_adaptation_improves_held_out_likelihood(spark, sample):
    def score_per_token(rounds):
        scores_df = document_likelihoods(
            spark, sample, adaptation=AdaptationConfig(rounds)
        )
        return (
            scores_df.filter("held_out")
            .agg(F.sum("score") / F.sum("n_tokens"))
            .first()[0]
        )

    assert score_per_token(0) + 1 < score_per_token(2) < 0
