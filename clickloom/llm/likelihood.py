"""Document likelihood under a unigram subword language model (Kudo, 2018).

The model samples pieces from an existing vocabulary until it emits the end token. A text's
probability is the sum over all of its segmentations. That sum factorises by word, so the forward
algorithm runs once per distinct word in the corpus, and the log scores are summed per document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    log10,
    octet_length,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from clickloom.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    map_text_batches,
    text_or_empty,
)
from clickloom.llm.tasks import lattice
from clickloom.llm.tasks.lattice import END_TOKEN, TOKEN_VALUES, PieceTrie
from clickloom.llm.vocabulary import Vocabulary
from clickloom.operators.long_form import repeated
from clickloom.operators.lookup import hot_key_condition
from clickloom.sources.workspace import checkpoint

# Task memory overhead per broadcast token, including the hash table but not the token's text.
_ENTRY_BYTES = 96

# Prior probability that the next piece is the end token.
_END_TOKEN_PRIOR = 1e-3


@dataclass(frozen=True)
class AdaptationConfig:
    """Settings for fitting piece probabilities to the training texts. The set of pieces is fixed.

    Each of the ``rounds`` of expectation-maximisation uses the vocabulary's original scores as a
    prior with ``prior_pieces`` pseudo-counts in total. With zero rounds they are used unchanged.
    """

    rounds: int = 2
    prior_pieces: float = 10_000.0

    def __post_init__(self) -> None:
        if self.rounds < 0 or self.prior_pieces <= 0:
            raise ValueError(
                "rounds must not be negative, and prior_pieces must be positive"
            )


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    adaptation: AdaptationConfig = AdaptationConfig(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Tokens are words, with ASCII letters lowercased, followed by one end token. Each output row has
    the document key and:

    - ``score``: the log10 marginal probability of the text under the subword model.
    - ``base_score``: the log10 probability under a whole-token model with add-0.5 smoothing.
    - ``n_tokens``: the number of tokens in the text.
    - ``n_known``: how many of those were seen in training.
    - ``train_tokens``: the total number of training tokens.

    A null or empty text has only the end token. Duplicate rows all count in training and get
    identical results. Without training data, the vocabulary's original scores are used. Empty
    input returns an empty result.
    """
    texts = docs.select(
        text_or_empty().alias("text"), held_out.eqNullSafe(True).alias("held_out")
    )
    schema = "token string, n_all long, n_train long"
    partial_counts = texts.mapInArrow(lattice.count_tokens, schema)
    agg_exprs = [F.sum(name).alias(name) for name in ("n_all", "n_train")]
    token_counts = checkpoint(partial_counts.groupBy("token").agg(*agg_exprs))
    n_train, n_distinct = token_counts.agg(
        coalesce(F.sum("n_train"), lit(0)), count_if(col("n_train") > 0)
    ).first()

    smoothed_prob = (col("n_train") + 0.5) / (n_train + 0.5 * (n_distinct + 1))
    token_scores = checkpoint(
        _with_lattice_scores(token_counts, vocabulary, adaptation).select(
            "token",
            "n_all",
            (col("n_train") > 0).cast("double").alias("n_known"),
            log10(smoothed_prob).alias("base_score"),
            "score",
        )
    )
    return _sum_over_tokens(docs, token_scores).withColumn(
        "train_tokens", lit(n_train).cast("long")
    )


def _with_lattice_scores(
    token_counts: DataFrame, vocabulary: Vocabulary, adaptation: AdaptationConfig
) -> DataFrame:
    """Fit the model and add each token's ``score``. The model's last entry is the end token."""
    trie = PieceTrie.of(vocabulary.pieces)
    is_end = col("token") == END_TOKEN
    prior = model = np.append(
        vocabulary.probabilities * (1 - _END_TOKEN_PRIOR), _END_TOKEN_PRIOR
    )
    train_counts = token_counts.filter(col("n_train") > 0)
    end_counts = train_counts.filter(is_end).select(lit(len(prior) - 1), "n_train")
    for _ in range(adaptation.rounds):
        e_step = partial(lattice.piece_uses, trie, np.log(model))
        partial_counts = train_counts.filter(~is_end).mapInArrow(
            e_step, "piece long, uses double"
        )
        piece_ids, expected_counts = (
            partial_counts.union(end_counts)
            .groupBy("piece")
            .sum("uses")
            .toArrow()
            .columns
        )
        smoothed_counts = prior * adaptation.prior_pieces
        smoothed_counts[piece_ids.to_numpy()] += expected_counts.to_numpy()
        model = smoothed_counts / smoothed_counts.sum()

    compute_marginals = partial(lattice.word_marginals, trie, np.log(model))
    words = token_counts.withColumn("text", col("token"))
    marginals = map_text_batches(words, compute_marginals, "log_marginal double")
    log_probability = when(is_end, math.log(model[-1])).otherwise(col("log_marginal"))
    return marginals.withColumn("score", log_probability / math.log(10))


def _collect_frequent_tokens(token_scores: DataFrame) -> pa.RecordBatch:
    """Collect the tokens with the most occurrences per byte, up to the broadcast size limit."""
    is_frequent = hot_key_condition(
        token_scores, col("n_all"), octet_length("token") + _ENTRY_BYTES
    )
    frequent = token_scores.filter(is_frequent).select("token", *TOKEN_VALUES).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in frequent], frequent.column_names
    )


def _sum_over_tokens(docs: DataFrame, token_scores: DataFrame) -> DataFrame:
    """Sum token scores per document.

    Frequent tokens use a broadcast lookup. Only rare tokens are shuffled, which avoids hot keys.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(token_scores)
    )
    schema = "n_tokens long, n_known double, base_score double, score double, rare array<string>"
    sum_frequent = partial(lattice.sum_common_tokens, broadcast_tokens)
    partial_sums = map_text_batches(
        select_keyed_texts(docs), sum_frequent, schema, lattice.TOKEN_BYTES
    )

    # Attach each text's partial sums to its first rare token or, if it has none, to a placeholder
    # join key that cannot match a word.
    placeholder = concat_ws(" ", lit(""), *DOC_KEY)
    rare_tokens = partial_sums.select(
        "*", posexplode_outer("rare").alias("place", "token")
    ).select(
        *DOC_KEY,
        coalesce("token", placeholder).alias("token"),
        when(zeroifnull("place") == 0, struct("n_tokens", *TOKEN_VALUES)).alias("sums"),
    )
    n_rows = count("sums")
    agg_exprs = [
        (F.sum(zeroifnull(name) + zeroifnull(f"sums.{name}")) / n_rows).alias(name)
        for name in TOKEN_VALUES
    ]
    doc_scores = (
        rare_tokens.join(token_scores, "token", "left")
        .groupBy(*DOC_KEY)
        .agg(
            n_rows.alias("n_rows"), F.max("sums.n_tokens").alias("n_tokens"), *agg_exprs
        )
    )
    scored = repeated(doc_scores, col("n_rows")).drop("n_rows")
    return scored.withColumn("n_known", col("n_known").cast("long"))
