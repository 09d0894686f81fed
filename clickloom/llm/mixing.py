"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget and first contributes as many full epochs as fit. The remainder is
sampled with the method of Efraimidis and Spirakis (2006): each document gets an exponential random
key divided by its quality, and documents are selected by ascending key until the budget is met.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.vectors import array_literal
from clickloom.llm.documents import DOC_KEY, join_decisions
from clickloom.llm.prefix_sums import RangeBoundaries
from clickloom.llm.statistics import ratio_columns, text_statistics
from clickloom.operators.long_form import repeated
from clickloom.operators.lookup import lookup
from clickloom.operators.ordering import running_totals, with_position
from clickloom.sources.workspace import checkpoint

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: target ``scale`` times the corpus word count, up to ``max_epochs`` per source."""

    scale: float = 1.5
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "scale must not be negative, and max_epochs must be at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = array_literal(list(weights), "double")[col("position") % len(weights)]
    return sources.select("source", weight.alias("weight"))


def compute_document_weights(
    docs: DataFrame, quality: Column | None = None
) -> DataFrame:
    """Return each row's document key, ``source``, ``size`` in words and ``quality``.

    Quality defaults to the fraction of plain words times the fraction of non-repeated words.
    """
    if quality is None:
        ratios = ratio_columns()
        default_quality = ratios["plain_word_share"] * (1 - ratios["repeat_word_share"])
        doc_weights = text_statistics(docs, "source").withColumn(
            "quality", default_quality
        )
    else:
        doc_weights = text_statistics(
            docs, "source", quality.cast("double").alias("quality")
        )
    return doc_weights.select(
        *DOC_KEY, "source", col("n_words").alias("size"), "quality"
    )


def plan_mixture(
    doc_weights: DataFrame,
    source_weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mixture.

    ``doc_weights`` is the output of ``compute_document_weights``, and ``source_weights`` has the
    columns ``source`` and ``weight``. The budget is allocated in proportion to weight; whatever a
    source cannot fill within ``max_epochs`` is redistributed to the others. Documents are never
    split, and the last one is included if its midpoint fits, so each source ends up within half a
    document of its ``target``.

    Null is treated as a regular source. Sources with no positive weight or no words are not
    sampled. Documents with null or non-positive quality are sampled last. Rows with the same id,
    text and source are sampled together and collapsed into one row, with their count in
    ``n_rows``. Ties on the sampling key are broken by id. Empty input returns an empty result.
    """
    quality = greatest(nanvl("quality", lit(0.0)), lit(_MIN_QUALITY))
    documents = checkpoint(
        doc_weights.groupBy(*DOC_KEY, "source", "size")
        .agg(count("*").alias("n_rows"), F.max(quality).alias("quality"))
        .withColumn("source_key", _source_key())
    )
    n_words = col("size") * col("n_rows")
    source_targets = _compute_source_targets(documents, n_words, source_weights, config)

    sort_key = struct(
        "source_key", _exponential_key(config.seed).alias("draw"), *DOC_KEY
    )
    ranges = RangeBoundaries.measure(documents, sort_key, n_words)
    with_offsets = ranges.with_sums(documents, sort_key, n_words, "offset", "position")

    full_epochs = floor(col("target") / greatest("source_size", lit(1)))
    remainder = col("target") - full_epochs * col("source_size")
    midpoint = col("offset") - col("source_offset") + n_words / 2
    copies = (full_epochs + (midpoint < remainder).cast("int")).alias("copies")
    return lookup(with_offsets, source_targets, ["source_key"], "inner").select(
        *DOC_KEY, "source", "n_rows", "size", "quality", "source_size", "target", copies
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    selected = plan.filter(col("copies") > 0).select(*DOC_KEY, "source", "copies")
    joined = join_decisions(docs, selected, "inner", also_on=["source"])
    return repeated(joined, col("decision.copies")).select("doc.*")


def _source_key() -> Column:
    """Encode ``source`` as a non-null string for use as a null-safe join key."""
    return coalesce(concat(lit("="), col("source")), lit(""))


def _exponential_key(seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, hash-based to be stable across retries."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12) + 0.5) / 2.0**52
    return -log(uniform) / col("quality")


def _compute_source_targets(
    documents: DataFrame,
    n_words: Column,
    source_weights: DataFrame,
    config: MixtureConfig,
) -> DataFrame:
    """Compute each source's size, offset (total size of preceding sources) and target, in words."""
    valid_weights = (
        source_weights.filter((col("weight") > 0) & (col("weight") < math.inf))
        .groupBy(_source_key().alias("source_key"))
        .agg(F.max("weight").alias("weight"))
    )
    sizes = documents.groupBy("source_key").agg(F.sum(n_words).alias("source_size"))
    weighted = sizes.join(valid_weights, "source_key", "left").fillna({"weight": 0})
    sources = checkpoint(
        running_totals(weighted, ["source_key"], {"source_end": "source_size"})
    )
    max_words = col("source_size").cast("double") * config.max_epochs
    allocation = col("weight") * _solve_words_per_weight(
        sources, max_words, config.scale
    )
    return sources.select(
        "source_key",
        "source_size",
        (col("source_end") - col("source_size")).alias("source_offset"),
        when(col("weight") > 0, least(max_words, allocation))
        .otherwise(0.0)
        .alias("target"),
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, scale: float
) -> float:
    """Increase the words per unit weight until uncapped sources fill the budget (water-filling)."""
    words_per_weight = 0.0
    while True:
        is_uncapped = max_words > col("weight") * words_per_weight
        capped_words = when(~is_uncapped, max_words).otherwise(0)
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * scale - F.sum(capped_words),
            F.sum(when(is_uncapped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if remaining_budget / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_budget / uncapped_weight
