"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier scores each block with its log odds of being content, which sets the capacity of its
source or sink edge. Smoothness edges connect blocks that are consecutive or close in the DOM tree.
The minimum cut follows the classifier where it is confident, and assigns ambiguous blocks, such as
short lines or links, the same label as their neighbours.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, make_valid_utf8

from clickloom.llm.documents import map_text_batches, text_or_empty
from clickloom.llm.logistic import log_loss, minimize, ridge
from clickloom.llm.samples import bounded_sample
from clickloom.llm.tasks.cut import count_marked_blocks, extract_pages
from clickloom.llm.tasks.layout import PRIOR_WEIGHTS

# Regularize towards the prior weights, since pages with semantic markup may all share one template.
_PRIOR_STRENGTH = 0.02


def fit_block_classifier(pages: DataFrame, max_pages: int = 2000) -> dict[str, float]:
    """Fit block feature weights on a sample of at most ``max_pages`` page ids.

    Labels come from markup such as ``<article>`` or ``class="sidebar"``, and the model generalizes
    to pages without it. Returns the prior weights if the sample has no such markup.
    """
    sampled_ids = broadcast(
        bounded_sample(pages.select("page_id"), ["page_id"], max_pages)
    )
    sample = pages.select("page_id", _valid_html()).join(
        sampled_ids, "page_id", "left_semi"
    )
    schema = "traits array<boolean>, is_content boolean, n_blocks long"
    counts = (
        sample.mapInArrow(count_marked_blocks, schema)
        .groupBy("traits", "is_content")
        .sum()
    )
    rows = [
        (*features, label, count) for features, label, count in sorted(counts.collect())
    ]
    matrix = np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS) + 2)

    prior = np.array(list(PRIOR_WEIGHTS.values()))
    loss_terms = [
        log_loss(matrix[:, :-2], matrix[:, -2], matrix[:, -1]),
        ridge(_PRIOR_STRENGTH, prior),
    ]
    return dict(
        zip(PRIOR_WEIGHTS, minimize(loss_terms, np.zeros(len(prior))).round(2).tolist())
    )


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    smoothness: float = 1.2,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_blocks`` and ``n_kept_blocks`` per input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with line feeds. Scripts, styles and hidden elements are excluded. Malformed markup is parsed on
    a best-effort basis, and HTML that is null, empty or has no main content yields empty text. Ties
    in the cut resolve to content. Pages are processed in full and independently, with no shuffle,
    so null ids and duplicate rows are preserved and empty input produces empty output.
    """
    extract = partial(
        extract_pages, [weights[name] for name in PRIOR_WEIGHTS], smoothness
    )
    output_ddl = "text string, n_blocks long, n_kept_blocks long"
    return map_text_batches(
        pages.select("page_id", "url", _valid_html()), extract, output_ddl
    )


def _valid_html() -> Column:
    return make_valid_utf8(text_or_empty("html")).alias("text")
