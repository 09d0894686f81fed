"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, 2008).

Boosted trees generate candidate rules, one for the path to each node. Lasso regularisation selects
a small subset, which is compiled into a single Spark expression over ``text_statistics``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from clickloom.llm.documents import DOC_KEY
from clickloom.llm.logistic import log_loss, minimize, ridge, sigmoid
from clickloom.llm.samples import collect_matrix, clean_binary_labels, bounded_sample
from clickloom.llm.statistics import ratio_columns, text_statistics
from clickloom.sources.workspace import checkpoint

_log = logging.getLogger(__name__)

Statistics = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2
_RIDGE = 1e-5


class SplitCondition(NamedTuple):
    """A threshold test in a decision path: ``statistic > cut`` or ``statistic <= cut``."""

    statistic: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[SplitCondition, ...]


def holds(
    rule: Rule, statistics: Statistics | Mapping[str, Column]
) -> np.ndarray | Column:
    """Evaluate a rule on arrays, or build a Spark predicate if the statistics are columns."""
    conditions = (
        (statistics[name], above, threshold) for name, above, threshold in rule
    )
    return reduce(
        and_,
        (
            x > threshold if above else x <= threshold
            for x, above, threshold in conditions
        ),
    )


@dataclass(frozen=True)
class RuleFitConfig:
    """Settings for fitting ``n_trees`` of a given ``depth`` on at most ``max_labels`` documents."""

    n_trees: int = 40
    depth: int = 3
    lasso: float = 5e-4
    max_labels: int = 20_000
    seed: int = 42


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality for a row of ``text_statistics``."""
        columns = _statistic_columns()
        terms = [lit(self.intercept)]
        terms += [
            holds(rule, columns).cast("double") * w for rule, w in self.weights.items()
        ]
        # Pairwise summation keeps the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def score_quality(
    docs: DataFrame, labels: DataFrame, config: RuleFitConfig = RuleFitConfig()
) -> DataFrame:
    """Fit rules on ``doc_id`` and ``quality`` labels, and return each row's key and ``score``.

    A score depends only on the full text, so duplicate rows get the same score; no other column is
    read. All statistics are 0 for null or empty text. Rows with a null id are scored but excluded
    from training. Null or conflicting labels are ignored. Empty input produces empty output.
    """
    statistics = checkpoint(text_statistics(docs))
    ensemble = fit_rule_ensemble(statistics, labels, config)
    _log.info("quality rules:\n%s", ensemble)
    return statistics.select(*DOC_KEY, ensemble.score().alias("score"))


def fit_rule_ensemble(
    statistics: DataFrame, labels: DataFrame, config: RuleFitConfig = RuleFitConfig()
) -> RuleEnsemble:
    """Fit a rule ensemble on labelled rows of ``text_statistics``.

    With no labels every score is 0.5. With a single class every score is close to that label.
    """
    labelled = checkpoint(
        statistics.join(clean_binary_labels(labels, "quality"), "doc_id")
    )
    columns = _statistic_columns()
    sample = bounded_sample(labelled, DOC_KEY, config.max_labels)
    y, *values = collect_matrix(sample, [col("label"), *columns.values()]).T
    features = dict(zip(columns, values))

    rules = list(dict.fromkeys(_generate_boosted_rules(features, y, config)))
    matrix = np.column_stack(
        [y == 1, y >= 0, *(holds(rule, features) for rule in rules)]
    )
    patterns, counts = np.unique(
        np.packbits(matrix, axis=1), axis=0, return_counts=True
    )
    patterns = np.unpackbits(patterns, axis=1, count=matrix.shape[1]).astype(float)
    # Longer rules get a larger penalty, so the shorter of two equivalent rules is kept.
    l1_penalties = config.lasso * np.sqrt([0, *map(len, rules)])
    loss = log_loss(patterns[:, 1:], patterns[:, 0], counts)
    intercept, *weights = minimize([loss, ridge(_RIDGE)], l1_penalties).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _statistic_columns() -> dict[str, Column]:
    return {"n_words": col("n_words"), **ratio_columns()}


def _generate_boosted_rules(
    statistics: Statistics, labels: np.ndarray, config: RuleFitConfig
) -> Iterator[Rule]:
    """Yield rules from gradient-boosted trees, each fitted on half of the rows and features."""
    rng = np.random.default_rng(config.seed)
    margins = np.zeros(len(labels))
    for _ in range(config.n_trees):
        probs = sigmoid(margins)
        grad_hess = np.array([labels - probs, probs * (1 - probs)])
        in_bag = rng.random(len(labels)) < 0.5
        feature_names = rng.permutation(list(statistics))[
            : len(statistics) // 2
        ].tolist()
        stack: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while stack:
            path, node_mask = stack.pop()
            rows = np.flatnonzero(node_mask & in_bag)
            candidates = feature_names if len(path) < config.depth else []
            splits = [
                (*_find_best_split(statistics[name][rows], grad_hess[:, rows]), name)
                for name in candidates
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain <= 0:
                residual_sum, hessian_sum = grad_hess[:, rows].sum(axis=1)
                margins[node_mask] += _LEARNING_RATE * residual_sum / (hessian_sum + 1)
                continue
            for above in (False, True):
                rule = tuple(sorted([*path, SplitCondition(name, above, threshold)]))
                stack.append((rule, holds(rule, statistics)))
                yield rule


def _find_best_split(values: np.ndarray, grad_hess: np.ndarray) -> tuple[float, float]:
    """Return the second-order log loss gain and the threshold of the best split."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + 1)

    order = np.argsort(values, kind="stable")
    values = values[order]
    cumsums = grad_hess[:, order].cumsum(axis=1)
    splits = np.arange(_MIN_LEAF_ROWS - 1, len(values) - _MIN_LEAF_ROWS)
    splits = splits[values[splits] < values[splits + 1]]
    if len(splits) == 0:
        return 0.0, 0.0
    gains = (
        leaf_score(cumsums[:, splits])
        + leaf_score(cumsums[:, -1:] - cumsums[:, splits])
        - leaf_score(cumsums[:, -1])
    )
    best = splits[gains.argmax()]
    return float(gains.max()), float(values[best] + values[best + 1]) / 2
