"""Naive reference implementations of the library, using Python lists and dense matrices."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from datetime import datetime
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.support import read_rows


class Impression(NamedTuple):
    id: int
    site: int | None
    moment: datetime | None
    label: float
    pairs: tuple[tuple[int, str], ...]

    @property
    def fold(self) -> int:
        return int(5 * _hash_fraction(self.id))

    @property
    def split(self) -> str:
        return split_of(self.id)


def _hash_fraction(row_id: int) -> float:
    return int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[:8], 16) / 2**32


def split_of(row_id: int) -> str:
    return (
        "train"
        if _hash_fraction(row_id) < 0.8
        else "validation" if _hash_fraction(row_id) < 0.9 else "test"
    )


def _parse_impressions(rows) -> list[Impression]:
    fields = [
        (row[:3], re.split("[\t,]", (row[3] or "").replace("\n", ""))) for row in rows
    ]
    return [
        Impression(*metadata, float(label), tuple(enumerate(values)))
        for metadata, (label, *values) in fields
        if label in ("0", "1", "0.0", "1.0")
    ]


@cache
def archived(data_dir: str) -> list[Impression]:
    return _parse_impressions(read_rows(data_dir, "click_log"))


def read_live_impressions(data_dir: str) -> list[Impression]:
    """Read and deduplicate the live impressions, using the received time as the timestamp."""
    return _parse_impressions(
        {(*row[:2], *row[3:]) for row in read_rows(data_dir, "live_log")}
    )


def splits(rows: list[Impression]) -> list[list[Impression]]:
    return [
        [row for row in rows if row.split == name]
        for name in ("train", "validation", "test")
    ]


def bucket(key: str, width: int) -> int:
    return int.from_bytes(hashlib.md5(key.encode()).digest()) % width


def onehot(rows: list[Impression]) -> list[tuple[float, Counter]]:
    return [(row.label, Counter(row.pairs)) for row in rows]


def hashed(rows: list[Impression], width: int = 32768) -> list[tuple[float, Counter]]:
    key_sets = (
        {f"{value}{feature_id}" for feature_id, value in row.pairs} for row in rows
    )
    return [
        (row.label, Counter(bucket(k, width) for k in keys))
        for row, keys in zip(rows, key_sets)
    ]


class Model(NamedTuple):
    weights: dict
    intercept: float
    iterations: int = 0

    def probabilities(self, examples) -> np.ndarray:
        dot_products = [
            sum(self.weights.get(i, 0.0) * n for i, n in x.items()) for _, x in examples
        ]
        return 1 / (
            1 + np.exp(-np.clip(np.array(dot_products) + self.intercept, -20, 20))
        )

    def loss(self, examples) -> float | None:
        return mean_loss(self.probabilities(examples), examples)


def mean_loss(probabilities, examples) -> float | None:
    clicked = np.array([label == 1 for label, _ in examples])
    likelihoods = np.where(clicked, probabilities, 1 - probabilities)
    return float(-np.log(likelihoods).mean()) if examples else None


def read_stored_model(data_dir: str, name: str = "hashed_current") -> Model:
    intercept = next(
        row[3] for row in read_rows(data_dir, "stored_models") if row[0] == name
    )
    weights = read_rows(data_dir, "model_weights")
    return Model(
        {idx: weight for model_name, idx, weight in weights if model_name == name},
        intercept,
    )


def design_matrix(examples, extra_features=()) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the features, the design matrix with a trailing intercept column, and the labels."""
    features = sorted({i for _, x in examples for i in x} | set(extra_features))
    column_index = {i: position for position, i in enumerate(features)}
    matrix = np.zeros((len(examples), len(features) + 1))
    for row, (_, x) in enumerate(examples):
        matrix[row, [*map(column_index.get, x), -1]] = [*x.values(), 1]
    return features, matrix, np.array([label for label, _ in examples])


def run_gradient_descent(
    examples,
    iterations=50,
    step=10.0,
    penalty=1e-6,
    tolerance=1e-3,
    start=Model({}, 1.0),
    lasso=0,
):
    features, matrix, labels = design_matrix(examples, start.weights)
    w = np.array([*(start.weights.get(i, 0.0) for i in features), start.intercept])
    for t in range(start.iterations + 1, start.iterations + iterations + 1):
        errors = (1 + np.tanh(matrix @ w / 2)) / 2 - labels
        delta = (
            step / math.sqrt(t) * (errors @ matrix / max(len(labels), 1) + penalty * w)
        )
        new_w = np.sign(w - delta) * np.maximum(
            abs(w - delta) - step / math.sqrt(t) * lasso, 0
        )
        w, delta = new_w, w - new_w
        if t > 1 and np.linalg.norm(delta) < tolerance * max(np.linalg.norm(w), 1):
            break
    return Model(dict(zip(features, w.tolist())), float(w[-1]), t)


def fit_isotonic(points: list[tuple[int, int]]) -> list[float]:
    """Fit a non-decreasing isotonic regression to ``(n_rows, n_clicks)`` by the min-max formula."""
    cum_rows, cum_clicks = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in zip(*points)
    )
    fitted = np.full(len(points), -np.inf)
    for start in range(len(points)):
        rates = (cum_clicks[start + 1 :] - cum_clicks[start]) / (
            cum_rows[start + 1 :] - cum_rows[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted.tolist()
