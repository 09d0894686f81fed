"""Small input tables of edge cases. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import cache

NAN, INF = float("nan"), float("inf")

# DST starts on this date in the test session's time zone, so 02:00-03:00 does not exist.
START = datetime(2025, 3, 9)

EDGE_CASE_LINES = [
    None,
    "",
    "\n",
    "\t",
    "label,c1,c2",
    "?\ta",
    "2,a",
    "NaN,a",
    " 1,a",
    "01,a",
    "1.00,a",
    "1\r",
    "1",
    "0.0",
    "1,",
    "1,a,,",
    "0\ta,b",
    '1,"a,b"',
    "\n1\n.0\ta\nb\n",
    "0,a\r",
    "1.0, a,A,a ,NULL",
    "0,é,é,\U0001f600,Ａ",
    "1,\U0001f600,Ａ,01,1.0",
    "0,Ａ," + "x" * 10_000,
    "1,1,11" + "," * 9 + ",1",
    "0" + "\t7" * 39,
    "1" + "\t" * 120,
]


def _generate_lines(rng: random.Random, n: int) -> list[str | None]:
    """Generate lines with 12 features (the third predicts the label), then append edge cases."""
    valid_lines = []
    for _ in range(n):
        clicked = rng.random() < 0.3
        values = [rng.choice(["", "1", "11", "2"]) for _ in range(12)]
        values[2] = "hot" if rng.random() < (0.8 if clicked else 0.2) else "cold"
        values[3] = f"{rng.randrange(n):x}"
        valid_lines.append("\t".join([str(int(clicked)), *values]))
    return valid_lines + valid_lines[:5] + EDGE_CASE_LINES * 3


def _random_timestamp(rng: random.Random, hours: int) -> datetime:
    return START + timedelta(minutes=15 * rng.randrange(4 * hours))


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.1 else value


def _generate_logs(rng: random.Random) -> dict[str, list[tuple]]:
    def random_site_id() -> int | None:
        return _maybe_null(rng, rng.choice([2**40, 2**40, -1, rng.randrange(40)]))

    archived_rows = [
        (
            3 * i - 20 + (i % 2) * 2**40,
            random_site_id(),
            _maybe_null(rng, _random_timestamp(rng, 300)),
            line,
        )
        for i, line in enumerate(_generate_lines(rng, 300))
    ]
    archived_rows.append((2**62, 77, START + timedelta(days=40), "1"))
    live_rows = []
    for impression_id, line in enumerate(_generate_lines(rng, 100)):
        logged_at = _random_timestamp(rng, 30)
        received_at = logged_at + timedelta(days=rng.choice([0, 0, 0, 1, 2]))
        live_rows.append(
            (
                impression_id,
                random_site_id(),
                _maybe_null(rng, logged_at),
                received_at,
                line,
            )
        )
    live_rows += rng.sample(live_rows, 20) + live_rows[:1] * 100
    return {"click_log": archived_rows, "live_log": live_rows}


def _generate_serving_tables(rng: random.Random) -> dict[str, list[tuple]]:
    edge_case_scores = [None, NAN, INF, -1.0, 1.25, 0.0, 1.0, 1e-15, 0.1, 0.3, 0.7]
    predictions = [
        (900, "only_rejected", START, NAN),
        (901, "never_labelled", START, 0.5),
    ]
    predictions += [
        (902, "never_clicked", START, 0.2),
        (903, "always_clicked", START, 0.2),
    ]
    reports = [(1000, 902, START, 0.0), (1001, 903, START + timedelta(hours=1), 1.0)]
    for impression_id in range(120):
        predictions.append(
            (impression_id, "fine", _random_timestamp(rng, 4), rng.random())
        )
        predictions.append(
            (
                impression_id,
                "coarse",
                _random_timestamp(rng, 4),
                rng.choice(edge_case_scores),
            )
        )
    for report_id in range(300):
        impression_id = rng.choice([7, rng.randrange(130), rng.randrange(220)])
        label = rng.choice([0.0, 0.0, 0.0, 1.0, 1.0, 1.0, None, 2.0, -1.0])
        reports.append((report_id, impression_id, _random_timestamp(rng, 4), label))
    return {
        "served_predictions": predictions + rng.sample(predictions, 30),
        "click_reports": reports + rng.sample(reports, 30),
    }


def _generate_observations(rng: random.Random) -> list[tuple]:
    feature_lists = [
        None,
        [],
        [None],
        [(None, "cat")],
        [(0, None), (0, "")],
        [(0, "cat"), (0, "cat"), (1, "cat")],
        [(1, "11"), (11, "1"), (0, "1"), (10, "")],
        [(-3, "a,b"), (0, "Cat"), (0, "cat "), (0, "é")],
        [(2, str(i)) for i in range(300)],
    ]
    values = ["cat", "dog", "eel", "fox", ""]
    for _ in range(80):
        feature_lists.append(
            [(rng.randrange(3), rng.choice(values)) for _ in range(rng.randrange(5))]
        )
    labels = [0.0, 0.0, 1.0, 1.0, 1.0, None, -1.0]
    return [
        (obs_id, rng.choice(labels), features)
        for obs_id, features in enumerate(feature_lists)
    ]


def _vectors() -> list[tuple]:
    vectors = [
        (4, None, [0.0, 3.0, -0.0, 4.0]),
        (4, [3, 1], [4.0, 3.0]),
        (4, [2, 0], [0.0, 1.0]),
        (4, [], []),
        (4, None, [0.0] * 4),
        (32768, [32767, 5, 0], [1.0, -2.0, 0.5]),
        (7, [1], [1.0]),
        (4, None, [1.0]),
        (4, None, []),
        (4, None, None),
        (4, [], None),
        (None, [0], [1.0]),
        (0, [], []),
        (4, [1, 1], [1.0, 2.0]),
        (4, [4], [1.0]),
        (4, [-1], [1.0]),
        (4, [None], [1.0]),
        (4, [1], [None]),
        (4, [1], [NAN]),
        (4, [1], [-INF]),
        (4, [1, 2], [1.0]),
    ]
    return [(vector_id, *vector) for vector_id, vector in enumerate(vectors)]


def _generate_dictionaries_and_models(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate dictionaries with duplicate, missing and negative indices, and sparse models."""
    log_categories = [(f, value) for f in range(11) for value in ("", "1", "hot", "a")]
    trait_categories = [
        (f, value) for f in range(3) for value in ("cat", "dog", "eel", "", "unused")
    ]
    dictionaries = [
        *(
            ("log_base", *category, idx % 37)
            for idx, category in enumerate(log_categories)
        ),
        *(
            ("traits", *category, (idx % 13) * 2 - 1)
            for idx, category in enumerate(trait_categories)
        ),
        *(("sound", *category, idx) for idx, category in enumerate(trait_categories)),
    ]
    models = [
        ("hashed_current", "hashed", 32768, -1.0, None),
        ("hashed_previous", "hashed", 32768, -0.5, None),
        ("hashed_small", "hashed", 100, 0.3, None),
        ("hashed_wide", "hashed", 1_000_003, -2.0, None),
        ("onehot_base", "onehot", 44, -1.0, "log_base"),
        ("onehot_alone", "onehot", 3, 0.5, None),
        ("plain_small", "plain", 4, 0.0, None),
        ("plain_positive", "plain", 20, 0.0, None),
    ]
    weights = [("plain_small", idx, w) for idx, w in enumerate([0.4, 3.1, -1.4, -0.5])]
    weights += [
        ("plain_positive", idx, float(idx != 3)) for idx in (0, 1, 3, *range(5, 11), 12)
    ]
    for name, _, width, *_ in models[:5]:
        for idx in rng.sample(range(width), min(width * 3 // 4, 25_000)):
            is_outlier = rng.random() < 0.02
            weight = rng.choice([-30.0, 30.0]) if is_outlier else rng.gauss(0, 0.3)
            weights.append((name, idx, weight))
    return {
        "feature_dictionaries": dictionaries,
        "stored_models": models,
        "model_weights": weights,
    }


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return the shuffled rows of every input table, keyed by table name."""
    rng = random.Random(7)
    click = (
        1,
        START + timedelta(hours=2, minutes=30),
        12,
        "click",
        1.0,
        '{"k": "a,b"}',
    )
    events = [
        click,
        click,
        (1, None, None, None, None, None),
        (2, START, -5, "Click", NAN, ""),
    ]
    tables = {
        **_generate_logs(rng),
        **_generate_serving_tables(rng),
        **_generate_dictionaries_and_models(rng),
        "observations": _generate_observations(rng),
        "raw_vectors": _vectors(),
        "events": events,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
