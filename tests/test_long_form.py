"""Test that rows exploded for a lookup are reassembled intact, without redundant parsing."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, udf

from clickloom import Descent
from clickloom.functions import lines
from clickloom.model import HASHED, INTERCEPT_CATEGORY, ONEHOT, LinearModel
from clickloom.operators import lookup, scoring
from clickloom.operators.onehot import onehot_encode
from clickloom.plans.onehot import onehot_encode_log
from clickloom.plans.sites import per_site_models
from clickloom.sources.memory import to_dictionary_df, create_local_df
from tests import by_hand
from tests.support import assert_same_rows, stages_run

# Rows without an ID column. Many share a label, and some are exact duplicates.
ROWS = [(1.0, ["a", "b"])] * 3 + [
    (1.0, ["a", "c"]),
    (1.0, []),
    (1.0, []),
    (0.0, ["a", "b"]),
]
DICTIONARY = {(0, "a"): 0, (1, "b"): 1}
WEIGHTS = {0: 0.5, 1: -2.0}


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Return a default session, or one whose broadcast limit excludes even these tiny tables."""
    spark = request.getfixturevalue("spark").newSession()
    if request.param == "cramped":
        spark.conf.set(lookup.BROADCAST_BYTES.setting, 60)
    return spark


def rows_without_ids(spark):
    return create_local_df(spark, ROWS, "label double, features array<string>")


def create_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "idx long, weight double")


def expected_scores():
    model = by_hand.Model(
        {pair: WEIGHTS[idx] for pair, idx in DICTIONARY.items()}, 0.25
    )
    examples = [(label, Counter(enumerate(values))) for label, values in ROWS]
    return [
        (label, p)
        for (label, _), p in zip(ROWS, model.probabilities(examples).tolist())
    ]


@pytest.mark.parametrize("width", [1000, 1_000_003])
def test_narrow_and_wide_models_score_every_row(session, width):
    weights = {
        by_hand.bucket(f"{v}{f}", width): WEIGHTS[idx]
        for (f, v), idx in DICTIONARY.items()
    }
    model = LinearModel(HASHED, width, 0.25, create_weights_df(session, weights))
    assert_same_rows(scoring.score(rows_without_ids(session), model), expected_scores())


def test_wide_models_use_own_weights_in_shared_lookup(session):
    def build_model(width, factor):
        buckets = {
            by_hand.bucket(f"{v}{f}", width): idx for (f, v), idx in DICTIONARY.items()
        }
        weights = {bucket: factor * WEIGHTS[idx] for bucket, idx in buckets.items()}
        return LinearModel(
            HASHED, width, factor * 0.25, create_weights_df(session, weights)
        )

    models = {"plain": build_model(1_000_003, 1), "opposite": build_model(2**20, -1)}
    scored_df = scoring.score_hashed(rows_without_ids(session), models)
    assert_same_rows(scored_df, [(label, p, 1 - p) for label, p in expected_scores()])


def test_lookup_array_preserves_order_and_returns_null_for_missing_keys(spark):
    rows = [(0, [1, None, 7, 0, 1]), (1, None), (2, [])]
    df = create_local_df(spark, rows, "id long, keys array<int>")
    for weights, expected in [
        (WEIGHTS, [-2.0, None, None, 0.5, -2.0]),
        ({}, [None] * 5),
    ]:
        weights_df = create_weights_df(spark, weights)
        matches = lookup.lookup_array(col("keys"), weights_df, col("idx"), "weight")
        assert_same_rows(
            df.select("id", matches["weight"]), [(0, expected), (1, []), (2, [])]
        )


def test_lookup_array_returns_none_above_broadcast_limit(cramped):
    weights_df = create_weights_df(cramped, dict.fromkeys(range(100), 1.0))
    assert lookup.lookup_array(col("keys"), weights_df, col("idx"), "weight") is None


@pytest.mark.parametrize(
    "numbering", [DICTIONARY, DICTIONARY | {(5, "shares an index"): 1}]
)
def test_onehot_model_scores_every_row(session, numbering):
    weights_df = create_weights_df(session, WEIGHTS)
    dictionary_df = to_dictionary_df(session, numbering)
    model = LinearModel(ONEHOT, 2, 0.25, weights_df, dictionary_df)
    assert_same_rows(scoring.score(rows_without_ids(session), model), expected_scores())


def test_group_models_score_every_row(session):
    weights = [(7, *pair, WEIGHTS[idx]) for pair, idx in DICTIONARY.items()]
    schema = "site long, feature_id int, value string, weight double"
    coefficients_df = create_local_df(
        session, [*weights, (7, *INTERCEPT_CATEGORY, 0.25)], schema
    )
    df = rows_without_ids(session).withColumn("site", lit(7))
    scored_df = scoring.score_per_group(df, coefficients_df, "site")
    assert_same_rows(scored_df.select("label", "probability"), expected_scores())


@pytest.mark.parametrize(
    ("job", "settings", "most_passes"),
    [
        (onehot_encode_log, {}, 2),
        (per_site_models, {"descent": Descent(iterations=1)}, 1),
    ],
)
def test_large_dictionary_avoids_sampling_and_extra_parsing(
    cramped, odd, monkeypatch, job, settings, most_passes
):
    n_parsed = cramped.sparkContext.accumulator(0)
    split_fields = lines.feature_values
    counting_udf = udf(lambda line: n_parsed.add(1) or line, useArrow=False)
    monkeypatch.setattr(
        lines, "feature_values", lambda line: split_fields(counting_udf(line))
    )
    monkeypatch.delattr(lookup, "_sampled_uses")
    job(cramped, odd, **settings).collect()
    n_lines = sum(row.split != "test" for row in by_hand.archived(odd))
    assert 0 < n_parsed.value <= most_passes * n_lines


def test_large_dictionary_lookup_deduplicates_categories_before_shuffle(cramped):
    df = cramped.range(2000, numPartitions=2).selectExpr(
        "id", "array_repeat(string(id % 20), 5) AS features"
    )
    dictionary = {
        (f, str(value)): 20 * f + value for f in range(5) for value in range(19)
    }
    with stages_run(cramped) as stages:
        vectors = onehot_encode(df, to_dictionary_df(cramped, dictionary)).toArrow()
    expected = [
        (n, list(range(n % 20, 100, 20)) if n % 20 < 19 else []) for n in range(2000)
    ]
    assert_same_rows(vectors, expected)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
