"""Test column expressions against known values and exact Python arithmetic."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, lit

from clickloom.functions import categories, clock, hashing, lines, logistic, vectors
from clickloom.operators.features import parse_lines
from clickloom.operators.hashing import hash_encode
from clickloom.sources.memory import create_local_df
from tests import by_hand
from tests.support import collect_rows

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def evaluate(spark, schema, inputs, column_fn) -> list:
    df = create_local_df(spark, inputs, schema)
    return [
        value for (value,) in collect_rows(df.select(column_fn(*map(col, df.columns))))
    ]


def test_lines_are_split_without_unquoting_or_trimming(spark):
    expected = {
        "1,a,,": ["a", "", ""],
        "0\ta,b": ["a", "b"],
        '1,"a,b"': ['"a', 'b"'],
        "1": [],
        "0.0, a\n,NULL\n": [" a", "NULL"],
    }
    inputs = [(line,) for line in expected]
    assert evaluate(spark, "line string", inputs, lines.feature_values) == list(
        expected.values()
    )
    assert evaluate(spark, "line string", inputs, lines.feature_count) == [
        3,
        2,
        2,
        0,
        2,
    ]
    assert evaluate(spark, "line string", inputs, lines.label) == [
        1.0,
        0.0,
        1.0,
        1.0,
        0.0,
    ]


def test_invalid_lines_get_rejection_reasons(spark):
    inputs = [(None,), ("\n",), ("x,a",), (",a",), ("1 ,a",), ("1.0",)]
    reasons = [
        "missing_line",
        "blank_line",
        "bad_label",
        "bad_label",
        "bad_label",
        None,
    ]
    assert evaluate(spark, "line string", inputs, lines.rejection) == reasons


@pytest.mark.parametrize(
    "width", [1, 3, 4, 100, 32768, 1_000_003, 2**30, 2**31 - 2, 2**31 - 1]
)
def test_bucket_is_full_digest_modulo_width(spark, width):
    keys = ["", "é0", *map(str, range(500))]

    def hash_to_bucket(key):
        return hashing.digest_bucket(hashing.md5_digits(key), width)

    buckets = evaluate(spark, "key string", zip(keys), hash_to_bucket)
    assert buckets == [by_hand.bucket(key, width) for key in keys]


@pytest.mark.parametrize("width", [0, -4, 2**31, 4.0])
def test_invalid_widths_are_rejected(spark, width):
    with pytest.raises(ValueError, match="number of buckets"):
        hashing.digest_bucket(lit(""), width)


@few_examples
@given(
    st.lists(
        st.lists(st.text("01é", max_size=2), max_size=30), min_size=5, max_size=20
    ),
    st.sampled_from([1, 2, 7, 100]),
)
def test_hashed_vectors_count_distinct_keys(spark, rows, width):
    encoded_df = hash_encode(
        create_local_df(spark, zip(rows), "features array<string>"), width
    )
    for values, (indices, counts) in zip(rows, collect_rows(encoded_df), strict=True):
        keys = {f"{value}{feature_id}" for feature_id, value in enumerate(values)}
        expected = Counter(by_hand.bucket(key, width) for key in keys)
        assert list(zip(indices, counts, strict=True)) == sorted(expected.items())


def test_typed_columns_and_text_log_hash_identically(spark):
    typed_df = create_local_df(spark, [(7, None, "x")], "a long, b int, c string")
    features_df = typed_df.select(
        categories.columns_to_feature_values(*typed_df).alias("features")
    )
    parsed_df = parse_lines(
        create_local_df(spark, [("1\t7\t\tx",)], "line string")
    ).drop("label")
    assert collect_rows(hash_encode(features_df)) == collect_rows(
        hash_encode(parsed_df)
    )


def test_only_leading_non_negative_integers_are_binned(spark):
    values = ["0", "1", "2", "3", "1000", "", "-1", "9" * 19, "5"]
    (binned,) = evaluate(
        spark, "v array<string>", [(values,)], lambda v: categories.bin_counters(v, 8)
    )
    assert binned == ["[1]", "[2]", "[2]", "[3]", "[10]", "", "-1", "9" * 19, "5"]


def test_log_loss_matches_known_values(spark):
    # (probability, label): loss
    expected = {
        (0.5, 1.0): 0.69314718056,
        (0.01, 0.0): 0.0100503358535,
        (0.01, 1.0): 4.60517018599,
        (0.0, 1.0): 25.3284360229,
        (1.0, 1.0): 1.00000008275e-11,
        (1.0, 0.0): 25.3284360229,
        (1e-15, 1.0): 34.5387763949,
        (0.5, 2.0): 0.0,
    }
    losses = evaluate(spark, "p double, y double", expected, logistic.log_loss)
    assert losses == pytest.approx(list(expected.values()), rel=1e-8, abs=0)


def test_click_probability_clamps_margins_and_returns_null_for_null_or_nan(spark):
    margins = [0.0, 1000.0, -1000.0, None, float("nan")]
    actual = evaluate(spark, "margin double", zip(margins), logistic.click_probability)
    assert actual[:3] == pytest.approx(
        [0.5, 0.9999999979388463, 2.0611536181902037e-09], rel=1e-12
    )
    assert actual[3:] == [None, None]


def test_vectors_convert_to_spark_ml_sparse_vectors(spark):
    df = create_local_df(
        spark, [([1, 3], [3.0, 4.0]), ([], [])], "i array<int>, a array<double>"
    )
    converted = df.select(vectors.to_ml_vector(4, col("i"), col("a"))).collect()
    assert [row[0] for row in converted] == [
        SparseVector(4, [1, 3], [3, 4]),
        SparseVector(4, {}),
    ]


def test_timestamp_functions_ignore_session_time_zone(cramped):
    dst_gap_rows = [(datetime(2025, 3, 9, 2, 30, 5, 7),)]
    schema = "moment timestamp_ntz"
    assert evaluate(cramped, schema, dst_gap_rows, clock.hour_start) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(cramped, schema, dst_gap_rows, clock.as_instant) == [
        dst_gap_rows[0][0].replace(tzinfo=UTC)
    ]
