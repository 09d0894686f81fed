"""Tests for the operators that keep large and skewed data distributed across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, udf, when

from clickloom.limits import GROUP_BYTES
from clickloom.operators import calibration, lookup, ordering
from clickloom.operators.splits import SplitRule, cached_splits, assign_fold, with_split
from clickloom.sources.memory import create_local_df
from clickloom.tasks.pooling import pool_violators
from tests import by_hand
from tests.support import assert_same_rows, physical_plan, collect_rows


@pytest.fixture(scope="module")
def skewed(cramped):
    """Return a DataFrame with matched, unmatched and null hot keys, and its lookup table."""
    key = expr(
        "CASE id % 5 WHEN 0 THEN 2 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    lookup_df = cramped.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("x")
    )
    return cramped.range(3000, numPartitions=6).select("id", key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_lookup_matches_regular_join(skewed, how):
    df, lookup_df = skewed
    assert not lookup.fits_broadcast(lookup_df)
    assert_same_rows(
        lookup.lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_does_not_shuffle_hot_key_rows(skewed):
    joined_df = lookup.lookup(*skewed, ["key"], "left").select(
        "key", spark_partition_id()
    )
    partitions_per_key = Counter(key for key, _ in set(collect_rows(joined_df)))
    assert (
        partitions_per_key[2] == partitions_per_key[-1] == partitions_per_key[None] == 6
    )


def test_fits_broadcast_uses_data_size_not_row_count(cramped):
    assert lookup.fits_broadcast(create_local_df(cramped, [("x",)], "value string"))
    assert not lookup.fits_broadcast(
        create_local_df(cramped, [("x" * 300,)], "value string")
    )


def test_running_totals_span_range_partitions_and_treat_null_as_group(cramped):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randrange(5)) for n in range(200)
    ]
    df = create_local_df(cramped, rows, "g string, n int, amount int")
    expected = [
        (
            g,
            n,
            a,
            *(sum(b for h, m, b in rows if h == g and m >= low) for low in (n, 0)),
        )
        for g, n, a in rows
    ]
    totals_df = ordering.running_totals(df, [desc("n")], {"total": "amount"}, ["g"])
    assert_same_rows(totals_df, expected)


def test_running_totals_span_batches_and_treat_null_as_zero(cramped):
    amount = when(col("id") % 3 > 0, 2**40)
    totals_df = ordering.running_totals(cramped.range(600), ["id"], {"total": amount})
    filtered_df = totals_df.filter(col("id") >= 100)
    assert_same_rows(filtered_df, [(n, (n - n // 3) * 2**40) for n in range(100, 600)])


def test_running_totals_when_groups_exceed_broadcast_limit(cramped):
    df = cramped.range(300).withColumn("g", col("id") % 100)
    totals_df = ordering.running_totals(df, ["id"], {"rank": lit(1)}, ["g"])
    assert_same_rows(totals_df, [(n, n % 100, n // 100 + 1, 3) for n in range(300)])


def test_isotonic_pools_merge_across_bounded_chunks(spark, monkeypatch):
    limited_spark = spark.newSession()
    limited_spark.conf.set(GROUP_BYTES.setting, 24 * 128)

    def pool_with_row_limit(pools):
        if pools.num_rows > 24:
            raise MemoryError
        return pool_violators(pools)

    monkeypatch.setattr(calibration, "pool_violators", pool_with_row_limit)
    rng = random.Random(2)
    counts_by_scorer = {
        "noisy": [(1, int(rng.random() < abs(n / 200 - 1))) for n in range(400)],
        "collapsing": [*((40, n) for n in range(40)), (3000, 0)],
    }
    rows, expected = [], []
    for scorer, points in counts_by_scorer.items():
        for n, ((n_rows, n_clicks), rate) in enumerate(
            zip(points, by_hand.fit_isotonic(points))
        ):
            rows += [(scorer, n / 400, float(i < n_clicks)) for i in range(n_rows)]
            expected.append((scorer, n / 400, n_rows, rate))
    labelled_df = create_local_df(
        limited_spark, rows, "scorer string, probability double, label double"
    )
    assert_same_rows(calibration.fit_isotonic_calibration(labelled_df), expected)


def test_splits_depend_on_relative_weights_and_seed(spark):
    df = spark.range(4000).toDF("row_id")

    def assign_splits(*rule_args):
        return dict(collect_rows(with_split(df, SplitRule(*rule_args))))

    assert assign_splits((8, 1, 1)) == assign_splits() != assign_splits((8, 1, 1), 43)
    sizes = Counter(assign_splits((1, 3, 0), 1, ("a", "b", "c")).values())
    assert sizes.keys() == {"a", "b"} and sizes["a"] == pytest.approx(1000, rel=0.1)


@pytest.mark.parametrize(
    "weights", [(1, -0.1, 0.1), (0, 0, 0), (1, 1), (float("nan"), 1, 1)]
)
def test_invalid_split_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="weight"):
        SplitRule(weights)


def test_single_fold_is_rejected(spark):
    with pytest.raises(ValueError, match="two folds"):
        assign_fold(lit(1), 1)


def test_cached_splits_are_complete_read_once_and_unpersisted(spark):
    n_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda row_id: n_read.add(1) or row_id, "long", useArrow=False)
    with cached_splits(
        spark.range(100).select(counting_udf("id").alias("row_id"))
    ) as splits:
        for _ in range(2):
            ids = [
                row[0] for df in splits.values() for row in collect_rows(df.select("*"))
            ]
            assert sorted(ids) == list(range(100))
        assert n_read.value == 100
    assert "InMemory" not in physical_plan(splits["train"].select("row_id"))
