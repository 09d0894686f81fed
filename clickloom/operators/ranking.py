"""Exact ranking metrics per ``scorer`` for predictions labelled 0 or 1.

Predictions can be heavily skewed towards one scorer, so these operators avoid windows over a
scorer's predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from clickloom.operators.metrics import click_counts
from clickloom.operators.ordering import running_totals


def count_by_probability(labelled_df: DataFrame) -> DataFrame:
    """Aggregate ``n_rows`` and ``n_clicks`` per scorer and probability, collapsing ties."""
    return labelled_df.groupBy("scorer", "probability").agg(*click_counts())


def _cumulative_click_counts(labelled_df: DataFrame) -> DataFrame:
    amounts = {
        "true_positives": "n_clicks",
        "false_positives": col("n_rows") - col("n_clicks"),
    }
    counts = count_by_probability(labelled_df)
    return running_totals(counts, [desc("probability")], amounts, ["scorer"])


def threshold_curve(labelled_df: DataFrame) -> DataFrame:
    """Compute TP, FP, precision, recall and FPR with each distinct probability as the threshold."""
    tp = col("true_positives")
    fp = col("false_positives")
    return _cumulative_click_counts(labelled_df).select(
        "scorer",
        col("probability").alias("threshold"),
        tp,
        fp,
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, "true_positives_overall").alias("recall"),
        try_divide(fp, "false_positives_overall").alias("false_positive_rate"),
    )


def auc(labelled_df: DataFrame) -> DataFrame:
    """Compute ROC AUC, the fraction of (click, non-click) pairs that are ranked correctly.

    A tied pair counts as half.
    """
    negatives = col("n_rows") - col("n_clicks")
    # Use a decimal because pair counts overflow a long at a few billion rows.
    doubled_concordant = negatives.cast("decimal(19,0)") * (
        2 * col("true_positives") - col("n_clicks")
    )
    sums = (
        _cumulative_click_counts(labelled_df)
        .groupBy("scorer")
        .agg(
            F.sum("n_clicks").alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            F.sum(doubled_concordant).cast("double").alias("doubled_wins"),
        )
    )
    doubled_pairs = 2.0 * col("n_positive") * col("n_negative")
    return sums.withColumn("auc", try_divide("doubled_wins", doubled_pairs)).drop(
        "doubled_wins"
    )


def lift_by_decile(labelled_df: DataFrame) -> DataFrame:
    """Compute each decile's lift over the scorer's click rate and its cumulative click share."""
    order_by = [desc("probability"), "impression_id"]
    ranked = running_totals(labelled_df, order_by, {"rank": lit(1)}, ["scorer"])
    decile = expr("cast(10 * (rank - 1) div rank_overall + 1 as int)").alias("decile")
    deciles = ranked.groupBy("scorer", decile).agg(*click_counts())

    scorer_window = Window.partitionBy("scorer")  # At most ten rows per scorer.
    total_clicks = F.sum("n_clicks").over(scorer_window)
    overall_rate = total_clicks / F.sum("n_rows").over(scorer_window)
    cumulative_clicks = F.sum("n_clicks").over(scorer_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": try_divide(col("n_clicks") / col("n_rows"), overall_rate),
            "captured_share": try_divide(cumulative_clicks, total_clicks),
        }
    )
