"""Click rate, log loss and sparsity metrics, each computed in a single aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from clickloom.functions.logistic import constant_log_loss, log_loss
from clickloom.operators.splits import TRAIN


def click_counts() -> list[Column]:
    """Return the aggregate expressions for ``n_rows`` and ``n_clicks``."""
    return [count("*").alias("n_rows"), count_if(col("label") == 1).alias("n_clicks")]


def click_rates(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute ``n_rows``, ``n_clicks`` and ``click_rate`` for each group of labelled rows."""
    counts = df.groupBy(*group_cols).agg(*click_counts())
    return counts.withColumn("click_rate", try_divide("n_clicks", "n_rows"))


def with_loss(scored: DataFrame) -> DataFrame:
    """Add ``loss``, the log loss of each row's ``probability`` given its ``label``."""
    return scored.withColumn("loss", log_loss(col("probability"), col("label")))


def loss_summary(scored: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute ``n_rows``, ``n_clicks``, ``expected_clicks`` and mean ``log_loss`` per group."""
    return (
        with_loss(scored)
        .groupBy(*group_cols)
        .agg(
            *click_counts(),
            F.sum("probability").alias("expected_clicks"),
            avg("loss").alias("log_loss"),
        )
    )


def with_baseline(split_counts: DataFrame) -> DataFrame:
    """Add ``train_rate`` and the ``baseline_loss`` of always predicting that rate.

    ``split_counts`` has one row per split, with ``n_rows`` and ``n_clicks``. Held-out splits never
    use their own rate. Without a train split there is no baseline and the result is empty.
    """
    train_rate = F.max(when(col("split") == TRAIN, col("n_clicks") / col("n_rows")))
    aggregated = split_counts.agg(
        collect_list(struct("*")).alias("splits"), train_rate.alias("train_rate")
    )
    loss = constant_log_loss(col("train_rate"), col("n_rows"), col("n_clicks"))
    return (
        aggregated.filter(col("train_rate").isNotNull())
        .select(inline("splits"), "train_rate")
        .withColumn("baseline_loss", loss)
    )


def paired_loss_difference(
    scored: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Compare two probability columns by paired log loss. Negative means the first is better."""
    losses = scored.select(
        log_loss(col(first_col), col("label")).alias(first_col),
        log_loss(col(second_col), col("label")).alias(second_col),
    )
    difference = col(first_col) - col(second_col)
    return losses.agg(
        count("*").alias("n_rows"),
        avg(first_col).alias(f"{first_col}_loss"),
        avg(second_col).alias(f"{second_col}_loss"),
        avg(difference).alias("mean_difference"),
        try_divide(stddev_samp(difference), sqrt(count("*"))).alias("standard_error"),
    )


def sparsity(n_entries: Column, n_rows: Column, width: Column) -> Column:
    """Return the mean fraction of vector elements stored; null if ``n_rows`` or ``width`` is 0."""
    return try_divide(n_entries, n_rows.cast("double") * width)


def average_sparsity(vectors: DataFrame, width: int, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``n_entries`` (stored vector elements) and ``sparsity`` per group."""
    n_rows = count("*")
    n_entries = coalesce(F.sum(size("indices")), lit(0))
    return vectors.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        n_entries.alias("n_entries"),
        sparsity(n_entries, n_rows, lit(width)).alias("sparsity"),
    )
