"""Single-pass approximate aggregations that shuffle only compact sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from clickloom.operators import sketches
from clickloom.operators.scoring import score
from clickloom.plans.inputs import HASHED_MODEL, dated_impressions, impressions
from clickloom.sources.batches import AppendTable
from clickloom.sources.click_log import ClickLog
from clickloom.sources.models import Catalog
from clickloom.sources.workspace import resolve_job_folder


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality, for sizing a dictionary or hash space."""
    return sketches.approx_cardinality(impressions(spark, data_dir))


def approx_frequent_categories(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent categories (heavy hitters) without counting every rare one."""
    return sketches.frequent_categories(impressions(spark, data_dir), min_share)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    model: str = HASHED_MODEL,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of a stored model's predicted probabilities over the full log."""
    impressions_df = impressions(spark, data_dir).select("row_id", "features")
    scored_df = score(impressions_df, Catalog(spark, data_dir).model(model))
    return sketches.approx_quantiles(scored_df, "probability", percents)


def approx_rolling_dictionary_size(
    spark: SparkSession, data_dir: str, output: str | None = None, days: int = 7
) -> DataFrame:
    """Estimate the dictionary size over a trailing window of ``days`` days.

    Sketches are stored per day, so other windows can be estimated without rereading the log.
    Reruns with the same ``output`` are incremental and sketch only newly arrived rows.
    """
    folder = resolve_job_folder(
        spark, "approx_rolling_dictionary_size", output, data_dir
    )
    table = AppendTable(
        folder / "daily_sketches", "day date, n_rows long, sketch binary"
    )
    _append_new_rows(table, spark, data_dir)
    return sketches.rolling_cardinality(table.read(), days)


def _append_new_rows(table: AppendTable, spark: SparkSession, data_dir: str) -> None:
    """Append daily sketches for rows above the previous batch's ``row_id`` high-water mark.

    IDs are assumed to increase in arrival order. If the row count at or below the mark has
    changed, all rows are sketched again. This is safe because sketches ignore duplicates and
    negative row counts are appended to offset the earlier ones.
    """
    batch = table.next_batch()
    previous_state = (
        table.properties(batch - 1) if batch else {"last_id": None, "n_raw": 0}
    )
    is_old = coalesce(col("row_id") <= lit(previous_state["last_id"]), lit(False))
    log_df = ClickLog(spark, data_dir).rows()
    n_raw, n_old, last_id = log_df.agg(
        count("*"), count_if(is_old), F.max("row_id")
    ).first()
    if n_raw == n_old == previous_state["n_raw"]:
        return
    dated_df = dated_impressions(spark, data_dir).filter(col("row_id") <= lit(last_id))
    if n_old == previous_state["n_raw"]:
        batch_df = sketches.daily_sketches(dated_df.filter(~is_old))
    else:
        reversals_df = (
            table.read().groupBy("day").agg((-F.sum("n_rows")).alias("n_rows"))
        )
        batch_df = sketches.daily_sketches(dated_df).unionByName(
            reversals_df, allowMissingColumns=True
        )
    table.append(batch_df, batch, {"last_id": last_id, "n_raw": n_raw})
