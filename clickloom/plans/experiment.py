"""Restartable end-to-end experiment pipeline, from the raw log to a model and a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.hashing import DEFAULT_WIDTH, check_width, content_digest
from clickloom.model import LinearModel
from clickloom.operators.features import rejected_lines, valid_lines
from clickloom.operators.metrics import average_sparsity, loss_summary, with_baseline
from clickloom.operators.profiling import categories_per_feature
from clickloom.operators.scoring import score_vectors
from clickloom.operators.splits import (
    TRAIN,
    VALIDATION,
    SplitRule,
    filter_splits,
    with_split,
)
from clickloom.plans.inputs import split_impressions
from clickloom.plans.stages import keep_encodings
from clickloom.sources.click_log import LINES, ClickLog, load_or_write_splits
from clickloom.sources.encoded import DICTIONARY
from clickloom.sources.folder import Folder
from clickloom.sources.memory import create_local_df
from clickloom.sources.models import load_or_train_model
from clickloom.sources.text_log import load_or_ingest_text_log
from clickloom.sources.workspace import resolve_job_folder
from clickloom.tasks.descent import Descent
from clickloom.training.single import fit_onehot_vectors

_REPORT_SCHEMA = (
    "split string, n_rows long, baseline_loss double, model_loss double, onehot_sparsity double,"
    " hashed_sparsity double"
)


def click_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descent: Descent = Descent(),
    rule: SplitRule = SplitRule(),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Split, encode and train on the archived log, and report loss and sparsity per split."""
    settings = {"descent": descent, "rule": rule, "width": width}
    folder = resolve_job_folder(spark, "click_experiment", output, data_dir, **settings)
    return _run_stages(ClickLog(spark, data_dir).rows(), folder, **settings)


def run_experiment(
    spark: SparkSession,
    log: DataFrame | str | Sequence[str],
    output: str | None = None,
    descent: Descent = Descent(),
    rule: SplitRule = SplitRule(),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Run the experiment pipeline on text files or a ``(row_id, line)`` DataFrame.

    If several paths are given, the first that exists is read. A DataFrame is identified by its
    content digest, so an ``output`` created from different input rows is rejected.
    """
    settings = {"descent": descent, "rule": rule, "width": width}
    if isinstance(log, DataFrame):
        digest = log.agg(content_digest("row_id", "line")).first()[0]
        folder = resolve_job_folder(
            spark, "run_experiment", output, f"rows {digest}", **settings
        )
    else:
        locations = log if isinstance(log, list | tuple) else [log]
        folder = resolve_job_folder(
            spark, "run_experiment", output, locations, **settings
        )
        log = load_or_ingest_text_log(locations, folder / LINES).withColumnRenamed(
            "line_no", "row_id"
        )
    return _run_stages(log, folder, **settings)


def _run_stages(
    log: DataFrame, folder: Folder, descent: Descent, rule: SplitRule, width: int
) -> DataFrame:
    """Run the pipeline, saving each stage's output so that a restart skips completed stages."""
    check_width(width)
    (folder / "quarantine").keep(lambda: rejected_lines(log))
    load_or_write_splits(folder, lambda: with_split(valid_lines(log), rule), rule)
    impressions_df = split_impressions(folder.spark, folder.path, rule)
    onehot_df, hashed_df = keep_encodings(impressions_df, folder, width)
    dictionary_df = (folder / DICTIONARY).read()
    (folder / "categories_per_feature").keep(
        lambda: categories_per_feature(dictionary_df)
    )

    train_df = filter_splits(onehot_df, TRAIN)
    model = load_or_train_model(
        folder / "model",
        lambda: fit_onehot_vectors(
            train_df, dictionary_df, descent, folder / "progress"
        ),
    )
    return (folder / "report").keep(lambda: _report(onehot_df, hashed_df, model, width))


def _report(
    onehot_df: DataFrame, hashed_df: DataFrame, model: LinearModel | None, width: int
) -> DataFrame:
    """Report loss and sparsity per split.

    Losses are null for the test split, which is held out until a model is selected.
    """
    if model is None:
        return create_local_df(onehot_df.sparkSession, [], _REPORT_SCHEMA)
    scored_df = score_vectors(filter_splits(onehot_df, TRAIN, VALIDATION), model)
    losses_df = with_baseline(loss_summary(scored_df, "split")).drop("n_rows")
    onehot_sparsity_df = average_sparsity(onehot_df, model.width, "split")
    hashed_sparsity_df = average_sparsity(hashed_df, width, "split")
    return (
        onehot_sparsity_df.join(hashed_sparsity_df, ["split", "n_rows"])
        .join(losses_df, "split", "left")
        .select(
            "split",
            "n_rows",
            "baseline_loss",
            col("log_loss").alias("model_loss"),
            onehot_sparsity_df["sparsity"].alias("onehot_sparsity"),
            hashed_sparsity_df["sparsity"].alias("hashed_sparsity"),
        )
    )
