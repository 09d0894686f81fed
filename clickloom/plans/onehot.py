"""Jobs that fit, validate and extend dictionaries, and use them for one-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, size

from clickloom.operators.dictionary import (
    audit_dictionary,
    fit_dictionary,
    index_new_categories,
    with_dictionary_size,
)
from clickloom.operators.features import parse_observations
from clickloom.operators.lookup import USES
from clickloom.operators.onehot import (
    encode_with_unknown,
    known_features,
    onehot_encode,
)
from clickloom.operators.splits import TRAIN, VALIDATION, SplitRule, filter_splits
from clickloom.plans.inputs import (
    LOG_DICTIONARY,
    OBSERVATION_DICTIONARY,
    invalid_log_lines,
    live_impressions,
    observations,
    split_impressions,
)
from clickloom.sources.batches import AppendTable
from clickloom.sources.encoded import DICTIONARY, keep_onehot_vectors
from clickloom.sources.folder import Folder
from clickloom.sources.memory import (
    Dictionary,
    Observations,
    to_dictionary_df,
    to_observations_df,
)
from clickloom.sources.models import Catalog
from clickloom.sources.tables import read_repartitioned, read_table
from clickloom.sources.workspace import checkpoint, resolve_job_folder


def fit_log_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Fit and save a dictionary with a unique index for each category in the training split."""
    folder = resolve_job_folder(
        spark, "fit_log_dictionary", output, data_dir, rule=rule
    )
    train_df = filter_splits(split_impressions(spark, data_dir, rule), TRAIN)
    dictionary_df = (folder / DICTIONARY).keep(lambda: fit_dictionary(train_df))
    return with_dictionary_size(dictionary_df.drop(USES), dictionary_df)


def fit_observation_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a dictionary from the observations' variable-length feature lists."""
    folder = resolve_job_folder(spark, "fit_observation_dictionary", output, data_dir)
    dictionary_df = (folder / DICTIONARY).keep(
        lambda: fit_dictionary(observations(spark, data_dir))
    )
    return with_dictionary_size(dictionary_df.drop(USES), dictionary_df)


def audit_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each supplied dictionary has unique, contiguous indices starting at 0."""
    return audit_dictionary(
        read_table(spark, data_dir, "feature_dictionaries"), ["dictionary_name"]
    )


def dictionary_lookup(
    spark: SparkSession, data_dir: str, dictionary: str = LOG_DICTIONARY
) -> DataFrame:
    """Map each feature in live traffic to its dictionary index, dropping unknown categories."""
    dictionary_df = Catalog(spark, data_dir).dictionary(dictionary)
    live_df = live_impressions(spark, data_dir).select("impression_id", "features")
    return known_features(live_df, dictionary_df).select(
        "impression_id", "feature_id", "idx"
    )


def extend_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dictionary: str = LOG_DICTIONARY,
) -> DataFrame:
    """Append new categories from live traffic to a stored copy of a supplied dictionary.

    Existing indices never change, so trained weights stay valid. Each run appends only new entries.
    """
    folder = resolve_job_folder(
        spark, "extend_dictionary", output, dictionary=dictionary
    )
    table = AppendTable(
        folder / "entries", "feature_id int, value string, old_idx long, idx long"
    )
    base_df = Catalog(spark, data_dir).dictionary(dictionary)
    table.append(base_df.withColumn("old_idx", col("idx")), batch=0)
    new_df = index_new_categories(
        table.read().drop("old_idx"), live_impressions(spark, data_dir)
    )
    if not new_df.isEmpty():
        table.append(
            new_df.withColumn("old_idx", lit(None).cast("long")), table.next_batch()
        )
    return table.read()


def onehot_encode_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Write labelled one-hot vectors for the training and validation splits.

    The dictionary is fitted on the training split only.
    """
    folder = resolve_job_folder(spark, "onehot_encode_log", output, data_dir, rule=rule)
    (folder / "quarantine").keep(lambda: invalid_log_lines(spark, data_dir, rule))
    df = filter_splits(split_impressions(spark, data_dir, rule), TRAIN, VALIDATION)
    dictionary_df = (folder / DICTIONARY).keep(
        lambda: fit_dictionary(filter_splits(df, TRAIN))
    )
    vectors_df = keep_onehot_vectors(
        folder / "vectors",
        lambda: with_dictionary_size(onehot_encode(df, dictionary_df), dictionary_df),
    )
    n_entries = size("indices").alias("n_entries")
    return vectors_df.select("row_id", "split", "label", "size", n_entries, "indices")


def onehot_ignore_unseen(
    spark: SparkSession, data_dir: str, dictionary: str = OBSERVATION_DICTIONARY
) -> DataFrame:
    """One-hot encode every observation, dropping and counting unknown categories."""
    dictionary_df = Catalog(spark, data_dir).dictionary(dictionary)
    encoded_df = encode_with_unknown(
        observations(spark, data_dir).drop("label"), dictionary_df
    )
    n_dropped = size("unknown").alias("n_dropped")
    return with_dictionary_size(encoded_df, dictionary_df).select(
        "obs_id", "size", "indices", n_dropped
    )


def onehot_encode_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dictionary: str = OBSERVATION_DICTIONARY,
) -> DataFrame:
    """Write one-hot vectors for the observations, quarantining any with unknown categories."""
    return write_strict_encoding(
        read_repartitioned(spark, data_dir, "observations", "obs_id"),
        Catalog(spark, data_dir).dictionary(dictionary),
        resolve_job_folder(
            spark, "onehot_encode_strict", output, data_dir, dictionary=dictionary
        ),
    )


def write_strict_encoding(
    feature_lists: Observations, dictionary: Dictionary, folder: Folder
) -> DataFrame:
    """Write the ``vectors`` and ``quarantine`` tables, and return a combined report.

    Quarantined rows include their unknown ``(feature_id, value)`` pairs. The observations and the
    dictionary can each be a DataFrame or an in-memory collection.
    """
    dictionary_df = to_dictionary_df(folder.spark, dictionary)
    vectors_dir = folder / "vectors"
    quarantine_dir = folder / "quarantine"
    if not (vectors_dir.exists() and quarantine_dir.exists()):
        observations_df = to_observations_df(folder.spark, feature_lists).select(
            "obs_id", "feats"
        )
        encoded_df = encode_with_unknown(
            parse_observations(observations_df), dictionary_df
        )
        encoded_df = checkpoint(with_dictionary_size(encoded_df, dictionary_df))
        vectors_dir.keep(
            lambda: encoded_df.filter(size("unknown") == 0).drop("unknown")
        )
        quarantine_dir.keep(
            lambda: encoded_df.filter(size("unknown") > 0).drop("indices")
        )
    combined_df = vectors_dir.read().unionByName(
        quarantine_dir.read(), allowMissingColumns=True
    )
    return combined_df.select(
        "obs_id",
        "size",
        coalesce(array_size("unknown"), lit(0)).alias("n_unknown"),
        col("unknown").isNull().alias("accepted"),
        "indices",
    )
