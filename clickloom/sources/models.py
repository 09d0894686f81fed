"""Model persistence and a catalog of externally trained models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.model import HASHED, ONEHOT, LinearModel
from clickloom.sources.folder import Folder
from clickloom.sources.tables import read_table

_SCALAR_FIELDS = (
    "encoder",
    "width",
    "intercept",
    "binned_counters",
    "iterations",
    "converged",
)


def has_model(folder: Folder) -> bool:
    """Return whether a model was fully saved. Weights are written last, so they mark completion."""
    return (folder / "weights").exists()


def save_model(
    model: LinearModel, folder: Folder, notes: Mapping[str, Any] | None = None
) -> None:
    """Save the artifacts needed for scoring, plus small JSON training metadata in ``notes``."""
    if model.dictionary is not None:
        (folder / "dictionary").keep(lambda: model.dictionary)
    scalars = {name: getattr(model, name) for name in _SCALAR_FIELDS}
    (folder / "weights").write(
        model.weights, properties={"model": scalars, "notes": notes or {}}
    )


def load_model(folder: Folder) -> LinearModel:
    """Load a model written by ``save_model``."""
    if not has_model(folder):
        raise LookupError(f"no model is stored at {folder.path!r}")
    scalars = (folder / "weights").properties()["model"]
    dictionary_df = (
        (folder / "dictionary").read() if scalars["encoder"] == ONEHOT else None
    )
    return LinearModel(
        **scalars, weights=(folder / "weights").read(), dictionary=dictionary_df
    )


def load_model_notes(folder: Folder) -> dict[str, Any]:
    """Load the training metadata saved with a model."""
    return (folder / "weights").properties()["notes"]


def load_or_train_model(
    folder: Folder, train: Callable[[], LinearModel | None]
) -> LinearModel | None:
    """Load a model, training and saving it if missing. Return None if there is no training data."""
    if not has_model(folder):
        model = train()
        if model is None:
            return None
        save_model(model, folder)
    return load_model(folder)


class Catalog:
    """Name-based lookup of the dictionaries and models supplied in a data folder.

    A name containing a slash is treated as the path to a dictionary or model saved by a job.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def dictionary(self, name: str) -> DataFrame:
        """Return a dictionary's ``(feature_id, value, idx)`` rows; empty if the name is unknown."""
        if _is_path(name):
            return self._spark.read.parquet(name).select("feature_id", "value", "idx")
        return self._supplied_dictionary(name)

    def model(self, name: str) -> LinearModel:
        """Load a model with its weights and, if it is one-hot, its dictionary."""
        if _is_path(name):
            return load_model(Folder(self._spark, name))
        matching_models = self._models_where(col("model_name") == name)
        if not matching_models:
            raise LookupError(f"no stored model is called {name!r}")
        return matching_models[name]

    def click_models(self) -> dict[str, LinearModel]:
        """Return all supplied models that can score log lines (hashed or one-hot), by name."""
        return self._models_where(col("encoder").isin(HASHED, ONEHOT))

    def _supplied_dictionary(self, name: str | None) -> DataFrame:
        entries_df = read_table(self._spark, self._data_dir, "feature_dictionaries")
        return entries_df.filter(col("dictionary_name") == lit(name)).drop(
            "dictionary_name"
        )

    def _supplied_weights(self, name: str) -> DataFrame:
        weights_df = read_table(self._spark, self._data_dir, "model_weights")
        return weights_df.filter(col("model_name") == name).drop("model_name")

    def _models_where(self, condition: Column) -> dict[str, LinearModel]:
        metadata_df = read_table(self._spark, self._data_dir, "stored_models").filter(
            condition
        )
        return {
            name: LinearModel(
                encoder,
                width,
                intercept,
                self._supplied_weights(name),
                (
                    self._supplied_dictionary(dictionary_name)
                    if encoder == ONEHOT
                    else None
                ),
            )
            for name, encoder, width, intercept, dictionary_name in metadata_df.collect()
        }


def _is_path(name: str) -> bool:
    return "/" in name
