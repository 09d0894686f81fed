"""Training that records the train and validation loss after every iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.model import HASHED
from clickloom.operators.hashing import with_buckets
from clickloom.operators.splits import TRAIN, VALIDATION, filter_splits
from clickloom.sources.folder import Folder
from clickloom.sources.memory import create_local_df
from clickloom.sources.models import has_model, load_model_notes, save_model
from clickloom.tasks.blocks import ScoreTotals
from clickloom.tasks.descent import Descent
from clickloom.training.trainer import Fit, Trainer

_CURVE_SCHEMA = "iteration int, train_loss double, validation_loss double"
_MONITORED_PARTS = [(0, TRAIN), (0, VALIDATION)]


def hashed_training_curve(
    df: DataFrame, folder: Folder, descent: Descent, width: int, save_every: int
) -> DataFrame:
    """Train and save a hashed model, and return its train and validation loss per iteration.

    Progress, including the loss history, is saved in ``folder`` every ``save_every`` iterations.
    """
    if save_every < 1:
        raise ValueError(f"save_every must be at least 1, not {save_every}")
    model_folder = folder / "model"
    if not has_model(model_folder):
        examples = with_buckets(filter_splits(df, TRAIN, VALIDATION), width)
        with Trainer(examples, [Fit(descent)], progress=folder / "progress") as trainer:
            if TRAIN not in trainer.part_sizes:
                return create_local_df(df.sparkSession, [], _CURVE_SCHEMA)
            curve = _train_and_record_losses(trainer, save_every)
            save_model(trainer.model(HASHED, width), model_folder, {"curve": curve})
    return create_local_df(
        df.sparkSession, load_model_notes(model_folder)["curve"], _CURVE_SCHEMA
    )


def _train_and_record_losses(trainer: Trainer, save_every: int) -> list[list]:
    """Train to completion and return the loss curve.

    Each pass scores before updating, so it yields the previous iteration's losses at no extra cost.
    """
    curve = trainer.notes.setdefault("curve", [])
    while not trainer.is_finished():
        t = trainer.states[0].iteration + 1
        report = trainer.step(t, {0: [TRAIN]}, _MONITORED_PARTS)
        if t > 1:
            curve.append(_build_curve_row(t - 1, report.tallies))
        if t % save_every == 0:
            trainer.save()
    return [
        *curve,
        _build_curve_row(
            trainer.states[0].iteration, trainer.evaluate(_MONITORED_PARTS)
        ),
    ]


def _build_curve_row(
    iteration: int, score_totals: dict[tuple[int, str], ScoreTotals]
) -> list:
    return [iteration, *(score_totals[pair].log_loss for pair in _MONITORED_PARTS)]
