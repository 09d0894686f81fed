"""Streaming jobs that write one output row per impression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.hashing import check_width
from clickloom.model import LinearModel
from clickloom.operators.features import parse_lines, rejected_lines, valid_lines
from clickloom.operators.hashing import hash_encode
from clickloom.operators.scoring import score
from clickloom.sources.batches import AppendTable
from clickloom.sources.folder import Folder
from clickloom.streaming.runner import StreamOptions, deduplicate_impressions, start


class HashEncoding:
    """Appends labelled hashed vectors to ``vectors`` and invalid lines to ``quarantine``."""

    def __init__(self, folder: Folder, width: int) -> None:
        check_width(width)
        self._folder = folder
        self._width = width
        self.vectors = AppendTable(
            folder / "vectors",
            "impression_id long, label double, indices array<int>, counts array<double>",
        )
        self.quarantine = AppendTable(
            folder / "quarantine", "impression_id long, line string, problem string"
        )

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the query on a live log stream, or resume it from its checkpoint."""
        return start(deduplicate_impressions(log), self._store, self._folder, options)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(rejected_lines(batch_df), batch_id)
        self.vectors.append(hash_encode(parse_lines(batch_df), self._width), batch_id)


class Scoring:
    """Scores valid lines with a model and appends the results to ``predictions``."""

    def __init__(self, folder: Folder, model: LinearModel) -> None:
        self._folder = folder
        self._model = model
        self.predictions = AppendTable(
            folder / "predictions", "impression_id long, probability double"
        )

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the query on a live log stream, or resume it from its checkpoint."""
        impressions = deduplicate_impressions(valid_lines(log)).select(
            "impression_id", "line"
        )
        return start(impressions, self._store, self._folder, options)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(score(parse_lines(batch_df), self._model), batch_id)
