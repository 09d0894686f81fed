"""Map-side deduplication before a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def drop_nearby_copies(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the first row per key in each Arrow batch. No state is kept across batches."""
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "place", [np.arange(batch.num_rows)]
        )
        first_positions = indexed.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        yield batch.take(first_positions["place_min"].to_numpy())
