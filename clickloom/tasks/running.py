"""Running sums over a sorted partition, avoiding the extra shuffle of a window function."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def running_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield inclusive cumulative sums across a partition's batches. Raises on overflow."""
    running_total = 0
    for batch in batches:
        yield pc.cumulative_sum_checked(batch, start=running_total)
        running_total += pc.sum(batch, min_count=0).as_py()
