"""Executor-side pool adjacent violators (PAV) step of isotonic calibration."""

import numpy as np
import pyarrow as pa

POOL_SCHEMA = "scorer string, probability double, first_range int, last_range int, n_rows long, n_clicks long"


def pool_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools, keyed by minimum probability, until click rates strictly increase."""
    pools = pools.sort_by("probability")
    starts, row_counts, click_counts = [], [], []
    runs = _pool_adjacent_violators(
        pools["n_rows"].to_numpy(), pools["n_clicks"].to_numpy()
    )
    for start, n_rows, n_clicks in runs.T.tolist():
        while starts and click_counts[-1] * n_rows >= n_clicks * row_counts[-1]:
            start = starts.pop()
            n_rows = n_rows + row_counts.pop()
            n_clicks = n_clicks + click_counts.pop()
        starts.append(start)
        row_counts.append(n_rows)
        click_counts.append(n_clicks)
    ends = [next_start - 1 for next_start in [*starts[1:], pools.num_rows]]
    return (
        pools.select(["scorer", "probability", "first_range"])
        .take(starts)
        .append_column("last_range", pools["last_range"].take(ends))
        .append_column("n_rows", pa.array(row_counts, pa.int64()))
        .append_column("n_clicks", pa.array(click_counts, pa.int64()))
    )


def _pool_adjacent_violators(
    row_counts: np.ndarray, click_counts: np.ndarray
) -> np.ndarray:
    """Merge runs of non-increasing rates in bulk until a round would remove under 10% of pools."""
    offsets = np.arange(len(row_counts))
    while True:
        starts = np.flatnonzero(np.diff(click_counts / row_counts, prepend=-1) > 0)
        if len(starts) > 0.9 * len(row_counts):
            return np.array([offsets, row_counts, click_counts])
        offsets, row_counts, click_counts = offsets[starts], *np.add.reduceat(
            [row_counts, click_counts], starts, axis=1
        )
