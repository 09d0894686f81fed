"""Broadcast lookup of list elements without exploding the lists."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast


@dataclass(frozen=True)
class BroadcastLookup:
    """A lookup table broadcast as a pair of arrays: distinct keys and their values."""

    columns: Broadcast

    def entries_of(self, key_lists: pa.Array) -> pa.Array:
        """Map the keys in each list to values, or null if unmatched. Null lists become empty."""
        keys, values = self.columns.value
        positions = _find_key_positions(key_lists.flatten().cast(keys.type), keys)
        end_offsets = np.cumsum(pc.list_value_length(key_lists).fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(np.r_[0, end_offsets], values.take(positions))


def _find_key_positions(items: pa.Array, keys: pa.Array) -> pa.Array:
    """Return each item's first index in ``keys``. Hashes only items, as ``keys`` may be large."""
    encoded = items.dictionary_encode()
    matches = pc.indices_nonzero(pc.is_in(keys, encoded.dictionary, skip_nulls=True))
    return matches.take(pc.index_in(encoded.dictionary, keys.take(matches))).take(
        encoded.indices
    )
