"""Dot products for multiple hashed models, decoding each distinct digest only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast


@dataclass(frozen=True)
class BroadcastModels:
    """Broadcast hashed models, each as a width, a bucket array and a weight array."""

    models: Broadcast

    def dots_of(self, digests: pa.Array) -> pa.Array:
        """Return one dot product per model for each list of hex MD5 digests. Nulls contribute 0."""
        lengths = pc.list_value_length(digests).fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(digests)), lengths)
        encoded = digests.flatten().dictionary_encode()
        codes = encoded.indices.fill_null(len(encoded.dictionary)).to_numpy()
        hex_digits = b"".join(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        ).decode()
        words = (
            np.frombuffer(bytes.fromhex(hex_digits), ">u4")
            .reshape(-1, 4)
            .astype(np.int64)
        )
        dots = np.zeros((len(digests), len(self.models.value)))
        for model_index, (width, model_buckets, weights) in enumerate(
            self.models.value
        ):
            buckets = np.zeros(len(words), np.int64)
            for word in words.T:
                buckets = (buckets << 32 | word) % width
            digest_weights = (
                weights.take(pc.index_in(buckets, model_buckets))
                .fill_null(0.0)
                .to_numpy()
            )
            dots[:, model_index] = np.bincount(
                row_indices, np.r_[digest_weights, 0.0][codes], len(digests)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(digests) + 1) * dots.shape[1], dots.ravel()
        )
