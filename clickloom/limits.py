"""Thresholds at which operators switch execution strategy. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer threshold that can be overridden in the Spark config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a lookup table or coefficient set to broadcast.
BROADCAST_BYTES = Limit("spark.clickloom.broadcastBytes", 64 << 20)

# Maximum width of a hashed model whose weights are inlined in the query plan as an array.
INLINE_WIDTH = Limit("spark.clickloom.inlineWidth", 1 << 16)

# Maximum size of a group whose rows are trained on or pooled in a single task.
GROUP_BYTES = Limit("spark.clickloom.groupBytes", 32 << 20)

# Sample one in every N rows to detect hot join keys.
HOT_KEY_SAMPLING = Limit("spark.clickloom.hotKeySampling", 100)

# Checkpoint training progress after this many seconds of unsaved work.
SAVE_SECONDS = Limit("spark.clickloom.saveSeconds", 600)
