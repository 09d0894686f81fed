"""Label cleaning, fold assignment and bounded sampling for training small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, shiftrightunsigned, xxhash64

_FOLDS = 5

# Extra rows that the approximate pre-filter keeps on top of twice the sample size.
_OVERSAMPLE_ROWS = 100


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo five equals ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ``doc_id`` and ``label`` per document.

    Null ids, values other than 0 and 1, and documents with conflicting labels are dropped.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg(label_col).alias("label"))
    return mean_labels.filter(col("label").isin(0, 1))


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest key hashes, in hash order. Scans ``df`` twice.

    A pre-filter keeps the number of rows sent to one task from growing with the partition count.
    """
    key_hash = shiftrightunsigned(xxhash64(*key_cols), 1)
    fraction = (2 * max_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(key_hash <= fraction * 2.0**63)
        .orderBy(key_hash, *key_cols)
        .limit(max_rows)
    )


def collect_matrix(sample: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Collect numeric columns to the driver as a matrix. ``sample`` must be bounded in size."""
    double_cols = [
        column.cast("double").alias(f"x{i}") for i, column in enumerate(columns)
    ]
    return np.column_stack(
        [column.to_numpy() for column in sample.select(double_cols).toArrow()]
    )
