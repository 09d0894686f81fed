"""Compute document metrics and join per-document decisions back to the source rows.

Operators work on narrow tables keyed by ``DOC_KEY`` to avoid shuffling the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from clickloom.llm.tasks.text import CHUNK_BYTES, TextBatchFunction, measure_texts
from clickloom.operators.lookup import fits_broadcast
from clickloom.sources.workspace import checkpoint

DOC_KEY = ("doc_id", "text_hash")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``extra_cols`` and ``text``."""
    text_hash = xxhash64("text").alias("text_hash")
    return docs.select("doc_id", text_hash, *extra_cols, text_or_empty().alias("text"))


def map_text_batches(
    texts: DataFrame,
    batch_fn: TextBatchFunction,
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to text batches, replacing ``text`` with the columns in ``output_ddl``."""
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(output_ddl)])
    return texts.mapInArrow(partial(measure_texts, batch_fn, chunk_bytes), schema)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``excluded``.

    The text is shuffled only if the excluded keys exceed the broadcast threshold.
    """
    keys = checkpoint(excluded.select(*DOC_KEY).distinct())
    return join_decisions(
        docs, broadcast(keys) if fits_broadcast(keys) else keys, "left_anti"
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join ``docs`` (alias ``doc``) to ``decisions`` (alias ``decision``, unique by ``DOC_KEY``)."""
    join_keys = ("doc_id", *also_on)
    key_matches = [
        col(f"doc.{key}").eqNullSafe(col(f"decision.{key}")) for key in join_keys
    ]
    hash_match = xxhash64("doc.text") == col("decision.text_hash")
    return docs.alias("doc").join(
        decisions.alias("decision"), [*key_matches, hash_match], how
    )
