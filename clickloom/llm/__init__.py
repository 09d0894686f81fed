"""Operators that turn raw pages, documents and chats into training data for language models.

Each operator takes DataFrames and returns a DataFrame. ``clickloom.llm.jobs`` runs them on a folder
of tables. The following rules apply to all operators; see their docstrings for specifics:

- Null text is treated as an empty string, and text is never truncated on read.
- Documents are keyed by ``doc_id`` and a hash of the text, so different texts are treated as
  separate documents even if their ids are equal or null.
- Operators never read columns they do not reference, regardless of the column names.
- Empty input produces an empty result with the usual schema.
- Results are deterministic and independent of row order and partitioning.
"""
