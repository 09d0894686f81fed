"""Text statistics used as features for quality scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from clickloom.llm.documents import select_keyed_texts, map_text_batches
from clickloom.llm.tasks.counting import COUNTS, count_texts


def text_statistics(docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return the key, ``passthrough_cols`` and the following counts for each row of ``docs``.

    - ``n_words``: tokens separated by ASCII whitespace; ``word_chars``: their total code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_digits``, ``n_capitals``: ASCII digits and ASCII uppercase letters.
    - ``n_letters``: ASCII letters plus all non-ASCII characters.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur at least twice in the text.
    - ``n_plain_words``: words made of letters and at most one other character.
    - ``n_distinct_words``: unique words; ``n_top_word``: occurrences of the most frequent word.

    All counts are 0 for null or empty text. No shuffle is required.
    """
    schema = ", ".join(f"{name} long" for name in COUNTS)
    return map_text_batches(
        select_keyed_texts(docs, *passthrough_cols), count_texts, schema
    )


def ratio_columns() -> dict[str, Column]:
    """Return the counts normalised by text size. A ratio with a zero denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "line_length": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "alphanumeric_share": ratio("n_letters", "word_chars")
        + ratio("n_digits", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "plain_word_share": ratio("n_plain_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "top_word_share": ratio("n_top_word", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
    }
