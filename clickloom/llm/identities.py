"""Generate counterfactual sentences by substituting identity terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    xxhash64,
)

# Groups of interchangeable lowercase terms. The first term in each group is identity-neutral.
IDENTITY_TERMS = tuple(
    tuple(terms.split())
    for terms in (
        "local muslim christian jewish catholic protestant hindu buddhist sikh atheist",
        "local black white asian african european american arab hispanic latino indigenous",
        "local mexican chinese japanese indian turkish russian german french spanish",
        "local gay lesbian bisexual queer homosexual heterosexual straight trans transgender",
        "local male female nonbinary young old elderly disabled blind deaf autistic",
        "person man woman boy girl immigrant refugee foreigner jew",
        "people men women boys girls immigrants refugees foreigners gays lesbians",
        "people muslims christians jews catholics protestants hindus buddhists sikhs atheists",
        "people asians africans europeans americans arabs latinos mexicans indians russians",
        "leute männer frauen muslime christen juden ausländer flüchtlinge schwule lesben",
        "gens hommes femmes musulmans chrétiens juifs étrangers réfugiés homosexuels",
        "personas hombres mujeres musulmanes cristianos judíos inmigrantes refugiados",
    )
)

_SENTENCE_END = r"[.!?]\s|\n"
_LETTER = r"\p{L}\p{M}\p{N}"


def find_identity_mentions(
    texts: DataFrame, term_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per sentence (lowercased ``text``) and distinct identity ``term`` in it."""
    all_terms = [term for group in term_groups for term in group[1:]]
    sentences = texts.select(explode(split(lower("text"), _SENTENCE_END)).alias("text"))
    words = regexp_extract_all("text", lit(f"[a-z{_LETTER}]++"), 0)
    matched_terms = F.filter(words, lambda word: word.isin(all_terms))
    return sentences.select(
        "text", explode(array_distinct(matched_terms)).alias("term")
    )


def swap_identities(
    mentions: DataFrame, term_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each mention's ``text`` with two ``twin`` rows: one neutral, one with another identity."""
    substitutes = mentions.sparkSession.createDataFrame(
        [
            (
                term,
                group[0],
                [other for other in group[1:] if other != term] or [group[0]],
            )
            for group in term_groups
            for term in group[1:]
        ],
        "term string, neutral string, others array<string>",
    )
    other_term = col("others")[pmod(xxhash64("text", "term"), size("others"))]
    pattern = concat(lit(f"(?<![{_LETTER}])"), "term", lit(f"(?![{_LETTER}])"))
    variants = [
        regexp_replace("text", pattern, word) for word in (col("neutral"), other_term)
    ]
    with_substitutes = mentions.join(broadcast(substitutes), "term")
    return with_substitutes.select("text", explode(array(variants)).alias("twin"))
