"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Mia walks 3 miles" and "Omar walks twelve km" share the template "<name> walks <number> <unit>".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    transform,
    when,
    zip_with,
)

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"

# A token is a sequence of letters, a number, or one character of a script written without spaces.
_UNSPACED_SCRIPTS = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]++|[0-9]++(?:[.,][0-9]++)*+|[{_UNSPACED_SCRIPTS}]"

# English words for numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, area, volume, mass, time, speed, money and proportion. Plurals add an s.
_UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile acre hectare
    ml l liter litre pint quart gallon
    mg g kg gram kilogram ton tonne ounce oz pound lb
    second minute hour day week month year
    mph kph
    cent dollar euro yen rupee peso usd eur gbp
    percent degree
""".split()

# English words that are capitalized only because they start a sentence or a question.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some both another
    i you he she it we they there his her its our their my your
    who whom whose what which when where why how
    and but or so if then because since although while after before until once now
    at by for from in of on to with during
    is are was were do does did has have had can could will would should
    find compute calculate determine solve suppose assume given let
""".split()


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with aligned arrays of lowercase ``words`` and ``template`` tokens.

    Punctuation and whitespace are dropped. A capitalized word is treated as a name unless it is a
    number, a unit or a common sentence starter.
    """
    tokens = regexp_extract_all("text", lit(_TOKEN), 0)
    return (
        df.withColumn("tokens", tokens)
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _canonicalize_token))
        .drop("text", "tokens")
    )


def slot_value(word: Column) -> Column:
    """Strip any trailing "s" from a slot value so that singular and plural forms match."""
    return rtrim(word, lit("s"))


def _canonicalize_token(token: Column, word: Column) -> Column:
    starts_with_digit = word < ":"
    return (
        when(starts_with_digit | word.isin(_NUMBER_WORDS), NUMBER)
        .when(word.isin(*_UNITS, *(f"{unit}s" for unit in _UNITS)), UNIT)
        .when((token != word) & ~word.isin(_SENTENCE_STARTERS), NAME)
        .otherwise(word)
    )
