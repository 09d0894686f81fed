"""Parse raw log lines, which contain a label followed by one field per feature.

Tabs and commas are both delimiters and line feeds are ignored. Fields are never quoted or trimmed.
Spark's CSV reader is not used because it interprets quotes and reads empty fields as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)

# Accepted label strings for "no click" and "click".
VALID_LABELS = ("0", "1", "0.0", "1.0")

# Maximum length of a slice that starts at an array's second element.
_TO_THE_END = 2**31 - 2


def normalize_line(line: Column) -> Column:
    """Remove line feeds and replace tabs with commas."""
    return replace(replace(line, lit("\n")), lit("\t"), lit(","))


def extract_label_field(line: Column) -> Column:
    """Extract the first field without splitting the rest of the line."""
    first_field = substring_index(substring_index(line, "\t", 1), ",", 1)
    return replace(first_field, lit("\n"))


def is_valid(line: Column) -> Column:
    """Check whether the line starts with a valid label. Never returns null."""
    return line.isNotNull() & extract_label_field(line).isin(*VALID_LABELS)


def label(line: Column) -> Column:
    """Parse the label of a valid line: 1.0 for a click, otherwise 0.0."""
    return extract_label_field(line).startswith("1").cast("double")


def feature_values(line: Column) -> Column:
    """Return the fields after the label, including empty and trailing fields."""
    # Most lines are purely tab-delimited, in which case neither replace copies the string.
    tab_delimited = replace(replace(line, lit("\n")), lit(","), lit("\t"))
    return F.slice(split(tab_delimited, "\t", -1), 2, _TO_THE_END)


def feature_count(line: Column) -> Column:
    """Return the number of fields after the label by counting delimiters."""
    without_delimiters = replace(replace(line, lit("\t")), lit(","))
    return octet_length(line) - octet_length(without_delimiters)


def rejection(line: Column) -> Column:
    """Return the rejection reason, or null if the line is valid."""
    return when(
        ~is_valid(line),
        when(line.isNull(), "missing_line")
        .when(normalize_line(line) == "", "blank_line")
        .otherwise("bad_label"),
    )
