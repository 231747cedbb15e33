"""Column expressions for parsing raw lines. Malformed input yields null or an empty string, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    concat,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)

# Numeric formats allowed in the text files. Spark's casts alone would also accept whitespace, ``NaN`` and ``1d``.
INTEGER = r"[-+]?[0-9]+"
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
DECIMAL = rf"[-+]?{UNSIGNED_DECIMAL}"

INFINITY = float("inf")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def comma_field(text: Column, index: int) -> Column:
    """Return the comma-separated field at zero-based ``index`` verbatim, or an empty string if it is missing."""
    padded = concat(text, lit("," * index))
    return substring_index(substring_index(padded, ",", index + 1), ",", -1)


def has_comma_fields(text: Column, min_fields: int) -> Column:
    """Check for at least ``min_fields`` comma-separated fields, including empty ones. Requires ``min_fields >= 2``."""
    return octet_length(substring_index(text, ",", min_fields - 1)) < octet_length(text)


def split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. Tabs and other whitespace are not delimiters."""
    return array_remove(split(text, " "), "")


def tokenize(text: Column) -> Column:
    """Split on spaces, tabs and form feeds, and drop empty tokens."""
    for separator in "\t\f":
        text = replace(text, lit(separator), lit(" "))
    return split_on_spaces(text)


def to_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null on invalid input or 64-bit overflow."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def to_double(text: Column, pattern: str = DECIMAL) -> Column:
    """Parse a decimal number as a double. Return infinity on overflow and null on invalid input."""
    return when(matches(text, pattern), text.try_cast("double"))


def to_doubles(text: Column, num_values: int) -> Column:
    """Parse exactly ``num_values`` space-separated decimals as an array of doubles. Return null for any other input."""
    pattern = rf" *{DECIMAL}(?: +{DECIMAL}){{{num_values - 1}}} *"
    return when(matches(text, pattern), split_on_spaces(text).try_cast("array<double>"))


def all_finite(values: Column) -> Column:
    """Check whether an array of doubles is non-null and contains no infinite or NaN values."""
    return (
        values.isNotNull()
        & (array_min(values) > -INFINITY)
        & (array_max(values) < INFINITY)
    )
