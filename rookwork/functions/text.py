"""Strict parsing of string columns as numbers.

A plain cast also accepts '1d', '0x1p3' and 'Infinity', so the format is validated first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_like, when

from rookwork.functions.columns import ColumnOrName, as_column, finite_or_null

WHITESPACE = " \t\n\r\f\v"
INTEGER = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches the regular expression."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. The built-in `trim` removes only spaces by default."""
    return btrim(text, lit(WHITESPACE))


def to_integer(text: ColumnOrName, integer_type: str = "int") -> Column:
    """Parse optionally signed digits as an integer, returning null on invalid input or overflow."""
    text = as_column(text)
    return when(matches(text, INTEGER), text).try_cast(integer_type)


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double, returning null on invalid input or overflow."""
    text = as_column(text)
    return when(matches(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
