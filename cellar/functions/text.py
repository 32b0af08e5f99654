"""Parsing of unquoted comma-separated lines with column expressions.

A line is split at every comma with no quoting, and trailing empty pieces
are kept (an empty line is one empty piece).  Numbers are checked with
ASCII-only patterns after trimming ASCII spaces, so full-width digits,
tabs, ``NaN``, ``Infinity`` and out-of-range values are rejected.  All
checks run inside the JVM and stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: ASCII digits with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal: ASCII digits with optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(line) -> Column:
    """All comma-separated pieces of ``line``; null for a null line."""
    return F.split(_col(line), ",", -1)


def piece(pieces: Column, position: int) -> Column:
    """The piece at a 0-based position, or null when the line is shorter."""
    return F.get(pieces, position)


def is_integer(text) -> Column:
    """Whether the piece is written as an integer, however large."""
    return F.trim(_col(text)).rlike(INTEGER_PATTERN)


def parse_int(text, type_name: str = "int") -> Column:
    """The piece as an integer, or null when it is not one or overflows."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(type_name))


def parse_decimal(text) -> Column:
    """The piece as a finite double, or null when it is not a valid number."""
    trimmed = F.trim(_col(text))
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))),
                  value)


def text_or_empty(c) -> Column:
    """Null as an empty text field, for delimited output."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def plain_number(c) -> Column:
    """A double without an exponent: ``33415719.0``, not ``3.3415719E7``."""
    text = _col(c).cast("string")
    exact = text.try_cast("decimal(38,10)").cast("string")
    short = F.regexp_replace(exact, r"(\.\d+?)0+\z", "$1")
    return F.when(text.contains("E") & exact.isNotNull() & (F.abs(_col(c)) >= 1), short).otherwise(text)
