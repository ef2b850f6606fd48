"""Validation rules as Spark Column expressions.

Every rule returns a boolean Column that is never null (a null input fails), so
rules can be chained in a CASE expression without three-valued surprises. The
expressions stay inside whole-stage code generation; no Python runs per row.

Regular expressions use ``\\A``/``\\z`` anchors (``$`` would accept a trailing
newline) and the ``(?U)`` flag so that ``\\s`` covers Unicode whitespace such
as tabs and no-break spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGITS = r"\A[0-9]+\z"
EDGE_WHITESPACE = r"(?U)\A\s+|\s+\z"
HAS_NON_SPACE = r"(?U)\S"
SIGNED_DIGITS = r"(?U)\A\s*\+?([0-9]+)\s*\z"
YMD_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _never_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def strip_unicode(c: Column) -> Column:
    """Remove surrounding Unicode whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def digit_key(c: Column, strip: bool = False) -> tuple[Column, Column]:
    """(ok, value) for an id written as ASCII digits that fits a signed 64-bit integer.

    With ``strip`` surrounding Unicode whitespace is removed first. Leading
    zeros are allowed and dropped in the value; signs, letters, decimal points,
    full-width or superscript digits and empty text are rejected.
    """
    text = strip_unicode(c) if strip else c
    value = F.when(text.rlike(ASCII_DIGITS), text.try_cast("bigint"))
    return _never_null(value.isNotNull()), value


def non_blank(c: Column) -> Column:
    """True when the text holds a character other than Unicode whitespace."""
    return _never_null(c.rlike(HAS_NON_SPACE))


def int_in_range(c: Column, lo: int, hi: int) -> tuple[Column, Column]:
    """(ok, value) for text that is an integer in [lo, hi].

    Surrounding whitespace and one leading '+' are allowed; the rest must be
    ASCII digits, so '4.0', 'five' and empty text fail.
    """
    digits = F.regexp_extract(c, SIGNED_DIGITS, 1)
    parsed = F.when(digits != "", digits.try_cast("int"))
    value = F.when(parsed.between(lo, hi), parsed)
    return _never_null(value.isNotNull()), value


def parse_ymd_date(c: Column) -> Column:
    """The date a 'yyyy-M-d' text denotes, else null.

    The year has four digits from 0001 to 9999, month and day one or two
    digits, and the date must exist in the proleptic Gregorian calendar;
    nothing may surround it.
    """
    parsed = F.try_to_date(c, "yyyy-M-d")
    return F.when(c.rlike(YMD_SHAPE) & (F.year(parsed) >= 1), parsed)


def valid_ymd_date(c: Column) -> Column:
    return parse_ymd_date(c).isNotNull()


def positive_finite(c: Column) -> Column:
    """True for a double above zero that is neither infinite nor NaN.

    Spark orders NaN above every number, so ``< inf`` also rejects NaN.
    """
    return _never_null((c > 0) & (c < F.lit(float("inf"))))


def decimal_text(c: Column) -> Column:
    """True for text that is only a decimal number with optional sign, fraction and exponent."""
    return _never_null(c.rlike(DECIMAL_TEXT))
