"""Column expressions for numbers stored as text.

Raw exports keep some measures as text with sentinels (a single space for "no
bill yet", ``?`` for "unknown").  A value counts as a number only when, after
trimming white space, it is a plain decimal: optional sign, digits with an
optional fraction (``12``, ``-3.5``, ``.5``, ``7.``).  Anything else --
sentinels, blanks, exponents, ``NaN`` -- parses to NULL instead of raising,
so the expressions are safe under ANSI mode and stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
BLANK_PATTERN = r"^\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: str | Column) -> Column:
    """True when the text is a plain decimal number after trimming; NULL for NULL."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL.

    One regular-expression pass: the extract is empty when the text does not
    match, and the empty string never becomes a number.
    """
    digits = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("double"))


def is_blank(c: str | Column) -> Column:
    """True for a non-null text that is empty or white space only."""
    col = _col(c)
    return col.isNotNull() & col.rlike(BLANK_PATTERN)


def nan_to_null(c: str | Column) -> Column:
    col = _col(c)
    return F.when(~F.isnan(col), col)
