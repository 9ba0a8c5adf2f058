"""Lenient numeric casts for text columns exported by spreadsheets and CSV tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional fraction of at least one digit.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Text to 32-bit int the way old lenient CSV casts behaved.

    Outer spaces are ignored; a fraction truncates toward zero ('12.7' -> 12,
    '-12.7' -> -12). Exponents, symbols, empty text and values outside the
    32-bit range give NULL instead of failing the job.
    """
    s = F.trim(_col(c))
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(_DECIMAL_TEXT), whole.try_cast("int"))


def plain_decimal(c) -> Column:
    """Plain decimal text (sign, digits, '.' fraction, outer spaces) to double.

    Anything else, such as 'nc', '1 234', '1e3', 'NaN' or empty text, is NULL.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))
