"""Parsing of numbers and fields scraped from web pages and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import UNICODE_SPACE_CLASS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def strip_blank(c) -> Column:
    """Strip leading and trailing spaces, tabs and newlines in one pass."""
    return F.regexp_replace(_col(c), r"^[ \t\n]+|[ \t\n]+$", "")


def last_field(c) -> Column:
    """What follows the last tab, or all of a text without one."""
    return F.substring_index(_col(c), "\t", -1)


def shown_number(c) -> Column:
    """A number as pages show it: '1,234.50' is 1234.5 and '4%' is 4.

    White space around it and one final percent sign are ignored. Commas must
    part groups of three digits. Anything else, such as '--', gives NULL.
    """
    s = F.regexp_replace(trim_white_space(c), r"%\z", "")
    number = s.rlike(r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z")
    return F.when(number, F.replace(s, F.lit(","), F.lit("")).try_cast("double"))


def share_count(c) -> Column:
    """Scraped share counter text to a number.

    Padding is stripped; '86' is 86, and a 'K' suffix multiplies the rest,
    read with ',' as decimal point, by 1000 ('5,84K' -> 5840, '1,6K' -> 1600).
    The arithmetic is exact decimal; the result is a double. Unparsable or
    missing text gives NULL.
    """
    s = strip_blank(c)
    body = F.regexp_replace(F.regexp_replace(s, "K$", ""), ",", ".")
    kilo = F.when(body.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), body.try_cast("decimal(30,6)") * F.lit(1000))
    plain = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("decimal(30,0)"))
    return F.when(s.endswith("K"), kilo).otherwise(plain).cast("double")


def url_host(c) -> Column:
    """Host part of a URL: between '://' and the next '/', '?' or the end, lowercased."""
    return F.lower(F.regexp_extract(_col(c), r"://([^/?]*)", 1))


def url_param(c, name: str) -> Column:
    """Raw value of query parameter ``name``; NULL when absent."""
    v = F.regexp_extract(_col(c), rf"[?&]{name}=([^&#]*)", 1)
    return F.when(_col(c).rlike(rf"[?&]{name}="), v)
