"""Tokenisers and per-line string measures, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab through carriage
# return, space, next line, no-break space, ogham space mark, en quad through
# hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
UNICODE_SPACE_RUN = UNICODE_SPACE_CLASS + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c, lowercase: bool = False) -> Column:
    """Split on runs of Unicode white space and drop empty tokens.

    Punctuation stays attached to words, so 'we' and 'we,' are different.
    """
    s = F.lower(_col(c)) if lowercase else _col(c)
    return F.filter(F.split(s, UNICODE_SPACE_RUN, -1), lambda t: t != F.lit(""))


def bare_words(c) -> Column:
    """Lowercase white-space tokens without punctuation and symbols at either end; tokens of nothing else are dropped."""
    marks = r"[\p{P}\p{S}]"
    stripped = F.transform(whitespace_tokens(c, lowercase=True),
                           lambda t: F.regexp_replace(t, rf"^{marks}++|(?<!{marks}){marks}++\z", ""))
    return F.filter(stripped, lambda t: t != F.lit(""))


def jvm_space_tokens(c) -> Column:
    """Line split on single U+0020 spaces, dropping trailing empty tokens.

    An empty line gives one empty token, a line of only spaces gives none,
    and leading or doubled spaces give empty tokens ('a  b ' -> [a, '', b]).
    """
    s = _col(c)
    trimmed = F.rtrim(s)
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def sql_space_tokens(c, lowercase: bool = True) -> Column:
    """Split on every single U+0020 space, keeping every empty token."""
    s = F.lower(_col(c)) if lowercase else _col(c)
    return F.split(s, " ", -1)


def code_points(c) -> Column:
    """The characters (Unicode code points) of a string, as an array."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), F.lit(0))


def tail_pattern_count(chars) -> Column:
    """Earlier, possibly overlapping occurrences of the last two characters.

    ``chars`` is a column of :func:`code_points`; select it first so the
    split is computed once per row rather than inside the lambda. Pairs at
    positions 0..L-3 are compared with the final pair, so the final pair
    itself never counts; fewer than three characters give 0.
    """
    chars = _col(chars)
    n = F.size(chars)
    first, second = F.element_at(chars, -2), F.element_at(chars, -1)
    lefts = F.slice(chars, F.lit(1), F.greatest(n - 2, F.lit(0)))
    rights = F.slice(chars, F.lit(2), F.greatest(n - 2, F.lit(0)))
    hits = F.zip_with(lefts, rights, lambda a, b: (a == first) & (b == second))
    return F.when(n < 3, F.lit(0)).otherwise(F.size(F.filter(hits, lambda h: h))).cast("int")


def count_matching_ends(tokens: Column) -> Column:
    """Tokens of two or more characters whose first and last characters agree."""
    return F.size(
        F.filter(tokens, lambda t: (F.char_length(t) >= 2) & (F.left(t, F.lit(1)) == F.right(t, F.lit(1))))
    ).cast("int")


def first_tokens_contain(tokens: Column, value: str, window: int) -> Column:
    """Whether ``value`` is among the first ``window`` tokens (exact match)."""
    return F.coalesce(F.array_contains(F.slice(tokens, 1, window), F.lit(value)), F.lit(False))


def abbreviate_key(c) -> Column:
    """First two and last two characters; empty below two characters."""
    s = _col(c)
    return F.when(F.char_length(s) < 2, F.lit("")).otherwise(
        F.concat(F.left(s, F.lit(2)), F.right(s, F.lit(2)))
    )


def top_code_label(n, cap: int = 10, prefix: str = "Number of calls: ", word: str = "many") -> Column:
    """Report label: the count below ``cap``, else ``word``, after ``prefix``."""
    n = _col(n)
    return F.concat(F.lit(prefix), F.when(n >= cap, F.lit(word)).otherwise(n.cast("string")))
