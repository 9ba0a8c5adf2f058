"""Token and character counting over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_tokens(df: DataFrame, tokens: Column, by: Sequence[str] = (), name: str = "word") -> DataFrame:
    """One row per distinct token (per group), ``n`` its occurrences.

    The explode and the partial count run in one stage, so only one row per
    distinct token and map task reaches the shuffle.
    """
    exploded = df.select(*by, F.explode(tokens).alias(name))
    return exploded.groupBy(*by, name).agg(F.count(F.lit(1)).alias("n"))


def merge_case_counts(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """Fold case-sensitive word counts into lowercase words by adding counts."""
    return counts.groupBy(F.lower(F.col(word)).alias(word)).agg(F.sum(n).cast("bigint").alias(n))


def char_counts(df: DataFrame, text: Column, name: str = "ch") -> DataFrame:
    """Count every character (Unicode code point) of a text column."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return count_tokens(df, chars, name=name)


def approx_top_tokens(df: DataFrame, tokens: Column, k: int, max_tracked: int,
                      name: str = "word") -> DataFrame:
    """Approximate top ``k`` tokens with a frequent-items sketch of bounded size.

    Each task keeps at most ``max_tracked`` counters; sketches merge in the
    final aggregate. Returns (word, n) rows, up to ``k`` of them.
    """
    exploded = df.select(F.explode(tokens).alias(name))
    sketch = exploded.agg(F.expr(f"approx_top_k({name}, {int(k)}, {int(max_tracked)})").alias("top"))
    return sketch.select(F.inline("top")).select(F.col("item").alias(name), F.col("count").cast("bigint").alias("n"))
