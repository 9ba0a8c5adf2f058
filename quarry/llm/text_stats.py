"""Counts that describe a text as a whole: words, symbols, repeats, letter case.

Words are runs of characters other than ASCII white space, and lines end at
``\\n``. A NULL text counts as empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
PUNCTUATION = b".,;:?"
WHITE_SPACE = b" \t\n\v\f\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_bangs", "n_punctuation"]


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur twice or more, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = reach = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + size - max(at, reach)
            reach = at + size
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return (len(words), len(text) - count(WHITE_SPACE), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_window_words(words), len(lines), len(set(words)), count(UPPER), count(DIGITS),
            data.count(b"!"), count(PUNCTUATION))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, *COUNTS) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=COUNTS, dtype="int64")
            counts.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield counts

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)
