"""Periodic runs: stretches of words that repeat with a fixed period.

The search builds a dictionary of basic factors (Karp, Miller and Rosenberg,
1972): level by level, every stretch of 1, 2, 4, 8, ... words gets a name, and
equal stretches get equal names. Occurrences of a stretch of L words that lie
within twice that length of each other form an arithmetic progression whose
step is a period, so each successor at most L words later proposes one.
Neighbouring starts with the same step extend one another to the whole run. A
run found at several levels counts once.

A run with period q and at least three periods is always found: the smallest
power of two from q on is below 2q, so a stretch of that length and its
successor q words later both fit in the run, and no nearer successor exists
because q is the run's smallest period.

Names are only kept for stretches that occur twice in a document, which leaves
few of them after the first levels of ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are searched together up to this many characters, a longer one alone.
CHARS_AT_ONCE = 4_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


def _named(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Names of the factors that start at ``at``, by place; -1 where a factor occurs once or none starts."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[names] > 1
    found = np.full(size, -1, np.int64)
    found[at[again]] = names[again]
    return found


def find_runs(words: np.ndarray, min_length: int = 24, min_periods: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs in a sequence of word numbers, in that order.

    ``min_periods`` must be 3 or more, which the search relies on.
    """
    size, length = len(words), 1
    names = _named(words, np.arange(size), size)
    found = [np.empty((0, 3), np.int64)]
    while True:
        at = np.flatnonzero(names >= 0)
        if not len(at):
            break
        order = at[np.argsort(names[at], kind="stable")]
        step = np.diff(order)
        near = (names[order[1:]] == names[order[:-1]]) & (step <= length)
        start, period = order[:-1][near], step[near]
        by_period = np.lexsort((start, period))
        start, period = start[by_period], period[by_period]
        first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(start)) - 1 if len(first) else first
        covered = start[last] - start[first] + period[first] + length
        found.append(np.stack((start[first], covered, period[first]), axis=1)[
            covered >= np.maximum(min_length, min_periods * period[first])])
        at = at[at + length < size]
        at = at[names[at + length] >= 0]
        names = _named(names[at] * size + names[at + length], at, size)
        length *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[str | None], min_length: int, min_periods: int) -> tuple[pa.Array, list[str]]:
    """The runs of every text, and the texts without the repeats."""
    words = [(text or "").encode().split() for text in texts]
    edges = np.array([0, *accumulate(map(len, words))])
    flat = list(chain.from_iterable(words))
    numbers = pd.factorize(np.array([*flat, None], object)[:-1])[0].astype(np.int64)
    # Words of different texts get different numbers, so that no run crosses from one text into the next.
    runs = find_runs(numbers + np.repeat(np.arange(len(words)), np.diff(edges)) * (len(flat) + 1), min_length, min_periods)
    start, length, period = runs.T
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    text_of = np.searchsorted(edges, start, side="right") - 1
    offsets = np.searchsorted(text_of, np.arange(len(words) + 1))
    columns = [pa.array(c) for c in (start - edges[text_of], length, period)]
    per_text = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN)))
    return per_text, [b" ".join(compress(w, kept[a:b].tolist())).decode() for w, a, b in zip(words, edges, edges[1:])]


def periodic_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """(doc_id, runs, text): the periodic runs of every row of ``docs`` (doc_id, text), and the text without repeats.

    A run is a maximal stretch of words in which words ``period`` apart are
    equal, at least ``min_length`` words and ``min_periods`` periods long; its
    start counts words from 0. Runs are ordered by start, then period. The
    text keeps the first period of each run and all words outside runs, with
    one space between words.

    A NULL or blank text has no runs and gives an empty text. Repeated rows,
    and rows without a doc_id, give a result each. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t or "") for t in texts]) // CHARS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                found = _search(texts[a:b], min_length, min_periods)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *map(pa.array, found)], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the text without repeats.

    The strongest run has the most periods, compared exactly; of equals, the
    first. Its four columns are NULL for a document without runs.
    """
    strongest = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.when(F.size("runs") > 0, strongest).alias("best"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
