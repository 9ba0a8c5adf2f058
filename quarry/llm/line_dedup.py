"""Removal of passages that repeat across a corpus.

A passage is a run of at least ``min_words`` words; all but its first
occurrence (by doc_id, then place in the text) are deleted. Repeated passages
often begin and end inside a line, and line breaks may differ, so what is
hashed are short lines of eight words, one from every word on.

Winnowing finds the passages without comparing documents:

* The least line hash in a window of ``min_words`` words is its fingerprint.
  Equal windows have equal fingerprints, and neighbouring windows mostly share
  one, so a text has few of them.
* Fingerprints are joined: only windows whose fingerprint occurs at a second
  place are hashed in full, around that place and both ways from it.
* A window that occurs earlier is deleted. Overlapping windows add up, so a
  repeated run goes from end to end.

Of equal texts only the first takes part; the others repeat it as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WORD, keep, with_text
from quarry.session import table

LINE_WORDS = 8
FACTOR = 0x9E3779B97F4A7C15  # odd, so that no word of a run is lost in the product
# Rows that a task hands over at a time.
BATCH_ROWS = 1 << 19


def _sliding(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Combine every ``size`` neighbours; ``join`` gets two adjacent parts and the width of the second."""
    block, width, out, done = values, 1, None, 0
    while True:
        if size & width:
            out = block if out is None else join(out[:len(block) - done], block[done:], width)
            done += width
        if done == size:
            return out
        block = join(block[:-width], block[width:], width)
        width *= 2


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    return _sliding(words, size, lambda a, b, width: a * np.uint64(pow(FACTOR, width, 1 << 64)) + b)


def _word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _least_lines(words: np.ndarray, min_words: int) -> np.ndarray:
    """Fingerprint of the window of ``min_words`` words from every word on."""
    line = min(LINE_WORDS, min_words)
    return _sliding(_run_hashes(words, line), min_words - line + 1, lambda a, b, width: np.minimum(a, b)).view(np.int64)


def fingerprints(text: str, min_words: int) -> np.ndarray:
    """The fingerprints of a text in order, one for all neighbouring windows that share it.

    A fingerprint that spans more than a window is listed twice, as the text
    may then repeat itself.
    """
    words = _word_hashes(text)
    if len(words) < min_words:
        return np.empty(0, np.int64)
    least = _least_lines(words, min_words)
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    lengths = np.diff(np.append(starts, len(least)))
    return np.repeat(least[starts], np.where(lengths > min_words, 2, 1))


def _mark(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch[["doc_id", "version", "content"]].assign(
                fingerprints=[fingerprints(t, min_words) for t in batch["text"]])
            yield found[found["fingerprints"].map(len) > 0]

    return run


def _candidates(min_words: int):
    """Windows whose fingerprint is among the document's shared ones.

    ``again`` marks those that the same text holds earlier, without overlap.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for doc_id, version, text, shared in zip(batch["doc_id"], batch["version"], batch["text"], batch["shared"]):
                words = _word_hashes(text)
                if len(words) < min_words:  # another text under the same doc_id
                    continue
                least = _least_lines(words, min_words)
                start = np.flatnonzero(np.isin(least, shared))
                window = _run_hashes(words, min_words).view(np.int64)[start]
                _, first, same = np.unique(window, return_index=True, return_inverse=True)
                held.append(pd.DataFrame({
                    "doc_id": doc_id, "version": version, "start": start.astype(np.int32), "fingerprint": least[start],
                    "window": window, "again": start >= start[first][same] + min_words}))
                size += len(start)
                if size > BATCH_ROWS:
                    yield pd.concat(held, ignore_index=True)
                    held, size = [], 0
            if held:
                yield pd.concat(held, ignore_index=True)

    return run


def _joined_runs(min_words: int):
    """Join the windows of a document that overlap or touch into runs of words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            firsts, lasts = [], []
            for starts in batch["starts"]:
                at = np.unique(starts)
                cuts = np.flatnonzero(np.diff(at) > min_words)
                firsts.append(at[np.concatenate(([0], cuts + 1))])
                lasts.append(at[np.append(cuts, len(at) - 1)] + min_words - 1)
            yield batch[["doc_id", "version"]].assign(firsts=firsts, lasts=lasts)

    return run


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, version, firsts, lasts): the words of ``docs`` (doc_id, text) that repeat an earlier passage.

    Words are numbered from 0. ``version`` is the text's XXH64 hash, which
    tells apart texts under one doc_id. A text that equals an earlier one has
    a single run without an end, NULL.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    marks = keep(texts.withColumn("content", F.md5("text")).mapInPandas(
        _mark(min_words), "doc_id long, version long, content string, fingerprints array<long>"), "text-fingerprints")
    firsts = keep(marks.groupBy("content").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("latest"))
                  .where("original < latest").select("content", "original"), "copied-texts")
    named = marks.join(firsts, "content", "left")
    copies = named.where("doc_id > original").select(
        "doc_id", "version", F.array(F.lit(0)).alias("firsts"), F.array(F.lit(None).cast("int")).alias("lasts")).distinct()
    prints = keep(named.where("original IS NULL OR doc_id = original").select(
        "doc_id", F.explode("fingerprints").alias("fingerprint")), "fingerprint-places")
    shared = keep(prints.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "shared-fingerprints")
    wanted = keep(prints.join(shared, "fingerprint").groupBy("doc_id").agg(
        F.collect_set("fingerprint").alias("shared")), "shared-by-document")

    candidates = keep(texts.join(wanted.hint("shuffle_hash"), "doc_id").mapInPandas(
        _candidates(min_words), "doc_id long, version long, start int, fingerprint long, window long, again boolean"),
        "candidate-windows")
    earliest = keep(candidates.groupBy("fingerprint", "window").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("latest"))
                    .where("original < latest").drop("latest"), "repeated-windows")
    repeats = candidates.join(earliest, ["fingerprint", "window"], "left").where("again OR doc_id > original")
    runs = repeats.groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts")).mapInPandas(
        _joined_runs(min_words), "doc_id long, version long, firsts array<int>, lasts array<int>")
    return runs.join(copies, ["doc_id", "version"], "left_anti").unionByName(copies)


def _without_words(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    def cut(text: str | None, first: np.ndarray | None, last: np.ndarray | None) -> str | None:
        if text is None:
            return None
        begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
        kept, at = [], 0
        for a, b in zip(first, last):
            kept.append(text[at:begins[int(a)]])
            at = len(text) if pd.isna(b) else begins[int(b) + 1]
        return "".join(kept) + text[at:]

    return pd.Series([cut(t, a, b) for t, a, b in zip(texts, firsts, lasts)], dtype=object)


def _with_runs(docs: DataFrame, min_words: int) -> DataFrame:
    runs = keep(repeated_runs(docs, min_words), "repeated-runs").select(
        F.col("doc_id").alias("_run_id"), F.col("version").alias("_run_version"), F.col("firsts").alias("_first"), F.col("lasts").alias("_last"))
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_all"))
    same = (F.col("_id") == F.col("_run_id")) & (F.xxhash64("_all") == F.col("_run_version"))
    joined = rows.join(runs.hint("shuffle_hash"), same, "left")
    changed = F.col("_first").isNotNull()
    cut = F.pandas_udf(_without_words, "string")(F.when(changed, F.col("_all")), "_first", "_last")
    return joined.withColumn("_new", F.when(changed, cut).otherwise(F.col("_all")))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without repeated passages; all rows and columns are kept.

    A document that only repeats earlier ones is left with an empty text. A
    text that goes on repeating itself keeps the first ``min_words`` words of
    the repetition. NULL texts and rows without a doc_id stay as they are, and
    rows that repeat a doc_id count as the same place, so a repeated row loses
    nothing to itself.
    """
    return with_text(_with_runs(docs, min_words), "_doc", F.col("_new"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 50 words or more that occur earlier in the corpus.

    Returns doc_id, the number of deleted words, the deleted runs as first and
    last word numbers (from 0), and the remaining text.
    """
    cut = _with_runs(table(spark, root, "documents"), min_words=50)
    words = F.coalesce(F.regexp_count(F.col("_all"), F.lit(WORD.pattern)), F.lit(0))
    runs = F.coalesce(F.transform(F.arrays_zip("_first", "_last"), lambda r: F.struct(
        r["_first"].alias("first"), F.coalesce(r["_last"], words - 1).alias("last"))), F.expr("array()"))
    return cut.select(F.col("_id").alias("doc_id"), runs.alias("removed_runs"), F.col("_new").alias("text")).select(
        "doc_id", F.aggregate("removed_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1).alias("removed_words"),
        "removed_runs", "text")
