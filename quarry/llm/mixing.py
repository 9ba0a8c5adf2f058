"""Mixing document sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled into one stream of words and cut into
blocks of equal length. A schedule of slots then says which source supplies
the next block: slot j maps the golden-ratio point frac(j * phi) through the
sources' cumulative shares, so every stretch of the mix, short or long, holds
the sources close to their target shares. The n-th slot of a source takes its
n-th block, starting again at the first one after a full pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WORD, keep, running_start, with_text, word_count
from quarry.session import table

GOLDEN = 0x9E3779B97F4A7C15  # 2**64 / phi, odd
SHUFFLE_SEED = 20_011
# Sources up to this many are sent to all tasks; more are joined by shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and the excess goes to the others."""
    targets = [0.0] * len(sizes)
    open_ = [i for i in range(len(sizes)) if sizes[i] > 0]
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def _slots(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """(slot, source_no, turn): turn n of a source is its n-th slot; source i gets ``blocks[i]`` slots."""
    count = sum(blocks)
    bounds = np.cumsum(np.array(blocks, float) / max(count, 1))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            point = (batch["id"].to_numpy(np.uint64) * np.uint64(GOLDEN)).astype(float) / 2**64
            chosen = np.minimum(np.searchsorted(bounds, point, side="right"), len(bounds) - 1)
            yield pd.DataFrame({"slot": batch["id"], "source_no": chosen, "one": 1})

    drawn = keep(spark.range(count).mapInPandas(draw, "slot long, source_no int, one long"), "mix-slots")
    step = max(1, math.isqrt(count))
    turns = running_start(drawn, ["source_no"], F.floor(F.col("slot") / step), [F.col("slot")], "one", "turn")
    wanted = spark.createDataFrame(list(enumerate(blocks)), "source_no int, wanted long")
    wanted = F.broadcast(wanted) if len(blocks) <= BROADCAST_SOURCES else wanted
    # The schedule is off by a few slots per source: drop the surplus, append the rest.
    scheduled = turns.join(wanted, "source_no").where("turn < wanted").select("slot", "source_no", "turn")
    got = drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("got"))
    missing = wanted.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < wanted")
    rest = missing.select("source_no", F.explode(F.sequence("got", F.col("wanted") - 1)).alias("turn"))
    return scheduled.unionByName(rest.select((F.lit(count) + F.col("turn")).alias("slot"), "source_no", "turn"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block_words: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, text) and return (documents, mixture).

    Sources in code-point order, NULL last, weigh ``weights``, repeating. The
    mix holds ``share`` times all words, and no source more than ``most``
    times its own. ``documents`` has a row per input row: doc_id, size,
    source_size, target, taken. ``mixture`` lists what each slot takes: slot,
    source, doc_id, first_word, n_words; sorted by slot and first_word it is
    the training order. Texts without words, NULL ones included, have size 0
    and are never taken. Repeated rows count as separate documents. The number
    of sources must fit the Spark driver; the number of documents need not.
    """
    spark = docs.sparkSession
    sized = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), most)
    words = [min(round(t), int(most * s)) for t, s in zip(targets, sizes)]
    per_pass = [math.ceil(s / block_words) for s in sizes]
    blocks = [w // s * b + math.ceil(w % s / block_words) if s else 0 for w, s, b in zip(words, sizes, per_pass)]
    sources = spark.createDataFrame(
        [(i, r["source"], s, t, w, b) for i, (r, s, t, w, b) in enumerate(zip(found, sizes, targets, words, per_pass))],
        "source_no int, _source string, source_size long, target double, words long, per_pass long")
    sources = F.broadcast(sources) if len(found) <= BROADCAST_SOURCES else sources
    numbered = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "source_no", "size", "source_size", "target",
        F.xxhash64("doc_id", F.lit(SHUFFLE_SEED)).alias("shuffled"))
    slices = max(1, math.isqrt(sum(r["n"] for r in found)))
    slice_of = F.floor((F.col("shuffled") / 2.0**64 + 0.5) * slices)
    placed = keep(running_start(numbered, ["source_no"], slice_of, [F.col("shuffled"), F.col("doc_id"), F.col("size")],
                                "size", "begins"), "mix-stream")

    block = F.explode(F.sequence(F.floor(F.col("begins") / block_words),
                                 F.floor((F.col("begins") + F.col("size") - 1) / block_words)))
    pieces = placed.where("size > 0").select("source_no", "source", "doc_id", "begins", "size", block.alias("block"))
    slots = _slots(spark, blocks).join(sources, "source_no").select(
        "slot", "source_no", F.expr("turn % per_pass").alias("block"),
        (F.col("words") - F.expr("turn div per_pass") * F.col("source_size")).alias("pass_words"))
    cut = pieces.join(slots, ["source_no", "block"]).select(
        "slot", "source_no", "source", "doc_id", "begins",
        F.greatest(F.col("begins"), F.col("block") * block_words).alias("_from"),
        F.least(F.col("begins") + F.col("size"), (F.col("block") + 1) * block_words, "pass_words").alias("_to"))
    mixture = keep(cut.where("_from < _to").select(
        "slot", "source_no", "source", "doc_id", "begins", (F.col("_from") - F.col("begins")).alias("first_word"),
        (F.col("_to") - F.col("_from")).alias("n_words")), "mixture")

    taken = mixture.groupBy("source_no", "begins").agg(F.sum("n_words").alias("_taken"))
    documents = placed.join(taken, ["source_no", "begins"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))
    return documents, mixture.select("slot", "source", "doc_id", "first_word", "n_words")


def _first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    def cut(text: str | None, count: int) -> str | None:
        if text is None:
            return None
        end = 0
        for _, word in zip(range(count), WORD.finditer(text)):
            end = word.end()
        return text[:end]

    return pd.Series([cut(t, n) for t, n in zip(texts, counts)], dtype=object)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them, with all columns: a document once per full pass.

    A document that the mix leaves off in the middle is cut after its last
    taken word; documents it never reaches are dropped. Of repeated rows with
    one doc_id the first stands for all; rows without a doc_id are dropped.
    """
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), F.col("text").alias("_all")).where("_id IS NOT NULL")
    taken = mix(docs, **settings)[0].where("taken > 0").groupBy("doc_id").agg(F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    joined = rows.join(keep(taken, "mix-taken"), F.col("_id") == F.col("doc_id")).dropDuplicates(["_id"])
    passes = joined.withColumn("_left", F.explode(F.expr(
        "transform(sequence(0, int((_taken - 1) div _size)), p -> int(least(_size, _taken - p * _size)))")))
    first_words = F.pandas_udf(_first_words, "string")
    part = F.col("_left") < F.col("_size")
    cut = first_words(F.when(part, F.col("_all")), F.col("_left"))
    return with_text(passes, "_doc", F.when(part, cut).otherwise(F.col("_all")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes.

    Sources weigh 5, 2, 1, repeating, in code-point order, and none is used
    more than twice over.
    """
    return mix(table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)[0]
