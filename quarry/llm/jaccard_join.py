"""Similarity join of documents on the Jaccard index of their word shingles.

Two documents link when their sets of shingles share at least ``min_percent``
of their union. The join is exact. It uses prefixes with several required
matches (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012):

* All shingles stand in one order, rare ones first. Linked documents must
  share ``least`` shingles, so the first ``size - least + m`` of each hold at
  least ``m`` of the shared ones.
* Every document picks its own ``m``: a longer prefix means more rows to join,
  but fewer pairs that need verification. The choice weighs both by how often
  the prefix's shingles occur. How many shingles the prefixes of two documents
  must share follows from both sizes and both ``m`` (see ``_needed``).
* How often a shingle occurs comes from a table of counters over all
  documents. Shingles may share a counter: that makes the order less sharp,
  but it stays one order for all, which is all that exactness needs.

Documents with equal sets are one node, so copies cost nothing. Groups of many
different but similar texts are joined in two steps. First each document is
compared with the least and the greatest node that holds one of its prefix
shingles, which ties such a group together with few comparisons. Then only
pairs that are not yet in one component are looked for and verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.llm.components import component_labels
from quarry.session import table

# Counters of shingle occurrences: 8 MB, whatever the size of the corpus.
COUNTERS = 1 << 20
COUNTERS_PER_ROW = 1 << 14
MOST_MATCHES = 8
# Bits that mark documents to verify: 8 MB as well.
NODE_BITS = 26
SLOTS_PER_BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, shingle_words: int = 4) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text, A-Z in lower case.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(shingle_words)), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ each[i:i + count]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).view(np.int64)


def shingle_counts(docs: DataFrame, shingle_words: int = 4) -> np.ndarray:
    """How many documents hold a shingle of each counter, over all documents.

    Tasks return their counters in blocks, which are summed by block, so only
    the finished table reaches the Spark driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                # A document's hashes are distinct, but two of them may share a counter.
                np.add.at(counts, _counter(shingle_hashes(text, shingle_words)), 1)
        yield from blocks(counts.reshape(-1, COUNTERS_PER_ROW))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.int64)
        for batch in batches:
            for block, row in zip(batch["block"], batch["counts"]):
                counts[block] += np.frombuffer(row, np.int64)
        yield from blocks(counts)

    def blocks(counts: np.ndarray) -> Iterator[pd.DataFrame]:
        for block in np.flatnonzero(counts.any(axis=1)).tolist():
            yield pd.DataFrame({"block": [block], "counts": [counts[block].tobytes()]})

    schema = "block int, counts binary"
    partial = docs.select("text").mapInPandas(count, schema)
    total = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.int64)
    for row in partial.repartition("block").mapInPandas(add, schema).collect():
        total[row["block"]] += np.frombuffer(row["counts"], np.int64)
    return total.reshape(-1)


def _prefix(hashes: np.ndarray, counts: np.ndarray, usual: int, min_percent: int) -> tuple[np.ndarray, int]:
    """The rare-first prefix of a set, and how many of its shingles a partner must share."""
    size = len(hashes)
    least = -(-min_percent * size // 100)
    most = min(MOST_MATCHES, least)
    occurs = counts[_counter(hashes)]
    order = np.argsort(occurs, kind="stable")[:size - least + most]
    # Rows met in the join for each choice of matches; a partner accounts for as many of them as it must match.
    met = np.cumsum(np.maximum(occurs[order] - usual, 0))[size - least:]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(met + met / matches * size))
    return hashes[order[:size - least + best + 1]], best + 1


def shingle_sets(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(doc_id, n_shingles, same, prefix, matches) of every document; ``same`` is equal for equal sets."""
    spark = docs.sparkSession
    counts = shingle_counts(docs, shingle_words)
    usual = int(np.median(counts))
    shared = spark.sparkContext.broadcast(counts)

    @F.pandas_udf("n_shingles long, same binary, prefix array<long>, matches int")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_hashes(text, shingle_words)
            prefix, matches = _prefix(hashes, shared.value, usual, min_percent) if len(hashes) else (hashes, 0)
            rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), prefix.view(np.int64), matches))
        return pd.DataFrame(rows, columns=["n_shingles", "same", "prefix", "matches"])

    return docs.select(F.col("doc_id").cast("long"), describe("text").alias("set")).select("doc_id", "set.*")


def _needed(min_percent: int) -> Column:
    """How many prefix shingles two linked documents a and b share at least.

    They share ``both`` shingles in all or more, so at most ``size - both`` of
    a document's prefix are missing in the other one. For the document whose
    prefix ends first, the others all lie in the other's prefix too.
    """
    both = F.expr(f"({min_percent} * (size_a + size_b) + {99 + min_percent}) div {100 + min_percent}")
    return both + F.least(*[F.expr(f"matches_{s} - ({min_percent} * size_{s} + 99) div 100") for s in "ab"])


def rows_of_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows`` whose node is listed in ``nodes``, moving few others between tasks.

    Nodes set bits in a table of fixed size, and rows without their bit are
    dropped where they lie. The join that follows removes the few that share
    a bit with a listed node.
    """
    slot = F.shiftrightunsigned(F.xxhash64("node"), 64 - NODE_BITS)
    schema = "block long, bits binary"

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slots in batch["slot"].groupby(batch["slot"] // SLOTS_PER_BLOCK):
                blocks.setdefault(block, np.zeros(SLOTS_PER_BLOCK, bool))[slots.to_numpy() % SLOTS_PER_BLOCK] = True
        for block, marks in blocks.items():
            yield pd.DataFrame({"block": [block], "bits": [np.packbits(marks).tobytes()]})

    slots = nodes.select(slot.alias("slot")).repartition(F.floor(F.col("slot") / SLOTS_PER_BLOCK))
    bits = np.zeros((2 ** NODE_BITS // SLOTS_PER_BLOCK, SLOTS_PER_BLOCK // 8), np.uint8)
    for row in slots.mapInPandas(mark, schema).collect():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.pandas_udf("boolean")
    def listed(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    return rows.where(F.col("node").isNotNull()).where(listed(slot)).join(nodes, "node")


def _verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose whole sets are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t, shingle_words).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "hashes": sets})

    pairs = keep(pairs, "similar-candidates")
    named = keep(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "candidate-nodes")
    texts = rows_of_nodes(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), named)
    sets = keep(texts.mapInPandas(run, "node long, hashes array<long>"), "candidate-sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b")
    common = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("sizes"))
    return common.where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * min_percent).select("a", "b")


def similar_documents(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document itself included. Texts without words link with nothing and are
    their own component. Rows that share a doc_id count as one document with
    several texts. Rows without a doc_id take part only if another row with
    one has the same set; otherwise their component is NULL. Repeated rows
    give repeated results; an empty table gives an empty one.
    """
    sets = keep(shingle_sets(docs, shingle_words, min_percent), "shingle-sets")
    nodes = keep(sets.where("n_shingles > 0").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.min_by(F.struct("n_shingles", "matches", "prefix"), "doc_id").alias("set"),
    ).where("node IS NOT NULL").select("same", "node", "set.*"), "shingle-nodes")
    postings = nodes.select("node", F.explode("prefix").alias("shingle"))
    ends = postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = keep(postings.join(keep(ends, "shared-shingles"), "shingle"), "shared-postings")

    def fitting(pairs: DataFrame, *columns: str) -> DataFrame:
        """Pairs (a, b) with columns of both nodes, without those that their sizes alone rule out."""
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                            *[F.col(c).alias(f"{c}_{side}") for c in ("matches", *columns)]), side)
        return pairs.where(100 * F.least("size_a", "size_b") >= min_percent * F.greatest("size_a", "size_b"))

    hubs = shared.select("node", F.explode(F.array("low", "high")).alias("hub")).where("node != hub")
    first = fitting(hubs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), "prefix")
    first = first.where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= _needed(min_percent))
    links = keep(_verified(first.select("a", "b"), docs, shingle_words, min_percent), "first-links")

    grouped = keep(shared.select("shingle", "node").join(component_labels(links), "node", "left").select(
        "shingle", "node", F.coalesce("component", "node").alias("group")), "grouped-postings")
    apart = keep(grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low < high").select("shingle"), "open-shingles")
    rows = keep(grouped.join(apart, "shingle"), "open-postings")
    a, b = (rows.select("shingle", F.col("node").alias(side), F.col("group").alias(f"group_{side}")) for side in "ab")
    met = a.join(b, "shingle").where("group_a < group_b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    second = fitting(met).where(F.col("common") >= _needed(min_percent))
    more = _verified(second.select("a", "b"), docs, shingle_words, min_percent)

    labels = component_labels(links.unionByName(keep(more, "more-links")))
    named = keep(nodes.join(labels, "node", "left").select("same", F.coalesce("component", "node").alias("component_id")),
                 "similar-components")
    return sets.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id"))).alias("component_id"))


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents that share 85% of their four-word shingles, with the size of each document's set."""
    return similar_documents(table(spark, root, "documents"), shingle_words=4, min_percent=85)
