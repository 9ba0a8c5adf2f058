"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority of that bit over the XXH64 hashes of a
text's word shingles. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form one group.

The search is exact and never compares all pairs:

* Equal fingerprints are one node, named by its smallest document id.
* The 64 bits are cut into ``max_bits + k`` blocks. Fingerprints within
  ``max_bits`` agree on at least ``k`` whole blocks, so they meet in a bucket
  for those blocks. ``k`` grows with the number of nodes to keep buckets small.
* In a bucket, a table of Hamming distances to random pivot fingerprints
  discards pairs whose distances to any pivot differ by more than
  ``max_bits`` (the triangle inequality); the survivors are compared bit by
  bit. Nodes already linked in the bucket are not compared again, so a bucket
  of n nodes gives at most n - 1 links.
* A bucket above ``bucket_rows`` is cut into chunks, and every two chunks meet
  in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.llm.components import component_labels
from quarry.session import table

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, size=16, dtype=np.uint64)
# Hashes counted at a time, which bounds the memory a very long text needs.
COUNT_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit fingerprint of a text; 0 for a text without words.

    A text shorter than a shingle is one shingle. Repeated shingles count as
    often as they occur.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:count - 1] + 1))
    ends = ends[-count:]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, COUNT_ROWS):
        part = hashes[at:at + COUNT_ROWS]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp): the fingerprint of every document as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fp long")


def _bucket_blocks(nodes: int, max_bits: int) -> tuple[int, list[tuple[int, int]]]:
    """How many blocks must agree, and the (start, width) of every block."""
    for agree in (1, 2, 3, 4):
        blocks = max_bits + agree
        if nodes <= 8 << (64 * agree // blocks):
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return agree, [(a, b - a) for a, b in zip(edges, edges[1:])]


def _group_links(fp: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect a bucket's nodes wherever a chain of near pairs does."""
    to_pivots = np.bitwise_count(fp[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left = np.arange(len(fp))
    a, b = [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            x = frontier.pop()
            near = np.abs(to_pivots[left] - to_pivots[x]).max(axis=1) <= max_bits
            near[near] = np.bitwise_count(fp[left[near]] ^ fp[x]) <= max_bits
            found = left[near]
            a += [node[x]] * len(found)
            b += node[found].tolist()
            frontier += found.tolist()
            left = left[~near]
    return a, b


def _near_links(max_bits: int):
    """Links within the buckets of a partition sorted by bucket."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        key, part = rows["bucket"].to_numpy(), rows["part"].to_numpy()
        fp, node = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(key)]))
        # Most buckets hold a pair or none: compare those all at once.
        two = starts[ends - starts == 2]
        x, y = fp[two], fp[two + 1]
        far = np.abs(np.bitwise_count(x[:, None] ^ PIVOTS).astype(np.int8)
                     - np.bitwise_count(y[:, None] ^ PIVOTS).astype(np.int8)).max(axis=1, initial=0) > max_bits
        two = two[~far]
        two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= max_bits]
        a, b = node[two].tolist(), node[two + 1].tolist()
        more = ends - starts > 2
        for s, e in zip(starts[more].tolist(), ends[more].tolist()):
            found = _group_links(fp[s:e], node[s:e], max_bits)
            a += found[0]
            b += found[1]
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = (batch["bucket"] == batch["bucket"].iloc[-1]) & (batch["part"] == batch["part"].iloc[-1])
            if held and last.all() and (held[-1][["bucket", "part"]].iloc[-1] == batch[["bucket", "part"]].iloc[0]).all():
                held.append(batch)
                continue
            # The last bucket of a batch may go on in the next one.
            yield links(pd.concat([*held, batch[~last]], ignore_index=True))
            held = [batch[last]]
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return run


def near_links(nodes: DataFrame, max_bits: int = 4, bucket_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect nodes (fp, node) within ``max_bits`` bits.

    Every two nodes that a chain of near pairs connects are connected by the
    returned links as well. ``nodes`` must hold each fingerprint once.
    """
    agree, blocks = _bucket_blocks(nodes.count(), max_bits)
    keys = []
    for i, chosen in enumerate(combinations(blocks, agree)):
        mask = sum(((1 << width) - 1) << start for start, width in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed))))
    rows = nodes.select("fp", "node", F.explode(F.array(*keys)).alias("bucket"))
    large = keep(rows.groupBy("bucket").count().where(F.col("count") > bucket_rows)
                 .select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("chunks")), "large-buckets")
    chunk = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    other = F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.greatest(F.col("chunks"), F.lit(1)) - 1)))
    parts = rows.join(large, "bucket", "left").withColumn("other", other).select(
        "bucket", "fp", "node",
        F.when(F.col("chunks").isNull(), F.lit(0)).otherwise(
            F.greatest(chunk, F.col("other")) * F.col("chunks") + F.least(chunk, F.col("other"))).alias("part"))
    dealt = parts.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return dealt.mapInPandas(_near_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document itself included. A NULL text counts as empty; texts without words
    share fingerprint 0. Rows without a doc_id take part only if their
    fingerprint has a document with one; otherwise their component is NULL.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    marked = keep(fingerprints(docs, shingle_words), "fingerprints")
    nodes = keep(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    labels = component_labels(near_links(nodes.where("node IS NOT NULL"), max_bits))
    named = keep(nodes.join(labels, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")), "fingerprint-components")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one of smallest id.

    All columns are kept. Of repeated rows with that id one stays; rows
    without a doc_id stay, as nothing tells them apart.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").cast("long").alias("_id"))
    named = rows.where("_id IS NOT NULL").join(keep(chosen, "kept-documents"), F.col("_id") == F.col("_kept_id"))
    return named.dropDuplicates(["_id"]).select("_doc.*").unionByName(rows.where("_id IS NULL").select("_doc.*"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four bits apart.

    Returns doc_id, the fingerprint as 16 hexadecimal digits, and the smallest
    doc_id of the document's group.
    """
    found = near_duplicates(table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
