"""Packing tokenised documents into training sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces and a rest. What
then counts is only how many pieces have each length, a table no longer than
the capacity, from which the whole packing is planned:

1. Linear grouping: long pieces, sorted by length, are cut into groups of equal
   cardinality, and every length is rounded up to the longest of its group.
2. For these few sizes the fullest configuration around the largest size left
   is found by dynamic programming and used as often as the groups allow.
3. The actual pieces take the places of their rounded sizes.
4. Short pieces fill the gaps, longest first, each into the tightest gap.

The plan places runs of equal pieces in runs of sequences, so its size depends
on the number of lengths, not of documents. Pieces are numbered within their
length and look up their place in the plan.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep, running_start
from quarry.llm.word_bpe import word_ids
from quarry.session import table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
GROUPS = 48
# Pieces above this share of the capacity are long.
LONG_SHARE = 1 / 8


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096) -> DataFrame:
    """(doc_id, piece, start, length, ids): token ids of every document, ``END_ID`` last, cut at ``capacity``.

    ``ids`` are little-endian uint32. NULL and empty texts are the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_ids(shared.value).encode
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 1 << 24:
                    yield _frame(rows)
                    rows, held = [], 0
            if rows:
                yield _frame(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
    return frame.astype({"doc_id": "Int64"})


def _take(runs: list[list[int]], count: int) -> list[tuple[int, int]]:
    """Remove ``count`` pieces from the front of ``runs`` ([length, pieces]) and return them as runs."""
    out = []
    while count:
        length, there = runs[0]
        used = min(there, count)
        out.append((length, used))
        count -= used
        if used == there:
            runs.pop(0)
        else:
            runs[0][1] -= used
    return out


def _fullest(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How often to use each size so that the sum is the largest that fits in ``room``."""
    reach = [1]
    limit = (1 << (room + 1)) - 1
    for size, there in zip(sizes, left):
        sums = reach[-1]
        for _ in range(min(there, room // size)):
            sums |= sums << size & limit
        reach.append(sums)
    total, uses = reach[-1].bit_length() - 1, [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while not reach[i] >> total & 1:
            total -= sizes[i]
            uses[i] += 1
    return uses


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of every length into few sequences.

    Returns rows (length, first, pieces, sequence, offset): the pieces numbered
    from ``first`` within their length go to as many consecutive sequences,
    each at ``offset``. Sequences are filled without gaps from 0.
    """
    used: dict[int, int] = defaultdict(int)
    rows, sequences = [], 0
    gaps: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), sorted

    def place(length: int, pieces: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], pieces, sequence, offset))
        used[length] += pieces

    long_runs = [[n, counts[n]] for n in sorted(counts, reverse=True) if n > capacity * LONG_SHARE]
    share = max(1, math.ceil(sum(c for _, c in long_runs) / GROUPS))
    groups: list[list[list[int]]] = []
    while long_runs:
        groups.append([list(r) for r in _take(long_runs, min(share, sum(c for _, c in long_runs)))])
    groups.reverse()
    sizes = [max(n for n, _ in g) for g in groups]
    left = [sum(c for _, c in g) for g in groups]
    while any(left):
        top = max(i for i in range(len(sizes)) if left[i])
        left[top] -= 1
        uses = _fullest(sizes, left, capacity - sizes[top])
        left[top] += 1
        uses[top] += 1
        times = min(left[i] // uses[i] for i in range(len(sizes)) if uses[i])
        slots = []
        for i in range(len(sizes) - 1, -1, -1):
            for _ in range(uses[i]):
                slots.append(_take(groups[i], times))
                left[i] -= times
        # Cut the sequences where any slot changes length.
        bounds = sorted({0} | {sum(c for _, c in s[:k + 1]) for s in slots for k in range(len(s))})
        for a, b in zip(bounds, bounds[1:]):
            offset = 0
            for s in slots:
                while s[0][1] == 0:
                    s.pop(0)
                place(s[0][0], b - a, sequences + a, offset)
                offset += s[0][0]
                s[0] = (s[0][0], s[0][1] - (b - a))
            insort(gaps, (capacity - offset, sequences + a, b - a))
        sequences += times

    for length in sorted((n for n in counts if n <= capacity * LONG_SHARE), reverse=True):
        pieces = counts[length]
        while pieces:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                new = math.ceil(pieces / (capacity // length))
                gaps.append((capacity, sequences, new))
                sequences += new
            room, first, there = gaps.pop(at)
            taken = min(there, pieces)
            place(length, taken, first, capacity - room)
            pieces -= taken
            insort(gaps, (room - length, first, taken))
            if taken < there:
                insort(gaps, (room, first + taken, there - taken))
    return pd.DataFrame(rows, columns=["length", "first", "pieces", "sequence", "offset"], dtype="int64")


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and more), a table that reads alike each time."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity).sort_values(["length", "first"])
    lengths, firsts = plan["length"].to_numpy(), plan["first"].to_numpy()
    begins = np.searchsorted(lengths, np.arange(capacity + 2))
    sequence, offset = plan["sequence"].to_numpy(), plan["offset"].to_numpy()

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = np.empty(len(batch), np.int64)
            length, number = batch["length"].to_numpy(), batch["_number"].to_numpy()
            for n in np.unique(length):
                own = length == n
                row[own] = begins[n] + np.searchsorted(firsts[begins[n]:begins[n + 1]], number[own], side="right") - 1
            yield batch.drop(columns="_number").assign(sequence_id=sequence[row] + number - firsts[row], offset=offset[row])

    mixed = F.xxhash64("doc_id", "piece")
    slices = max(1, math.isqrt(sum(counts.values())) // 4)
    numbered = running_start(pieces.withColumn("_one", F.lit(1)), ["length"], F.pmod(mixed, F.lit(slices)),
                             [F.col("doc_id"), F.col("piece")], "_one", "_number").drop("_one")
    kept = [f for f in numbered.schema if f.name != "_number"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", sequence_id long, offset long"
    return numbered.mapInPandas(look_up, schema)


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences: one row per piece with its place.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and,
    if asked for, the ids; those of one sequence_id in order of offset are a
    training sequence. Repeated rows are packed as often as they occur.
    """
    tokens = token_pieces(docs, tokenizer_json, capacity).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if not with_ids:
        return place_pieces(keep(tokens.select(*columns), "token-pieces"), capacity)
    # Places are found without the ids, which are large and so move only once.
    pieces = keep(tokens.select(*columns, "ids", F.monotonically_increasing_id().alias("_row")), "token-pieces")
    placed = place_pieces(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("_row", "ids"), "_row").select(*columns, "ids", "sequence_id", "offset")


def read_tokenizer(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens, with a checksum of its ids."""
    return pack(table(spark, root, "documents"), read_tokenizer(), capacity=4096, with_ids=False)
