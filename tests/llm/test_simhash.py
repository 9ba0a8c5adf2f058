"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pandas as pd
import xxhash

from quarry.llm.simhash import _bucket_blocks, fingerprint, keep_one_per_group, near_duplicates, near_links
from quarry.llm.components import component_labels
from tests.llm.helpers import DOCS_SCHEMA, documents, odd_documents


def groups_by_all_pairs(fps: dict[int, int], max_bits: int) -> dict[int, int]:
    parent = {i: i for i in fps}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(fps)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (fps[a] ^ fps[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def fingerprint_by_bits(text: str, size: int) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ("", "One", "one two three four", "A b\nc D é É f g a b c d", "x " * 9):
        assert fingerprint(text) == fingerprint_by_bits(text, 4)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(300)) for _ in range(12)]
    texts = []
    for n in range(160):
        words = rng.choice(base).split()
        for _ in range(rng.choice([0, 1, 2, 6])):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 99)}"
        texts.append(" ".join(words))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    want = groups_by_all_pairs({i: fingerprint(t) for i, t in enumerate(texts)}, 4)
    assert got == want and 12 <= len(set(got.values())) < 160


def test_large_buckets_are_cut_without_losing_links(spark):
    rng = np.random.default_rng(0)
    fps = {0}
    while len(fps) < 400:  # a dense cloud and chains around a few centres
        near = int(rng.choice(np.array(sorted(fps), np.uint64)))
        fps.add(near ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)))
    named = {n: fp for n, fp in enumerate(sorted(fps))}
    signed = pd.DataFrame({"fp": np.array(list(named.values()), np.uint64).view(np.int64), "node": list(named)})
    want = groups_by_all_pairs(named, 4)
    for rows in (20_000, 30):
        links = near_links(spark.createDataFrame(signed), 4, bucket_rows=rows)
        got = {n: n for n in named} | {r["node"]: r["component"] for r in component_labels(links).collect()}
        assert got == want


def test_more_nodes_need_more_equal_blocks():
    for nodes, agree in ((1, 1), (10**6, 2), (10**10, 4)):
        found, blocks = _bucket_blocks(nodes, 4)
        assert (found, len(blocks), sum(w for _, w in blocks)) == (agree, 4 + agree, 64)


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(odd).collect()}
    assert got == {(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (None, None)}
    kept = keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, 0), (False, 3), (False, 4), (True, None)]
    assert near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0
