"""Source shares of a mix, and packed token sequences against the tokenizer itself."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.mixing import mix, mixed_documents, source_targets
from quarry.llm.packing import TOKENIZER_FILE, pack, plan_packing, read_tokenizer
from quarry.llm.word_bpe import word_ids
from tests.llm.helpers import DOCS_SCHEMA, documents, odd_documents


def test_targets_stop_at_their_limit_and_share_the_excess():
    assert source_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, 250 * 2 / 3, 250 / 3]
    assert source_targets([10, 0, 10], [1, 1, 1], 30, 2) == [15, 0, 15]
    assert source_targets([], [], 0, 2) == []


def test_a_mix_meets_its_targets_at_any_point(spark):
    rng = random.Random(4)
    sources = [rng.choice(["a", "b", "c", None]) for _ in range(400)]
    docs = documents(spark, ["w " * rng.randint(0, 90) for _ in range(400)], sources)
    found, mixture = mix(docs, block_words=50)
    rows = found.toPandas()
    assert len(rows) == 400 and (rows["taken"] <= 2 * rows["size"]).all()
    for target, part in rows.groupby("target"):
        assert abs(part["taken"].sum() - target) <= 1
    slots = mixture.toPandas().sort_values(["slot", "first_word"])
    half = slots[slots["slot"] < slots["slot"].max() / 2].groupby("source", dropna=False)["n_words"].sum()
    whole = slots.groupby("source", dropna=False)["n_words"].sum()
    assert ((half / half.sum() - whole / whole.sum()).abs() < 0.02).all()
    assert sorted(map(tuple, mix(docs, block_words=50)[0].collect())) == sorted(map(tuple, found.collect()))


def test_mixed_documents_hold_the_taken_words(spark):
    docs = documents(spark, [f"{i} b\tc  d" for i in range(50)], ["a", "b"] * 25)
    got = mixed_documents(docs, share=1.5)
    assert got.columns == docs.columns
    assert sum(len(r["text"].split()) for r in got.collect()) == sum(r["taken"] for r in mix(docs)[0].collect())


def test_mix_of_odd_rows(spark):
    odd = odd_documents(spark)
    assert {r["doc_id"]: r["size"] for r in mix(odd)[0].collect()} == {0: 0, 1: 0, 2: 0, 3: 60_000, 4: 2, None: 2}
    assert mixed_documents(odd).columns == odd.columns
    empty = spark.createDataFrame([], DOCS_SCHEMA)
    assert mix(empty)[0].count() == 0 and mixed_documents(empty).count() == 0


def test_ids_equal_the_tokenizers():
    content = read_tokenizer()
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rng = random.Random(6)
    texts = ["I'll DON'T they've x²½ µß ÀÉ ÿ", "é ΑΣ İstanbul 中文 a b\x1cc \x85 ­", "a<|endoftext|>b <|x", "́ a"]
    texts += ["".join(rng.choice("abcXYZ019'.,!?*éÜßñ \n\t") for _ in range(60)) for _ in range(300)]
    for text in texts:
        assert np.frombuffer(word_ids(content).encode(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids, text


def test_a_plan_places_every_piece_without_gaps():
    rng = random.Random(7)
    for _ in range(20):
        counts: dict[int, int] = defaultdict(int)
        for _ in range(rng.choice([0, 1, 40, 3000])):
            counts[min(400, max(1, int(rng.lognormvariate(4.5, 1))))] += 1
        bins = defaultdict(list)
        placed = defaultdict(int)
        for length, first, pieces, sequence, offset in plan_packing(counts, 400).itertuples(index=False):
            assert first == placed[length]
            placed[length] += pieces
            for s in range(sequence, sequence + pieces):
                bins[s].append((offset, length))
        assert placed == counts
        for own in bins.values():
            own.sort()
            assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 400
        assert len(bins) <= 1.03 * math.ceil(sum(n * c for n, c in counts.items()) / 400) + 2


def test_sequences_hold_the_documents_tokens(spark):
    texts = {i: "some words here, " * (i * 7 % 50) for i in range(60)}
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    parts = defaultdict(list)
    for r in pack(documents(spark, texts), read_tokenizer(), capacity=64).collect():
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] and r["start"] == 64 * r["piece"]
        parts[r["doc_id"]].append((r["piece"], np.frombuffer(r["ids"], "<u4").tolist()))
    for i, text in texts.items():
        assert sum((ids for _, ids in sorted(parts[i])), []) == full.encode(text, add_special_tokens=False).ids + [1]


def test_the_prepared_corpus_holds_its_token_ids(spark):
    got = corpus_pipeline.pack_sequences(spark, documents(spark, ["some words here"] * 3), "").collect()
    want = [*np.frombuffer(word_ids(read_tokenizer()).encode("some words here"), "<u4").tolist(), 1]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == [want] * 3
    assert len({(r["sequence_id"], r["offset"]) for r in got}) == 3


def test_packing_of_odd_rows(spark):
    got = pack(odd_documents(spark), read_tokenizer(), with_ids=False).toPandas()
    assert (got[got["doc_id"].isin([0, 1, 2])]["length"] == 1).all() and len(got[got["doc_id"] == 4]) == 2
    assert pack(spark.createDataFrame([], DOCS_SCHEMA), read_tokenizer()).count() == 0
