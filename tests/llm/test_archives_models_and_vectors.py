"""WARC round trips, language-model scores and vector search against brute force."""

import hashlib
import random

import numpy as np
import pytest

from quarry.llm.language_model import DIRECT, SIDES, Network, pseudo_likelihood
from quarry.llm.vector_search import nearest
from quarry.llm.warc import FIRST_LINE, payload_chunks, read_archives, write_archives
from tests.llm.helpers import DOCS_SCHEMA, documents, odd_documents

# Pages made up to look like record boundaries, among others.
PAGES = ["", None, "é" * 700, "é" * 700, "short", "short", FIRST_LINE * 3, f"a\r\n\r\n{FIRST_LINE}b", "end\r\n", "end\r\n\r\n", "end\r", "\r\n\r\n\r\n",
         "\n".join(f"line {i} 𝒳" for i in range(900)), "WARC/1.1", "W" * 2500]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nx y", p, "extra") for i, p in enumerate(PAGES)],
                                  "page_id long, url string, html string, refers_to string")
    write_archives(pages.coalesce(1), str(tmp_path / "warc"), chunk_chars=1000)
    rows = read_archives(spark, str(tmp_path / "warc")).orderBy("page_id", "chunk").collect()
    for i, page in enumerate(PAGES):
        own, data = [r for r in rows if r["page_id"] == i], (page or "").encode()
        assert (own[-1]["payload_bytes"], own[-1]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert [r["last"] for r in own] == [False] * (len(own) - 1) + [True]
        if i == 2:
            assert (own[0]["record_type"], own[0]["refers_to"]) == ("revisit", 3)
        else:
            assert "".join(r["payload"] for r in own) == (page or "") and own[0]["record_type"] == "response"
    assert sum(r["page_id"] == 14 for r in rows) == 3


def test_chunks_are_short_and_never_hold_a_first_line():
    for page in PAGES:
        for size in (1, 7, 1000):
            chunks = list(payload_chunks(page or "", size))
            assert "".join(chunks) == (page or "") and max(map(len, chunks)) <= size
            assert all(chunks) or chunks == [""]
            assert not any("WARC/1.1" in c for c in chunks)


def test_archives_of_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0


def test_text_in_order_is_likelier_than_shuffled_text(spark):
    rng = random.Random(8)
    after = {w: [f"w{rng.randrange(60)}" for _ in range(2)] for w in (f"w{i}" for i in range(60))}

    def text() -> list[str]:
        words = [f"w{rng.randrange(60)}"]
        while len(words) < 300:
            words.append(rng.choice(after[words[-1]]))
        return words

    texts = [text() for _ in range(1200)]
    mixed = [rng.sample(t, len(t)) for t in texts[:100]]
    got = {r["doc_id"]: r["per_word"] for r in pseudo_likelihood(documents(spark, [" ".join(t) for t in texts + mixed])).collect()}
    assert np.mean([got[i] for i in range(100)]) > np.mean([got[1200 + i] for i in range(100)]) + 0.1


@pytest.mark.parametrize("scale", [0.3, 40.0])  # the larger weights leave the range of plain 32-bit exponentials
def test_log_probabilities_against_the_whole_vocabulary(scale):
    rng, side = np.random.default_rng(2), 3
    size = DIRECT + side ** 3
    net = Network.of(np.concatenate([rng.normal(size=s).ravel() * scale for s in Network.shapes(side)]), side)
    around = rng.integers(0, size, (6, len(SIDES)))
    got = np.array([net.log_probabilities(around, np.full(6, t)) for t in range(size)], float)

    def shares(scores):
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    for row, context in enumerate(around):
        units = np.tanh(net.hidden.astype(float) + sum(net.context[k, i].astype(float) for k, i in enumerate(context)))
        first = shares(units @ net.first[0] + net.first_bias[0])
        second = np.concatenate([first[DIRECT + c] * shares(units @ net.second[c] + net.second_bias[c]) for c in range(side)])
        third = [second[c] * shares(units @ net.third[c] + net.third_bias[c]) for c in range(side * side)]
        direct = np.concatenate([first[:DIRECT], *third])
        assert abs(direct.sum() - 1) < 1e-9 and np.abs(np.exp(got[:, row]) - direct).max() < 1e-3


def test_a_step_of_learning_follows_the_gradient():
    rng, side = np.random.default_rng(4), 3
    weights = np.concatenate([rng.normal(size=s).ravel() * 0.3 for s in Network.shapes(side)])
    around, target = rng.integers(0, DIRECT + side ** 3, (300, len(SIDES))), rng.integers(0, DIRECT + side ** 3, 300)

    def likelihood(flat):
        return Network.of(flat, side).log_probabilities(around, target).sum(dtype=float)

    net, rate = Network.of(weights, side), 1e-3
    net.learn(around, target, rate)
    context = slice(0, net.context.size)  # context weights follow the plain gradient, so one entry can be checked by itself
    step = net.flat()[context] - weights[context]
    for at in np.argsort(-np.abs(step))[:5]:
        moved = np.zeros(len(weights))
        moved[at] = 0.01
        slope = (likelihood(weights + moved) - likelihood(weights - moved)) / 0.02
        assert step[at] == pytest.approx(rate * slope, rel=0.05)


def test_rare_words_are_scored_by_their_context(spark):
    common = [f"w{i}" for i in range(5000)]
    texts = [" ".join(common)] * 2 + ["w1 zebra w2 w3 xylem w4", "w1 xylem w2 w3 zebra w4"]
    got = {r["doc_id"]: r["log_probability"] for r in pseudo_likelihood(documents(spark, texts)).collect()}
    assert abs(got[2] - got[3]) > 1e-4


def test_short_texts_are_learned_from(spark):
    got = pseudo_likelihood(documents(spark, ["a b " * 10])).first()
    assert got["per_word"] > np.log(0.5) + 1e-4


def test_likelihood_of_odd_rows(spark):
    got = pseudo_likelihood(odd_documents(spark)).collect()
    assert {r["doc_id"]: r["n_words"] for r in got} == {0: 0, 1: 0, 2: 0, 3: 60_000, 4: 2, None: 2}
    assert all((r["per_word"] is None and r["log_probability"] == 0) if not r["n_words"] else r["per_word"] < 0 for r in got)
    assert pseudo_likelihood(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0


def test_neighbours_match_a_full_search(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.2, 3, (3000, 1)).astype(np.float32)
    vectors[100:200] = vectors[0]  # a group of copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest(table, table.where("vec_id % 50 = 0"), most=10, shard_rows=800, replica_queries=40).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 50):
        scores = exact @ exact[q]
        want = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != q][:10]
        assert len(got[q]) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in got[q])
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
        hits += len(set(want) & {i for i, _ in got[q]})
    assert hits >= 0.9 * 600


def test_one_long_vector_does_not_hide_the_others(spark):
    vectors = np.random.default_rng(10).normal(size=(2000, 16))
    vectors[7] *= 10_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits = 0
    for r in nearest(table, table.where("vec_id % 50 = 0"), most=10).groupBy("query_id").agg({"vec_id": "collect_set"}).collect():
        scores = vectors @ vectors[r[0]]
        scores[r[0]] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(r[1]))
    assert hits >= 0.9 * 400


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, []), (None, [1.0, 1.0]), (1, [0.5, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table, table).orderBy("query_id").collect()] == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert nearest(table.where("vec_id = 2"), table).count() == 0


def test_equally_near_vectors_come_by_id(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [1.0, float(x), float(y)], "extra") for i, (x, y) in enumerate(rng.normal(size=(80, 2)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").repartition(6)
    query = spark.createDataFrame([(0, [2.0, 0.0, 0.0])], "vec_id long, embedding array<float>")
    found = nearest(vectors, query).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(i, i, 2.0) for i in range(1, 21)]
