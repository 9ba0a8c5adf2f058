"""Periodic runs and the shingle join against brute force; term divergence against SQL."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.jaccard_join import similar_documents
from quarry.llm.periodic_runs import find_runs, periodic_runs, run_report
from quarry.llm.term_divergence import SOURCE_DIVERGENCE_SQL, divergence, skyband, source_divergence
from tests.helpers import assert_matches_sql
from tests.llm.helpers import documents, odd_documents


def runs_by_search(words, min_length, min_periods):
    found, n = [], len(words)
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            run = words[start:start + length]
            smallest = not any(run[p:] == run[:-p] for p in range(1, q))
            if length >= max(min_length, min_periods * q) and smallest:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period():
    rng = np.random.default_rng(1)
    total = 0
    for _ in range(400):
        parts = [np.tile(rng.integers(0, 3, rng.integers(1, 12)), rng.integers(1, 9)) for _ in range(rng.integers(1, 5))]
        words = np.concatenate(parts).astype(np.int64)
        want = runs_by_search(words.tolist(), 8, 3)
        assert [tuple(r) for r in find_runs(words, 8).tolist()] == want
        total += len(want)
    assert total > 300


def test_runs_stay_within_their_text_and_repeats_go(spark):
    docs = documents(spark, ["a b " * 12 + "end", "a b " * 12, "a b " * 11, "x " + "p q r " * 9 + "p  q\ny", "k " * 40, None, " "])
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in periodic_runs(docs).collect()}
    assert found == {
        0: ([(0, 24, 2)], "a b end"), 1: ([(0, 24, 2)], "a b"), 2: ([], ("a b " * 11).strip()),
        3: ([(1, 29, 3)], "x p q r y"), 4: ([(0, 40, 1)], "k"), 5: ([], ""), 6: ([], "")}


def test_run_report_names_the_strongest_run(spark):
    docs = documents(spark, ["a b " * 15 + "stop " + "c " * 30 + "stop " + "d " * 30, "plain text"])
    first, second = run_report(docs).orderBy("doc_id").collect()
    lines = "0,30,2\n31,30,1\n62,30,1\n"
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 31, 30, 1, 30000)
    assert first.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b stop c stop d").hexdigest()
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_runs_of_odd_and_no_documents(spark):
    odd = odd_documents(spark)
    rows = periodic_runs(odd).collect()
    assert len(rows) == 7 and {r.doc_id for r in rows} == {None, 0, 1, 2, 3, 4}
    assert next(r.text for r in rows if r.doc_id is None) == "nobody's text"
    assert run_report(odd.limit(0)).count() == 0


def groups_by_search(texts, width, percent):
    sets, label = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_similar_groups_equal_a_comparison_of_all_pairs(spark, width, percent):
    rng = np.random.default_rng(5)
    texts = ["", None, "  ", "one", "ONE", "one two three", "one two three four"]
    shared = [f"s{k}" for k in range(60)]
    for family in range(12):
        base = [f"w{rng.integers(0, 400)}" for _ in range(rng.integers(5, 90))]
        if family % 3 == 0:
            base = shared + base
        for _ in range(rng.integers(1, 14)):
            words = list(base)
            for _ in range(rng.integers(0, 5)):
                words[rng.integers(0, len(words))] = f"edit{rng.integers(0, 50)}"
            texts.append(" ".join(words[rng.integers(0, 3):]))
    order = rng.permutation(len(texts))
    numbered = {int(i) * 7 - 20: texts[k] for k, i in enumerate(order)}
    found = similar_documents(documents(spark, numbered), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_search(numbered, width, percent)


def test_similar_groups_of_odd_and_no_documents(spark):
    odd = odd_documents(spark)
    rows = sorted((r.doc_id is None, r.doc_id, r.component_id) for r in similar_documents(odd).collect())
    assert rows == [(False, 0, 0), (False, 1, 1), (False, 2, 2), (False, 3, 3), (False, 4, 4), (False, 4, 4), (True, None, None)]
    assert similar_documents(odd.limit(0)).count() == 0


def test_divergence_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        assert_matches_sql(source_divergence(spark, root), root, SOURCE_DIVERGENCE_SQL)


def test_divergence_of_odd_and_no_documents(spark):
    rows = [("en", s, f"Common {w} \x00É2x") for s in "ab" for w in ("left", "right") for _ in range(20)] + [(None, None, None), ("en", "c", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit("own"))
    found = {tuple(r) for r in divergence(docs, min_docs=30).collect()}
    # Terms in both sources equally, and a source without terms whose shares are even.
    assert {(r[0], r[1], r[3]) for r in found if r[2] == "pair"} == {("en", x, y) for x in "abc" for y in "abc" if x != y}
    assert ("en", "a", "pair", "b", 0, 2) in found
    assert divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_whatever_can_rank_first(spark):
    rng = np.random.default_rng(3)
    rows = [("en", "s", f"t{i:03}", int(a), int(a + b)) for i, (a, b) in enumerate(rng.integers(1, 9, (300, 2)))]
    counts = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long").repartition(5)
    beaten = {t: sum(m >= n and o <= l and u < t for *_, u, m, o in rows) for *_, t, n, l in rows}
    assert {r.term for r in skyband(counts, 4).collect()} == {t for t, by in beaten.items() if by < 4}
