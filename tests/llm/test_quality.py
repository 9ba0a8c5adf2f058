"""Text counts, the label-free rule filter and the learned classifier."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.quality_classifier import isotonic, quality_scores, score_documents
from quarry.llm.quality_rules import fit_accuracies, fit_votes, judge, keep_good
from quarry.llm.text_stats import repeated_window_words, text_counts
from tests.llm.helpers import DOCS_SCHEMA, documents, odd_documents


def test_repeated_words_against_every_window():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 14))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert repeated_window_words(words) == len(inside)


def test_counts_of_a_text():
    n_words, word_chars, n_symbols, n_dup_lines, *_ = text_counts("né #1\nné #1\n \n \nx y\v|")
    assert (n_words, word_chars, n_symbols, n_dup_lines) == (6, 12, 3, 1)


def test_votes_recover_planted_accuracies():
    rng = np.random.default_rng(0)
    good = rng.random(40_000) < 0.8
    votes = np.where(rng.random((40_000, 5)) < np.where(good, 0.01, 0.6)[:, None], -1, 1)
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    constant, addends = fit_votes(patterns.astype(float), times.astype(float))
    odds = constant + (votes < 0) @ addends[:, 0] + (votes > 0) @ addends[:, 1]
    assert ((odds > 0) == good).mean() > 0.97


def single_steps(votes, share, on_good, on_bad):
    """One step of expectation-maximisation over single documents, without any starting belief."""
    odds = [share / (1 - share) * np.prod([(b / g) if v < 0 else (1 - b) / (1 - g) for v, g, b in zip(row, on_bad, on_good)]) for row in votes]
    good = np.array(odds) / (1 + np.array(odds))
    bad_vote = votes < 0
    return good.mean(), good @ bad_vote / good.sum(), (1 - good) @ bad_vote / (1 - good).sum()


def test_the_votes_decide_how_far_each_rule_is_trusted():
    rng, planted = np.random.default_rng(1), np.array([0.95, 0.2, 0.95, 0.2, 0.6, 0.6, 0.8, 0.4])
    good = rng.random(20_000) < 0.9
    votes = np.where(rng.random((20_000, 8)) < np.where(good[:, None], 0.03, planted), -1, 1)
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    found = fit_accuracies(patterns.astype(float), times.astype(float))
    assert abs(found[0] - 0.9) < 0.02 and np.abs(found[1] - 0.03).max() < 0.02 and np.abs(found[2] - planted).max() < 0.05
    assert all(np.abs(a - b).max() < 0.03 for a, b in zip(found, single_steps(votes, *found)))


def test_rules_keep_text_and_reject_noise(spark):
    rng = random.Random(5)
    words = ["".join(x) for x in product("bdklmnprst", "aeiou", "nrst")]
    texts = [" ".join(rng.choice(words) for _ in range(120)) + "." for _ in range(80)]
    noise = [" ".join(rng.choice(words) + "###" for _ in range(120)) for _ in range(6)] + ["same words " * 60] * 4
    kept = {r["doc_id"] for r in keep_good(documents(spark, texts + noise)).collect()}
    assert kept == set(range(80))


def test_rules_on_odd_rows(spark):
    odd = odd_documents(spark)
    judged = {r["doc_id"]: (r["n_words"], r["base_failed"]) for r in judge(odd).collect()}
    assert judged == {0: (0, True), 1: (0, True), 2: (0, True), 3: (60_000, True), 4: (2, True), None: (2, True)}
    assert keep_good(odd).columns == odd.columns
    assert judge(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0


def test_isotonic_values_do_not_fall():
    got = isotonic(np.array([1.0, 3.0, 2.0, 2.0, 5.0]), np.array([1.0, 1.0, 1.0, 2.0, 1.0]))
    assert got.tolist() == [1.0, 2.25, 2.25, 2.25, 5.0]


@pytest.fixture(scope="module")
def scores(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality_scores(spark, root).join(labels, "doc_id", "left").toPandas()


def test_scores_order_held_out_labels(scores):
    held = scores[scores["held_out"] & scores["quality"].notna()]
    ranks, good = held["score"].rank().to_numpy(), held["quality"].to_numpy() == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.98 and (held["predicted"] == held["quality"]).mean() > 0.97
    assert scores["score"].between(0, 1).all() and ((scores["score"] >= 0.5) == (scores["predicted"] == 1)).all()


def test_scores_without_labels_and_of_odd_rows(spark):
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, quality int")
    got = score_documents(odd_documents(spark), labels, F.lit(True), F.lit(False)).collect()
    assert len(got) == 7 and all(abs(r["score"] - 0.5) < 1e-9 for r in got)
