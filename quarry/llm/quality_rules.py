"""Quality filtering by weak supervision.

Simple rules over text counts each vote for "good" or "bad" or abstain. The
votes replace an all-must-pass filter: expectation-maximisation estimates how
often each rule is right on good and on bad documents, without any labels, and
a document is kept if its posterior probability of being good reaches one half.

The estimate needs only how often each combination of votes occurs in the
corpus. That table has at most 3 ** len(RULES) rows whatever the corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.llm.text_stats import with_text_counts
from quarry.session import table

# Rule: (condition to vote "bad", condition to vote "good"); neither is an abstention.
RULES = {
    "symbols": ("n_symbols > 0.3 * n_words", "n_symbols < 0.1 * n_words"),
    "few_letters": ("word_chars < 8 * (n_symbols + n_digits + n_bangs + n_punctuation)",
                    "word_chars > 12 * (n_symbols + n_digits + n_bangs + n_punctuation)"),
    "symbol_share": ("n_symbols > 0.05 * word_chars", "n_symbols < 0.01 * word_chars"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_lines >= 3 AND n_dup_lines <= 0.1 * n_lines"),
    "repeated_words": ("n_repeat_words > 0.2 * n_words", "n_words >= 50 AND n_repeat_words <= 0.1 * n_words"),
    "few_different_words": ("n_words >= 30 AND n_distinct_words < 0.15 * sqrt(n_words) * sqrt(200)"
                            " AND n_distinct_words < 0.3 * n_words",
                            "n_words >= 50 AND n_distinct_words > 0.5 * least(n_words, 400)"),
    "word_length": ("word_chars > 15 * n_words OR word_chars < 2 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    "capitals": ("n_upper > 0.4 * word_chars", "n_upper < 0.1 * word_chars"),
    "exclamations": ("n_bangs > 0.2 * n_words", "n_bangs < 0.02 * n_words"),
    "digits": ("n_digits > 0.4 * word_chars", "n_digits < 0.1 * word_chars"),
}
# Weight of the starting belief about each rule, as a share of the number of documents.
PRIOR_SHARE = 0.005
# Every rule is taken to be wrong at least so often, so that a single bad vote can't outweigh many good ones.
LEAST_ERROR = 0.02
ROUNDS = 200


def votes() -> list[Column]:
    """One column per rule: 1 good, -1 bad, 0 abstains. Texts without words get no good vote."""
    return [F.when(F.expr(bad), -1).when(F.expr(f"n_words > 0 AND ({good})"), 1).otherwise(0).alias(f"vote_{name}")
            for name, (bad, good) in RULES.items()]


def fit_accuracies(patterns: np.ndarray, times: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The share of good documents, and how often each rule that votes says "bad" of good and of bad ones.

    ``patterns`` holds distinct vote combinations and ``times`` how often each
    occurs. Rules are taken to be independent given the document's quality.
    They start as mostly right; that belief keeps a small weight, so a rule
    that never votes keeps it, and the votes decide about all others. A "bad"
    vote never speaks for a document.
    """
    total = max(float(times.sum()), 1.0)
    good, bad = (patterns > 0).astype(float), (patterns < 0).astype(float)
    weight = PRIOR_SHARE * total
    # Chance of a "bad" vote where the rule votes: on good documents, on bad documents.
    on_good, on_bad, share = np.full(patterns.shape[1], 0.02), np.full(patterns.shape[1], 0.4), 0.8
    for _ in range(ROUNDS):
        odds = np.log(share / (1 - share)) + good @ np.log((1 - on_good) / (1 - on_bad)) + bad @ np.log(on_good / on_bad)
        is_good = times / (1 + np.exp(-odds))
        is_bad = times - is_good
        on_good = (is_good @ bad + weight * 0.02) / (is_good @ (good + bad) + weight)
        on_bad = (is_bad @ bad + weight * 0.4) / (is_bad @ (good + bad) + weight)
        on_good = np.clip(on_good, LEAST_ERROR, 1 - LEAST_ERROR)
        on_bad = np.clip(on_bad, on_good, 1 - LEAST_ERROR)
        share = (is_good.sum() + 0.8 * weight) / (total + weight)
    return float(share), on_good, on_bad


def fit_votes(patterns: np.ndarray, times: np.ndarray) -> tuple[float, np.ndarray]:
    """Log-odds of a good document: a constant, and an addend per rule for a bad and a good vote."""
    share, on_good, on_bad = fit_accuracies(patterns, times)
    return float(np.log(share / (1 - share))), np.stack([np.log(on_good / on_bad), np.log((1 - on_good) / (1 - on_bad))], axis=1)


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """(doc_id, counts, votes, quality, base_failed, kept) of every document.

    ``quality`` is the posterior probability that the document is good. A text
    of fewer than ``min_words`` words, or with more than ``max_repeat_percent``
    of its words in repeated five-word windows, fails outright. NULL texts
    count as empty and fail; repeated rows give repeated results.
    """
    counted = keep(with_text_counts(docs), "text-counts").select("*", *votes())
    names = [f"vote_{name}" for name in RULES]
    seen = counted.groupBy(*names).count().toPandas()
    constant, addends = fit_votes(seen[names].to_numpy(dtype=float), seen["count"].to_numpy(dtype=float))
    odds = F.lit(constant)
    for name, (for_bad, for_good) in zip(names, addends.tolist()):
        odds = odds + F.when(F.col(name) < 0, for_bad).when(F.col(name) > 0, for_good).otherwise(0.0)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = counted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; all columns are kept.

    Rows without a doc_id are dropped, as no verdict can be tied to them.
    """
    good = keep(judge(docs).where("kept").select(F.col("doc_id").alias("_good_id")).distinct(), "good-documents")
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").cast("long").alias("_id"))
    return rows.join(good, F.col("_id") == F.col("_good_id"), "left_semi").select("_doc.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, rule votes, quality probability and verdict of every document."""
    judged = judge(table(spark, root, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "quality", *[f"vote_{name}" for name in RULES])
