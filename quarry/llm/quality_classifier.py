"""A quality classifier over document statistics.

Ratios of text counts are standardised and mapped to random Fourier features,
whose inner products approximate a Gaussian kernel. Ridge regression on these
features needs only sums over the labelled rows (the normal equations): every
partition adds up its own rows and Spark adds up the partitions. Scores are
then calibrated to probabilities by isotonic regression on labelled rows that
the ridge fit has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.llm.text_stats import with_text_counts
from quarry.session import table

STATISTICS = {
    "length": "ln(1 + n_words)",
    "word_length": "least(word_chars / n_words, 40)",
    "symbols": "least(n_symbols / n_words, 4)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / n_words",
    "different_words": "ln(n_distinct_words / sqrt(n_words))",
    "capitals": "n_upper / word_chars",
    "digits": "n_digits / word_chars",
    "exclamations": "least(n_bangs / n_words, 2)",
    "punctuation": "least(n_punctuation / n_words, 2)",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
}
# Labelled rows that one task sums up.
ROWS_PER_TASK = 100_000
SCORE_BINS = 2000


@dataclass
class QualityModel:
    """A fitted classifier; ``score`` maps statistics (rows x columns) to probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        ridge = self.ridge(statistics)
        # The small second part keeps the ridge order within a calibrated step.
        return 0.998 * np.interp(ridge, self.raw, self.calibrated) + 0.002 / (1 + np.exp(-4 * (ridge - 0.5)))


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing values closest to ``values`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.concatenate([np.full(n, v) for v, _, n in blocks]) if blocks else np.array([])


def _statistics(batch: pd.DataFrame) -> np.ndarray:
    return batch[list(STATISTICS)].to_numpy(float)


def _summed_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of z z' and z y over labelled rows, z being a row's features."""
    size = len(model.phases) + 1
    upper = np.triu_indices(size + 1)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at:at + 4096]
                both = np.hstack([model.features(_statistics(part)), part[["y"]].to_numpy(float)])
                total += both.T @ both
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "amount": total[upper]})

    cells = rows.mapInPandas(sums, "cell int, amount double").groupBy("cell").agg(F.sum("amount").alias("amount")).toPandas()
    full = np.zeros((size + 1, size + 1))
    full[upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["amount"]
    full = full + full.T - np.diag(np.diag(full))
    return full[:size, :size], full[:size, size]


def fit(labelled: DataFrame, features: int = 256, width: float = 3.0, penalty: float = 1e-3) -> QualityModel:
    """Fit on rows with the STATISTICS columns, ``y`` (0 or 1) and ``calibrates`` (boolean).

    Rows that calibrate are kept out of the ridge fit. Without any labelled
    row every score is one half.
    """
    names = list(STATISTICS)
    moments = labelled.agg(F.count(F.lit(1)), F.avg("y"), *[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names]).first()
    count, base = moments[0], 0.5 if moments[1] is None else moments[1]
    mean, spread = (np.array([v or 0.0 for v in part]) for part in (moments[2:2 + len(names)], moments[2 + len(names):]))
    rng = np.random.default_rng(11)
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), rng.normal(size=(len(names), features)) / width,
                         rng.uniform(0, 2 * np.pi, features), np.append(np.zeros(features), base), np.array([base]), np.array([base]))
    if not count:
        return model
    rows = labelled.coalesce(max(1, math.ceil(count / ROWS_PER_TASK)))
    squares, products = _summed_equations(rows.where("NOT calibrates"), model)
    if squares[-1, -1] > 0:
        ridge = penalty * squares[-1, -1] * np.eye(features + 1) / features
        ridge[-1, -1] = 1e-9
        model.weights = np.linalg.solve(squares + ridge, products)

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(model.ridge(_statistics(batch)), -0.5, 1.5)
            yield pd.DataFrame({"bin": (raw * SCORE_BINS / 2).astype(int), "raw": raw, "y": batch["y"].astype(float)})

    bins = (rows.where("calibrates").mapInPandas(binned, "bin int, raw double, y double").groupBy("bin")
            .agg(F.avg("raw").alias("raw"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n")).orderBy("bin").toPandas())
    if len(bins):
        model.raw, model.calibrated = bins["raw"].to_numpy(), isotonic(bins["y"].to_numpy(), bins["n"].to_numpy(float))
    return model


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, STATISTICS) of every row; a ratio of a text without words is 0."""
    counts = with_text_counts(docs)
    return counts.select("doc_id", "n_words", *[
        F.when(F.col("n_words") > 0, F.expr(sql)).otherwise(0.0).cast("double").alias(name) for name, sql in STATISTICS.items()])


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column, calibrates: Column) -> DataFrame:
    """(doc_id, n_words, score) of every document: the probability that its quality label is 1.

    ``labels`` holds (doc_id, quality); rows without either are ignored.
    ``learn`` and ``calibrates`` are conditions on doc_id: which labels may be
    used at all, and which of those calibrate. Repeated rows give repeated
    results; NULL and empty texts get the score of a text without words.
    """
    described = keep(document_statistics(docs), "document-statistics")
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & learn)
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("y"))
    labelled = keep(described.join(known, "doc_id").withColumn("calibrates", calibrates), "labelled-statistics")
    model = fit(labelled)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": batch["n_words"],
                                "score": np.clip(model.score(_statistics(batch)), 0, 1)})

    return described.mapInPandas(run, "doc_id long, n_words long, score double")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels.

    Documents whose crc32(doc_id) leaves remainder 1 on division by 3 are held
    out: their labels are never read, so they can measure the scores.
    """
    key = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    held_out = F.coalesce(key % 3 == 1, F.lit(False))
    scored = score_documents(table(spark, root, "documents"), table(spark, root, "labels"),
                             learn=~held_out, calibrates=F.floor(key / 3) % 4 == 0)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_words")
