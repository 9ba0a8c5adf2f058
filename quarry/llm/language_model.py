"""Scoring documents by masked pseudo-likelihood.

A small network predicts every token of a text from the tokens on both sides
of it. The sum of the log-probabilities it gives to the tokens that are there
is the text's score: natural text is easier to fill in than lists, noise or
shuffled words.

The words of the whole corpus are counted first. The commonest are one token
each; all others are spelled with tokens for frequent beginnings and endings of
words and, where these do not fit, single bytes. So every word is predicted and
serves as context, however rare. The vocabulary grows with the square root of
the corpus. The network first decides between the very commonest tokens and
classes of the others, and only then, if need be, between the subclasses of a
class and the tokens of a subclass.

Training runs where the data lies. Every task starts from the same weights,
learns from its documents, and returns its weights; Spark averages them, and
the next round starts from the average. Each round takes its share of every
document's tokens, and all rounds together take every token once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.session import table

DIRECT, HIDDEN = 32, 32
LEAST_SIDE = 16
EDGE = 0  # id of "beyond the text"
SIDES = (-2, -1, 1, 2)
BATCH = 8192
SCORE_TOKENS = 1 << 14
# Output weights follow the mean gradient of a batch at this multiple of the rate for context tokens.
OUTPUT_RATE = 10.0
# Exponentials of numbers between minus this and this, and sums of them, fit 32-bit floats.
SAFE_SCORE = 60.0
# Distinct words that a task holds at a time.
HELD_WORDS = 300_000
# Lengths in bytes of the beginnings and endings that can become tokens.
PIECE_BYTES = range(2, 7)
# A task learns from about so many tokens for each of the vocabulary, so that the weights sent stay in proportion to the text.
TRAINER_SHARE = 1000
SLICE = 1 << 14
TEXTS = 500


@dataclass
class Network:
    """Weights: context tokens at each side position to hidden units, and those to three levels of choices.

    The first choice is between the commonest tokens and ``side`` classes of the
    others. A class has ``side`` subclasses, and a subclass ``side`` tokens.
    """

    context: np.ndarray
    hidden: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    third: np.ndarray
    third_bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, f.name).ravel() for f in fields(self)])

    @staticmethod
    def shapes(side: int) -> list[tuple[int, ...]]:
        """Shapes of the weights, in the order of the fields."""
        widths = [(1, DIRECT + side), (side, side), (side * side, side)]
        choices = [shape for nodes, width in widths for shape in ((nodes, HIDDEN, width), (nodes, width))]
        return [(len(SIDES), DIRECT + side ** 3, HIDDEN), (HIDDEN,), *choices]

    @staticmethod
    def of(flat: np.ndarray, side: int) -> Network:
        """The network whose ``flat`` weights these are; they are copied."""
        shapes = Network.shapes(side)
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        return Network(*[part.reshape(shape).astype(np.float32) for part, shape in zip(np.split(flat, ends[:-1]), shapes)])

    @property
    def side(self) -> int:
        return len(self.second)

    def units(self, around: np.ndarray) -> np.ndarray:
        total = self.hidden + np.take(self.context[0], around[:, 0], axis=0)
        for k in range(1, len(SIDES)):
            total += np.take(self.context[k], around[:, k], axis=0)
        return np.tanh(total, out=total)

    def levels(self, target: np.ndarray) -> Iterator[tuple]:
        """Per level: weights, bias, the first row that has a choice there, and every such row's node and choice.

        ``target`` is in ascending order, so the rows of a node lie together.
        """
        direct = int(np.searchsorted(target, DIRECT))
        rest = target[direct:] - DIRECT
        group = rest // self.side
        top = group // self.side
        yield self.first, self.first_bias, 0, np.zeros_like(target), np.concatenate([target[:direct], top + DIRECT])
        yield self.second, self.second_bias, direct, top, group - top * self.side
        yield self.third, self.third_bias, direct, group, rest - group * self.side

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target id given the ids around it."""
        order = ascending(target, len(self.context[0]))
        units, target = self.units(np.take(around, order, axis=0)), target[order]
        found = np.zeros(len(target), np.float32)
        for weights, bias, start, node, choice in self.levels(target):
            scores = _scores(units[start:], weights, bias, node, _spans(node))
            found[start:] += _log_softmax_at(scores, choice, _largest(weights, bias))
        out = np.empty_like(found)
        out[order] = found
        return out

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch."""
        order = ascending(target, len(self.context[0]))
        around, target = np.take(around, order, axis=0), target[order]
        units = self.units(around)
        back = np.zeros_like(units)
        for weights, bias, start, node, choice in self.levels(target):
            spans, here, passed = _spans(node), units[start:], back[start:]
            error = _softmax_error(_scores(here, weights, bias, node, spans), choice, _largest(weights, bias))
            for n, rows in spans:
                part, own = error[rows], weights[n]
                passed[rows] += part @ own.T
                part *= OUTPUT_RATE * rate / (len(part) + 8)
                own -= here[rows].T @ part
            if spans:
                bias[[n for n, _ in spans]] -= np.add.reduceat(error, [rows.start for _, rows in spans], axis=0)
        back *= rate * (1 - units * units)
        self.hidden -= OUTPUT_RATE / len(target) * back.sum(axis=0)
        # numpy adds at repeated places fast in one dimension only, and two numbers at a time if they pass as a complex one.
        flat, change = self.context.reshape(-1).view(np.complex64), back.ravel().view(np.complex64)
        for k in range(len(SIDES)):
            first = (around[:, k] + k * self.context.shape[1]) * (HIDDEN // 2)
            np.subtract.at(flat, (first[:, None] + np.arange(HIDDEN // 2)).ravel(), change)


def ascending(target: np.ndarray, size: int) -> np.ndarray:
    """The order that sorts ``target``, ids below ``size``."""
    return np.argsort(target.astype(np.min_scalar_type(size)), kind="stable")  # 16 bits sort much faster


def _spans(node: np.ndarray) -> list[tuple[int, slice]]:
    """(node, its rows) for every run of equal numbers."""
    if not len(node):
        return []
    starts = np.concatenate([[0], np.flatnonzero(node[1:] != node[:-1]) + 1])
    ends = [*starts[1:].tolist(), len(node)]
    return [(n, slice(a, b)) for n, a, b in zip(node[starts].tolist(), starts.tolist(), ends)]


def _scores(units: np.ndarray, weights: np.ndarray, bias: np.ndarray, node: np.ndarray, spans: list[tuple[int, slice]]) -> np.ndarray:
    """The scores of every choice that a row's node offers."""
    scores = np.empty((len(node), bias.shape[1]), np.float32)
    for n, rows in spans:
        np.matmul(units[rows], weights[n], out=scores[rows])
    scores += np.take(bias, node, axis=0)
    return scores


def _largest(weights: np.ndarray, bias: np.ndarray) -> float:
    """A bound of all scores that these output weights can give, as hidden units lie between -1 and 1."""
    return float((np.abs(weights).sum(axis=-2) + np.abs(bias)).max())


def _exponentials(logits: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of ``logits``, in their place, and the sum of every row.

    Only scores that could leave the range of 32-bit numbers are shifted by
    their row's maximum first, which costs more than all the rest.
    """
    if not largest < SAFE_SCORE:
        logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], logits.dtype)


def _log_softmax_at(logits: np.ndarray, at: np.ndarray, largest: float) -> np.ndarray:
    rows = np.arange(len(at))
    if not largest < SAFE_SCORE:
        logits -= logits.max(axis=1, keepdims=True)
        largest = 0.0
    chosen = logits[rows, at]
    return chosen - np.log(_exponentials(logits, largest)[1])


def _softmax_error(logits: np.ndarray, at: np.ndarray, largest: float) -> np.ndarray:
    shares, total = _exponentials(logits, largest)
    shares *= (1 / total)[:, None]
    shares[np.arange(len(at)), at] -= 1
    return shares


def starting_network(counts: np.ndarray, side: int) -> Network:
    """A network that gives every id its share of ``counts``, whatever is around it."""
    shapes = Network.shapes(side)
    share = np.maximum(counts, 1e-3) / max(counts.sum(), 1.0)
    third = share[DIRECT:].reshape(side * side, side)
    second = third.sum(axis=1).reshape(side, side)
    first = np.concatenate([share[:DIRECT], second.sum(axis=1)])[None]
    context = np.random.default_rng(5).normal(scale=0.1, size=shapes[0])
    biases = [np.log(level / level.sum(axis=1, keepdims=True)) for level in (first, second, third)]
    choices = [part for shape, bias in zip(shapes[2::2], biases) for part in (np.zeros(shape), bias)]
    return Network(*[p.astype(np.float32) for p in (context, np.zeros(HIDDEN), *choices)])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often every lower-case word occurs in ``docs``; a word is a run without ASCII white space."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((text or "").encode().lower().split())
                if len(counts) > HELD_WORDS:
                    yield pd.DataFrame({"word": counts.keys(), "n": counts.values()})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_tokens(counts: DataFrame, size: int) -> list[bytes]:
    """Up to ``size`` tokens: the commonest words, frequent beginnings and endings of the others, and all single bytes.

    A space stands for the end of a word.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(size * 3 // 4).collect()
    words = [bytes(r["word"]) + b" " for r in top]
    pieces = []
    if len(top) == size * 3 // 4:
        n, word = F.lit(top[-1]["n"]), F.lit(bytes(top[-1]["word"]))
        others = counts.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > word))
        ended, length = F.concat("word", F.lit(b" ")), F.length("word") + 1
        ends = [F.when(length >= k, part) for k in PIECE_BYTES for part in (F.substring(ended, 1, k), F.substring(ended, -k, k))]
        found = others.select("n", F.explode(F.array(*ends)).alias("piece")).where("piece IS NOT NULL").groupBy("piece").agg(F.sum("n").alias("n"))
        saved = F.col("n") * (F.length("piece") - 1)
        pieces = [bytes(r["piece"]) for r in found.orderBy(saved.desc(), "piece").limit(size - len(top) - 256).collect()]
    return list(dict.fromkeys([*words, *pieces, *(bytes([b]) for b in range(256))]))


class Speller(dict):
    """The ids of any word, as bytes: its own token, or else the longest tokens that fit, from its beginning on."""

    def __init__(self, tokens: list[bytes], kind: np.dtype):
        super().__init__()
        self.ids = {t: np.array([i], kind).tobytes() for i, t in enumerate(tokens, EDGE + 1)}

    def __missing__(self, word: bytes) -> bytes:
        left = word + b" "
        found = self.ids.get(left)
        if found is None:
            parts, at = [], 0
            while at < len(left):
                for k in range(PIECE_BYTES[-1], 0, -1):
                    part = self.ids.get(left[at:at + k])
                    if part is not None:
                        break
                parts.append(part)
                at = min(at + k, len(left))
            found = b"".join(parts)
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = found
        return found


def encode(docs: DataFrame, tokens: list[bytes], kind: np.dtype) -> DataFrame:
    """(doc_id, n_words, ids): the token ids of every text, as numbers of type ``kind``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Speller(shared.value, kind)
        for batch in batches:
            texts = [(text or "").encode().lower().split() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": [len(t) for t in texts],
                                "ids": [b"".join(map(known.__getitem__, t)) for t in texts]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, n_words long, ids binary")


def count_ids(encoded: DataFrame, size: int, kind: np.dtype) -> np.ndarray:
    """How often each of ``size`` ids occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                np.add.at(total, np.frombuffer(ids, kind), 1)
        there = np.flatnonzero(total)
        yield pd.DataFrame({"id": there, "n": total[there]})

    counts = np.zeros(size)
    for r in encoded.select("ids").mapInPandas(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    return counts


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids with edges between the texts, the places of the tokens among them, and each token's number in its text."""
    edge = np.full(2, EDGE, texts[0].dtype)
    ids = np.concatenate([edge, *[part for t in texts for part in (t, edge)]])
    places = np.flatnonzero(ids != EDGE)
    lengths = np.array([len(t) for t in texts])
    return ids, places, places - np.repeat(np.cumsum(lengths + 2) - lengths, lengths)


def _windows(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids around every place, and those at it."""
    return ids[places[:, None] + np.array(SIDES)].astype(np.intp), ids[places].astype(np.intp)


def train(encoded: DataFrame, network: Network, tokens: int, kind: np.dtype, rounds: int = 2, rate: float = 0.1) -> Network:
    """Learn from every token once, a part of each document's in each round; tasks' weights are averaged after each."""
    side = network.side
    rows = encoded.select("ids").coalesce(max(1, math.ceil(tokens / (TRAINER_SHARE * side ** 3))))
    context = encoded.sparkSession.sparkContext
    for turn in range(rounds):
        start = context.broadcast(network.flat())

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = Network.of(start.value, side)
            rng, seen = np.random.default_rng(turn), 0
            for batch in batches:
                for at in range(0, len(batch), TEXTS):
                    ids, places, numbers = _padded([np.frombuffer(b, kind) for b in batch["ids"].iloc[at:at + TEXTS]])
                    places = rng.permutation(places[numbers % rounds == turn])
                    for a in range(0, len(places), BATCH):
                        own.learn(*_windows(ids, places[a:a + BATCH]), rate / (1 + turn))
                    seen += len(places)
            flat = own.flat()
            cuts = range(0, len(flat), SLICE)
            yield pd.DataFrame({"part": np.arange(len(cuts)), "seen": seen, "weights": [flat[c:c + SLICE].tobytes() for c in cuts]})

        def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, list] = {}
            for batch in batches:
                for part, seen, weights in batch.itertuples(index=False):
                    total = sums.setdefault(part, [0, 0.0])
                    total[0] += seen
                    total[1] = total[1] + np.frombuffer(weights, np.float32).astype(float) * seen
            yield pd.DataFrame([(p, s, np.asarray(w / max(s, 1), np.float32).tobytes()) for p, (s, w) in sums.items()],
                               columns=["part", "seen", "weights"])

        schema = "part int, seen long, weights binary"
        parts = rows.mapInPandas(run, schema).repartition("part").mapInPandas(average, schema).orderBy("part").collect()
        if parts and parts[0]["seen"]:
            network = Network.of(np.frombuffer(b"".join(p["weights"] for p in parts), np.float32), side)
    return network


def score(encoded: DataFrame, network: Network, kind: np.dtype) -> DataFrame:
    """(doc_id, n_words, log_probability) of every encoded document."""
    shared, side = encoded.sparkSession.sparkContext.broadcast(network.flat()), network.side

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = Network.of(shared.value, side)
        for whole in batches:
            for at in range(0, len(whole), TEXTS):
                batch = whole.iloc[at:at + TEXTS]
                texts = [np.frombuffer(b, kind) for b in batch["ids"]]
                ids, places, _ = _padded(texts)
                each = np.zeros(len(places))
                for a in range(0, len(places), SCORE_TOKENS):
                    each[a:a + SCORE_TOKENS] = net.log_probabilities(*_windows(ids, places[a:a + SCORE_TOKENS]))
                sums = np.bincount(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), weights=each, minlength=len(texts))
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": batch["n_words"], "log_probability": sums})

    return encoded.mapInPandas(run, "doc_id long, n_words long, log_probability double")


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_probability, per_word) of every row of ``docs`` (doc_id, text).

    ``per_word`` is the mean log-probability of a word; it is NULL for texts
    without words, whose log-probability is 0. NULL texts count as empty.
    Repeated rows give repeated results.
    """
    counts = keep(count_words(docs), "word-counts")
    words = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    side = max(LEAST_SIDE, math.ceil(words ** (1 / 6)))
    size = DIRECT + side ** 3
    kind = np.min_scalar_type(size)
    encoded = keep(encode(docs, choose_tokens(counts, size - 1), kind), "encoded-documents")
    known = count_ids(encoded, size, kind)
    scored = score(encoded, train(encoded, starting_network(known, side), int(known.sum()), kind), kind)
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood(table(spark, root, "documents"))
