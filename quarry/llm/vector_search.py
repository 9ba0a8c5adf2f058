"""Approximate nearest neighbours by inner product, on one small-world graph per shard.

Distinct vectors are dealt over shards by length, and by hash among those of
similar length. One task per shard builds a
hierarchical navigable small-world graph (Malkov and Yashunin, 2016), held as
flat arrays of neighbour numbers, and then streams the queries past it. The
best rows of all shards are merged per query.

Inner products do not obey the triangle inequality, so vectors are scaled by
the largest norm of their shard and get one more component that brings each to
length 1; then the largest inner product is also the smallest angle. As norms
in a shard differ by a factor of four at most, a few very long vectors do not
make the others look alike. Reported scores are
inner products of the original vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.operators.ranking import top_k_per_group
from quarry.session import table


class SmallWorld:
    """A navigable graph over unit vectors; node numbers are row numbers of ``vectors``."""

    def __init__(self, vectors: np.ndarray, links: int = 12, breadth: int = 80, seed: int = 3):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        count = len(vectors)
        self.links, self.breadth = links, breadth
        draws = np.random.default_rng(seed).uniform(1e-12, 1, count)
        self.levels = (-np.log(draws) / math.log(links)).astype(int)
        top = int(self.levels.max(initial=0))
        # Layer 0 has twice the links; -1 marks a free place.
        self.neighbours = [np.full((count, links * (1 if layer else 2)), -1, np.int32) for layer in range(top + 1)]
        self.degrees = [np.zeros(count, np.int32) for _ in range(top + 1)]
        self.seen, self.turn = np.zeros(count, np.int64), 0
        self.entry, self.height = 0, int(self.levels[0]) if count else 0
        for node in range(1, count):
            self._insert(node)

    def _near(self, query: np.ndarray, start: int, breadth: int, layer: int) -> list[tuple[float, int]]:
        """Up to ``breadth`` (similarity, node) found from ``start``, in no order."""
        self.turn += 1
        seen, turn, neighbours, degrees = self.seen, self.turn, self.neighbours[layer], self.degrees[layer]
        first = float(self.vectors[start] @ query)
        seen[start] = turn
        best, open_ = [(first, start)], [(-first, start)]
        while open_:
            near, node = heappop(open_)
            if -near < best[0][0] and len(best) >= breadth:
                break
            around = neighbours[node, :degrees[node]]
            around = around[seen[around] != turn]
            if not len(around):
                continue
            seen[around] = turn
            for s, i in zip((self.vectors[around] @ query).tolist(), around.tolist()):
                if len(best) < breadth:
                    heappush(best, (s, i))
                    heappush(open_, (-s, i))
                elif s > best[0][0]:
                    heapreplace(best, (s, i))
                    heappush(open_, (-s, i))
        return best

    def _choose(self, similar: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` nodes, nearest first, passing over those closer to a chosen node than to the centre."""
        order = np.argsort(-similar, kind="stable")
        similar, nodes = similar[order], nodes[order]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        free, chosen = np.ones(len(nodes), bool), []
        for i in range(len(nodes)):
            if free[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                free &= between[i] <= similar
        if len(chosen) < most:  # fill up with the nearest that were passed over
            chosen += [i for i in range(len(nodes)) if i not in set(chosen)][:most - len(chosen)]
        return nodes[chosen]

    def _insert(self, node: int) -> None:
        query, level, start = self.vectors[node], int(self.levels[node]), self.entry
        for layer in range(self.height, level, -1):
            start = max(self._near(query, start, 1, layer))[1]
        for layer in range(min(level, self.height), -1, -1):
            found = self._near(query, start, self.breadth, layer)
            start = max(found)[1]
            similar, nodes = np.array([s for s, _ in found], np.float32), np.array([i for _, i in found], np.int32)
            own = self._choose(similar, nodes, self.links)
            neighbours, degrees = self.neighbours[layer], self.degrees[layer]
            neighbours[node, :len(own)], degrees[node] = own, len(own)
            for other in own.tolist():
                there = degrees[other]
                if there < neighbours.shape[1]:
                    neighbours[other, there] = node
                    degrees[other] = there + 1
                else:
                    nodes = np.append(neighbours[other], np.int32(node))
                    kept = self._choose(self.vectors[nodes] @ self.vectors[other], nodes, neighbours.shape[1] - self.links // 2)
                    neighbours[other, :len(kept)], degrees[other] = kept, len(kept)
        if level > self.height:
            self.entry, self.height = node, level

    def search(self, query: np.ndarray, breadth: int) -> np.ndarray:
        """About the ``breadth`` nodes nearest to a unit vector, in no order."""
        if len(self.vectors) <= breadth:
            return np.arange(len(self.vectors))
        start = self.entry
        for layer in range(self.height, 0, -1):
            start = max(self._near(query, start, 1, layer))[1]
        return np.array([i for _, i in self._near(query, start, breadth, 0)])


def usable(vector: Column) -> Column:
    """True for vectors that can take part: not NULL, zero or empty, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _searcher(most: int, breadth: int):
    """Reads each shard's vectors first, then its queries, and yields every query's best rows."""

    def unit(rows: pd.Series, fill: bool) -> np.ndarray:
        own = np.stack(rows.to_numpy()).astype(float)
        norms = np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-300)
        scaled = own / (norms.max() if fill else norms)
        last = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1))) if fill else np.zeros(len(scaled))
        return np.column_stack([scaled, last]).astype(np.float32)

    def answers(graph: SmallWorld, vectors: np.ndarray, copies: list, queries: pd.DataFrame) -> pd.DataFrame:
        found, least = [], np.array([c[0] for c in copies], np.int64)
        for query_id, own, vector in zip(queries["query_id"], queries["vector"], unit(queries["vector"], fill=False)):
            nodes = graph.search(vector, breadth)
            scores = vectors[nodes] @ np.asarray(own, float)
            rows = []
            for i in np.lexsort((least[nodes], -scores))[:most + 1].tolist():
                rows += [(-scores[i], int(c)) for c in copies[nodes[i]] if c != query_id]
            rows.sort()
            found += [(query_id, i, -s) for s, i in rows[:most]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, graph, vectors, copies = None, [], None, None, []
        for batch in batches:
            for key, part in batch.groupby(["shard", "replica"], sort=False):
                if key != shard:
                    shard, held, graph = key, [], None
                stored, queries = part[part["query_id"].isna()], part[part["query_id"].notna()]
                if len(stored):
                    held.append(stored)
                if len(queries) and held:
                    if graph is None:
                        stored = pd.concat(held)
                        graph = SmallWorld(unit(stored["vector"], fill=True))
                        vectors, copies = np.stack(stored["vector"].to_numpy()).astype(float), stored["copies"].tolist()
                    yield answers(graph, vectors, copies, queries.astype({"query_id": "int64"}))

    return run


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20, breadth: int = 100, shard_rows: int = 5000,
            replica_queries: int = 200_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``most`` rows of ``vectors`` nearest to each of ``queries``.

    Both hold (vec_id, embedding), all of one dimension. A row is never its own
    neighbour. Ties go to the smaller vec_id. Unusable vectors (see ``usable``)
    neither ask nor answer; rows without a vec_id are left out, repeated rows
    count once. ``breadth`` is how many candidates a shard's search keeps; more
    finds more of the true neighbours and takes longer. Beyond
    ``replica_queries`` queries a shard is served by several tasks.
    """
    def ready(rows: DataFrame) -> DataFrame:
        known = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return known.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))

    # Of equal vectors only the smallest ids can be among the nearest, one more than asked as one may be the query.
    copies = top_k_per_group(ready(vectors).distinct(), ["vector"], [F.col("vec_id")], most + 1)
    distinct = keep(copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("copies")), "distinct-vectors")
    asked = keep(ready(queries).dropDuplicates(["vec_id"]), "vector-queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # Bands of norms from half to twice a power of four; norms about 1, the most usual, share one.
    band = F.round(F.log2(F.greatest(norm, F.lit(1e-300))) / 2).cast("int")
    shards, dealt_to = 0, F.lit(0)
    banded = distinct.withColumn("band", band)
    for r in banded.groupBy("band").count().orderBy("band").collect():
        own = math.ceil(r["count"] / shard_rows)
        dealt_to = F.when(F.col("band") == r["band"], F.pmod(F.xxhash64("vector"), F.lit(own)) + shards).otherwise(dealt_to)
        shards += own
    shards, replicas = max(1, shards), max(1, math.ceil(asked.count() / replica_queries))

    def numbers(end: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(end - 1)))

    stored = banded.select(dealt_to.cast("int").alias("shard"), numbers(replicas).alias("replica"),
                             F.lit(None).cast("long").alias("query_id"), "vector", "copies")
    served = asked.select(numbers(shards).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(replicas)).cast("int").alias("replica"),
                          F.col("vec_id").alias("query_id"), "vector", F.lit(None).cast("array<long>").alias("copies"))
    dealt = stored.unionByName(served).repartition(shards * replicas, "shard", "replica").sortWithinPartitions(
        "shard", "replica", F.col("query_id").asc_nulls_first(), F.get("copies", F.lit(0)))
    found = dealt.mapInPandas(_searcher(most, breadth), "query_id long, vec_id long, score double")
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], most)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every row whose vec_id is divisible by 20."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), most=20)
