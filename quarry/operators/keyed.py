"""Keyed current-state tables: pick the latest row per key and merge batches.

The latest row per key is a ``max`` over a struct whose leading fields are
the ordering columns. That is an ordinary aggregate with a partial step in
every map task, so a key holding a large share of the rows is reduced before
the shuffle, and merging is commutative, associative and idempotent: batches
can arrive in any order, split any way, or twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key`` (a column or a list of columns): the row greatest
    in ``order`` (NULL is smallest).

    Rows equal in ``order`` are told apart by their remaining columns, so the
    choice is deterministic whatever the input partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f"`{c}`") for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in rest])


class KeyedTable:
    """A table keyed by ``key`` whose readers see the latest row per key.

    Every merged batch is reduced to its latest rows and appended as Parquet
    files of its own folder under ``path``; reading picks the latest row per
    key over all batches. So a merge costs as much as its batch, writers never
    wait for each other, and a batch written twice changes nothing.
    :meth:`compact` writes the current state as one table, for readers of a
    store with very many batches.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | Sequence[str], order: Sequence[Column]):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, list(order)

    def merge(self, batch: DataFrame) -> None:
        """Add the rows of ``batch``; later ones replace earlier ones of their key."""
        latest_per_key(batch, self.key, self.order).write.parquet(f"{self.path}/batch-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """The latest row of every key."""
        rows = self.spark.read.option("recursiveFileLookup", True).parquet(self.path)
        return latest_per_key(rows, self.key, self.order)

    def compact(self, path: str) -> KeyedTable:
        """Write the current state to the new folder ``path`` as a keyed table of one batch."""
        smaller = KeyedTable(self.spark, path, self.key, self.order)
        smaller.merge(self.read())
        return smaller
