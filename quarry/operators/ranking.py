"""Ordering operators: global positions, top-k and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in a total order.

    A window ordered over the whole table would run in one task. Instead the
    rows are range-partitioned and sorted once, and each row's
    ``monotonically_increasing_id`` tells its partition (upper bits) and its
    place there (lower 33 bits). A prefix sum over the (few) per-partition
    counts gives the offsets. The sorted table is checkpointed so both passes
    see the same numbers. ``order`` must be a total order for the result to be
    unique.
    """
    work_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    sorted_df = numbered.withColumn("_pid", F.shiftright("_at", 33))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition of the sorted table: bounded by the partition count.
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).cast("int"))
        .drop("_pid", "_at", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based rank (a limit-then-rank plan)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in ``order``, with their rank in the group.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group is cut to ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
