"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path

# A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)


def word_count(text: Column) -> Column:
    """Number of words of a text column; NULL counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    The written table survives the loss of executors, cuts the lineage, and
    gives later joins a plain scan whose skewed keys Spark can split.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_start(df: DataFrame, group: Sequence[str], slice_of: Column, order: Sequence[Column],
                  amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows of the same group.

    ``slice_of`` cuts a group into slices whose numbers follow ``order``, so a
    group of any size is summed in two steps: rows within their slice, and
    slice totals within their group. ``df`` must give the same rows each time
    it is read.
    """
    sliced = df.withColumn("_slice", slice_of)
    totals = sliced.groupBy(*group, "_slice").agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = sliced.withColumn("_inside", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    matched = rows.join(starts, [*same, F.col("_slice") == F.col("_s")])
    return matched.withColumn(name, (F.col("_before") + F.col("_inside")).cast("long")).select(*df.columns, name)


def with_text(rows: DataFrame, row: str, text: Column) -> DataFrame:
    """The columns packed in struct ``row`` with ``text`` replaced, and ``n_chars`` kept true to it if there is one."""
    names = rows.schema[row].dataType.names
    new = rows.withColumn("_text", text)
    return new.select(*[
        F.col("_text").alias(n) if n == "text"
        else F.length("_text").cast(rows.schema[row].dataType[n].dataType).alias(n) if n == "n_chars"
        else F.col(row).getField(n).alias(n) for n in names])


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python process, so tasks can share what is costly to build."""
    return vars(sys.modules.setdefault("quarry_worker_cache", ModuleType("quarry_worker_cache")))
