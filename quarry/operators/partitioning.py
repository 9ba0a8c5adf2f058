"""Partitioning helpers for CPU-heavy stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str) -> DataFrame:
    """Split the rows of a CPU-heavy stage by the hash of ``key``, a column with many values.

    Files may hold any number of rows, so model fitting or page parsing could
    otherwise land in a few tasks. The number of parts is the session's
    ``spark.sql.shuffle.partitions``; which rows lie together depends on the
    key alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
