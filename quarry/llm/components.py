"""Connected components of a graph stored as a table of links.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014): every node's larger
neighbours, then its smaller ones, are linked to the least node it knows. The
number of links never grows, and the links end as one star per component.
Least neighbours come from an aggregate with a map-side step and are written
before they are joined, so a node with very many links is split by adaptive
execution instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import keep


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Link every ``v`` of the pairs (u, v), and u itself, to u's least node."""
    joined = pairs.join(keep(least, "least"), "u")
    return joined.select(F.inline(F.array(
        F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
        F.struct(F.col("u").alias("a"), F.col("m").alias("b"))))).where("a > b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b, both long).

    ``component`` is the least node reachable. Links to itself and repeated
    links are ignored; a node without any other link is not listed.
    """
    current = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = _signature(current)
    while before[0]:
        both = current.select(F.inline(F.array(
            F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
            F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
        large = keep(_star(both.where("v > u"), both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))), "large-star")
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        current = keep(_star(down, down.groupBy("u").agg(F.min("v").alias("m"))), "small-star")
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
