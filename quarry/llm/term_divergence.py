"""Audit of how far the wording of document sources diverges within each language.

Every source gets smoothed term shares over its language's common terms, in
whole billionths. Two results follow: the distance of every two sources of a
language, and for every source the terms that it uses most above the
language's own share.

The second result is a top-k report found by a dominance skyband (Papadias
and others, "Progressive skyline computation in database systems", 2005). A
term's excess grows with its count in the source and falls with its count in
the language, and equal ones rank by name. So a term that k others beat in
count, language count and name at once can't be among the first k. Each
partition drops such terms before any share is known; what is left is merged
per source and ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.session import table

# Terms are runs of ASCII letters and characters beyond ASCII; only A-Z change to lower case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
ENTRIES_HELD = 500_000
ROWS_COMPARED = 256

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n
  FROM groups g JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) c
    ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
sized AS (
  SELECT *, sum(n) OVER (PARTITION BY lang, source) AS total, sum(lang_n) OVER (PARTITION BY lang, source) AS lang_total,
         count(*) OVER (PARTITION BY lang, source) AS v FROM counts),
shares AS (
  SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // (total + 5 * v) AS p,
         1 + 1000000000::HUGEINT * (lang_n + 5) // (lang_total + 5 * v) AS q FROM sized),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source AS one, y.source AS other, sum(abs(x.p - y.p)) AS value
             FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) d
    ON d.lang = a.lang AND d.one = a.source AND d.other = b.source),
listed AS (
  SELECT * FROM pairs UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM listed)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term and documents that hold it, by language and source.

    Each language and source also has one row with a NULL term, even if its
    documents hold no terms. Every task counts its documents before anything
    is shuffled, so a source with most documents sends a row per term and task.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                n, held = found.setdefault((lang, source), (Counter(), Counter()))
                terms = text.encode().translate(TERM_BYTES).split()
                n.update(terms)
                held.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > ENTRIES_HELD:
                yield from rows(found)
                found = {}
        yield from rows(found)

    def rows(found: dict) -> Iterator[pd.DataFrame]:
        for (lang, source), (n, held) in found.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": [None, *(t.decode() for t in n)],
                                "n": [0, *n.values()], "docs": [0, *(held[t] for t in n)]})

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = filled.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows of one source that fewer than ``k`` others dominate."""
    rows = rows.sort_values(["n", "lang_n", "term"], ascending=[False, True, True], ignore_index=True)
    lang_n, name = rows["lang_n"].to_numpy(), rows["term"].rank(method="first").to_numpy(np.int32)
    kept = np.empty(0, np.int64)
    for at in range(0, len(rows), ROWS_COMPARED):
        # All that dominate a row come before it, and k of them are kept if there are k at all.
        block = np.arange(at, min(at + ROWS_COMPARED, len(rows)))
        rivals = np.concatenate((kept, block))
        beats = (lang_n[rivals] <= lang_n[block, None]) & (name[rivals] < name[block, None]) & (rivals < block[:, None])
        kept = np.concatenate((kept, block[np.count_nonzero(beats, axis=1) < k]))
    return rows.iloc[kept]


def skyband(counts: DataFrame, k: int) -> DataFrame:
    """Terms (lang, source, term, n, lang_n) that may be among a source's ``k`` most overused ones.

    Partitions are thinned where they lie, then again per source. Both steps
    hold the terms kept so far and about as many new ones.
    """

    def thinned(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts, ignore_index=True)
        return pd.concat([_skyband(part, k) for _, part in rows.groupby(["lang", "source"])], ignore_index=True)

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, new = [], []
        for batch in batches:
            if len(batch):
                new.append(batch)
            # Waiting for as many new rows as are kept compares each row a few times at most.
            if sum(map(len, new)) > max(ENTRIES_HELD, sum(map(len, held))):
                held, new = [thinned(held + new)], []
        if held or new:
            yield thinned(held + new)

    columns = counts.select("lang", "source", "term", "n", "lang_n")
    local = columns.mapInPandas(thin, columns.schema)
    return local.repartition("lang", "source").mapInPandas(thin, columns.schema)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (n + 5) / (total + 5 terms)), in decimals that can't overflow; NULL without terms."""
    whole = F.lit(10**9).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    below = F.nullif((total + 5 * terms).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.call_function("floor", (whole - whole % below) / below).cast("long") + 1


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed share differences of every two sources of a language.

    A source has the same share for every term it lacks. So the sum starts
    from that share's difference over all terms, is corrected per source for
    the terms it holds (counted by share, as many are equal), and per pair for
    the terms that both hold. Only terms that occur are joined.
    """
    one, other = groups.alias("g"), groups.alias("h")
    pairs = one.join(other, (F.col("g.lang") == F.col("h.lang")) & (F.col("g.source") != F.col("h.source"))).select(
        F.col("g.lang").alias("lang"), F.col("g.source").alias("source"), F.col("h.source").alias("item"),
        F.col("g.none").alias("g0"), F.col("h.none").alias("h0"), F.col("g.terms").alias("terms"))
    equal = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    single = pairs.join(equal, ["lang", "source"]).groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * (F.abs(F.col("p") - F.col("h0")) - F.abs(F.col("g0") - F.col("h0")))).alias("value"))
    x, y = shares.alias("x"), shares.alias("y")
    p, q, p0, q0 = F.col("x.p"), F.col("y.p"), F.col("x.none"), F.col("y.none")
    both = x.join(y, (F.col("x.lang") == F.col("y.lang")) & (F.col("x.term") == F.col("y.term"))
                  & (F.col("x.source") < F.col("y.source"))).groupBy(
        F.col("x.lang").alias("lang"), F.col("x.source").alias("source"), F.col("y.source").alias("item")).agg(
        F.sum(F.abs(p - q) - F.abs(p - q0) - F.abs(p0 - q) + F.abs(p0 - q0)).alias("value"))

    def turned(df: DataFrame) -> DataFrame:
        return df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    base = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * F.abs(F.col("g0") - F.col("h0")), F.lit(0)).alias("value"))
    parts = base.unionByName(single).unionByName(turned(single)).unionByName(both).unionByName(turned(both))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of ``docs`` (text, lang, source) differ in wording.

    Part 'pair' ranks the other sources of the language by distance. Part
    'term' ranks the ``top`` terms that the source uses above the language's
    share, with the excess. Only terms in at least ``min_docs`` documents of a
    language count. Ranks run from 1 by falling value, equal ones by name.

    NULL languages, sources and texts count as empty strings. Every row is a
    document of its own, repeated rows too. A language without common terms
    gives distances of 0; an empty table gives an empty result.
    """
    counts = keep(term_counts(docs), "term-counts")
    by_term = Window.partitionBy("lang", "term")
    common = keep(counts.where("term IS NOT NULL").withColumn("lang_n", F.sum("n").over(by_term))
                  .withColumn("held", F.sum("docs").over(by_term)).where(F.col("held") >= min_docs)
                  .select("lang", "source", "term", "n", "lang_n"), "common-terms")
    langs = common.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = common.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = keep(counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_total", "terms")])
        .withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    shares = common.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    pairs = source_distances(groups, shares.select("lang", "source", "term", "p", "none"))
    above = skyband(common, top).join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (_share(F.col("n"), F.col("total"), F.col("terms"))
                                                        - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")).unionByName(
        above.where("value > 0").select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Wording of all document sources compared within their languages: distances, and the 50 most overused terms."""
    return divergence(table(spark, root, "documents"), min_docs=30, top=50)
