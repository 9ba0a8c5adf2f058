"""Scanning a history of texts for secrets, each distinct text once.

Every version of a text is addressed by its SHA-256, a blob. A ledger on
shared storage records which rules have scanned which blobs and what they
found. A scan reads only blobs that some rule has not seen yet, applies only
those rules, adds to the ledger, and joins the findings back to every path
that holds the blob. A copied or unchanged text costs one hash, and a changed
rule gets a new version number and is applied to all blobs again.

All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.session import fresh_path, table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what matches ``pattern`` with at least ``least`` characters in ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
RULES = [
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    # A scheme starts where its run of characters does and is never retried, so long unbroken texts take linear time.
    Rule("url_password", r"(?<![a-z0-9+.-])[a-z][a-z0-9+.-]*+://[^\s/:@]+:[^\s/:@]+@", version=2),
]


def blob_of(text: Column) -> Column:
    """SHA-256 of a text, NULL counting as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def rule_spans(texts: DataFrame, rule: Rule) -> DataFrame:
    """(blob, kind, start, end) of every match in ``texts`` (blob, text): code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = texts.where(F.col("text").rlike(rule.pattern)).select("blob", F.posexplode(F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))).alias("at", "match"))
    upto = Window.partitionBy("blob").orderBy("at")
    end = F.sum(F.length("match.gap") + F.coalesce(F.length("match.all"), F.lit(0))).over(upto)
    ends = found.select("blob", "match", end.alias("end")).where(F.length("match.value") >= rule.least)
    return ends.select("blob", F.lit(rule.kind).alias("kind"), (F.col("end") - F.length("match.all")).alias("start"), "end")


def scan(versions: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """Scan what ``ledger`` has not seen and return (doc_id, blob, findings) of every row of ``versions``.

    ``versions`` holds (doc_id, text); ``findings`` is an array of (start, rank,
    kind, end), sorted, rank being the rule's place in ``rules``; it is empty
    where nothing was found. NULL texts count as empty.
    """
    spark = versions.sparkSession
    names = F.array(*[F.lit(r.name) for r in rules])
    paths = keep(versions.select("doc_id", blob_of(F.col("text")).alias("blob")), "blob-paths")
    scanned = _read(spark, f"{ledger}/scans", "blob string, rules array<string>")
    seen = scanned.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    blobs = paths.groupBy("blob").agg(F.min("doc_id").alias("_one"))
    unseen = keep(blobs.join(seen, "blob", "left").select(
        F.col("blob").alias("_blob"), "_one", F.array_except(names, F.coalesce("seen", F.expr("array()"))).alias("rules"))
        .where("size(rules) > 0"), "unseen-blobs")

    # One path of each unseen blob supplies the text.
    same = F.col("doc_id").eqNullSafe(F.col("_one")) & (blob_of(F.col("text")) == F.col("_blob"))
    any_match = F.lit(False)
    for rule in rules:
        # A CASE stays above the join; as a plain AND the pattern would be tried on texts already scanned.
        any_match = any_match | F.when(F.array_contains("rules", rule.name), F.col("text").rlike(rule.pattern)).otherwise(False)
    matching = keep(versions.select("doc_id", "text").join(unseen.hint("shuffle_hash"), same).where(any_match)
                    .select(F.col("_blob").alias("blob"), "text", "rules").dropDuplicates(["blob"]), "matching-blobs")
    new = None
    for rule in rules:
        spans = rule_spans(matching.where(F.array_contains("rules", rule.name)), rule).withColumn("rule", F.lit(rule.name))
        new = spans if new is None else new.unionByName(spans)
    new.write.mode("append").parquet(f"{ledger}/findings")
    # Written last: if a run fails before this, its blobs are scanned again.
    unseen.select(F.col("_blob").alias("blob"), "rules").write.mode("append").parquet(f"{ledger}/scans")

    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    known = _read(spark, f"{ledger}/findings", "blob string, kind string, start long, end long, rule string")
    by_blob = keep(known.where(F.col("rule").isin([r.name for r in rules])).groupBy("blob").agg(F.array_sort(F.collect_set(
        F.struct("start", F.element_at(rank, F.col("rule")).alias("rank"), "kind", "end"))).alias("findings")), "blob-findings")
    return paths.join(by_blob, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", F.array().cast(by_blob.schema["findings"].dataType)).alias("findings"))


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind, and where they are.

    ``spans`` lists kind:start:end of all findings in code points, end
    exclusive; ``base_sha256`` is the SHA-256 of that list for assigned
    secrets, access keys and long hexadecimal strings alone.
    """
    found = scan(table(spark, root, "documents"), fresh_path(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[_count(r.kind) for r in BASE_RULES], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"), "blob")
