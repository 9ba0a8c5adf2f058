"""Jobs over stored JSON API responses: repositories per contributor,
library catalogue records, and validation of unusable responses.

Input: an ``api_responses`` table (response_id, endpoint, login, page, url,
status, fetched_at, body). Bodies are parsed with declared schemas
(``from_json``) after a strict, batched check that they are JSON at all.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.operators.relational import concat_pages, first_gap
from quarry.plans.crawl import listed_logins, ranking_logins
from quarry.session import fresh_path, table

REPOS_SCHEMA = "array<struct<id:bigint,name:string,fork:boolean,stargazers_count:bigint,language:string>>"
CATALOG_SCHEMA = (
    "struct<nhits:bigint,records:array<struct<datasetid:string,recordid:string,record_timestamp:string,"
    "fields:struct<nombre_de_reservations:bigint,auteur:string,titre:string,support:string,"
    "url_de_la_notice_en_opac:string,url_document_couverture:string>>>>"
)


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "api_responses")


def json_shape(body: Column) -> Column:
    """'array', 'records' (an object with a list of records) or 'other'; NULL if the text is not JSON.

    Spark's own JSON functions accept text after the value and reject repeated keys.
    """
    def refuse(constant: str):
        raise ValueError(constant)

    def shape_of(text: str | None) -> str | None:
        try:
            value = json.loads(text, parse_constant=refuse)
        except (TypeError, ValueError, RecursionError):
            return None
        if isinstance(value, list):
            return "array"
        return "records" if isinstance(value, dict) and isinstance(value.get("records"), list) else "other"

    def shapes(bodies: pd.Series) -> pd.Series:
        return pd.Series([shape_of(b) for b in bodies], dtype=object)

    return F.pandas_udf(shapes, "string")(body)


def repository_pages(responses: DataFrame) -> DataFrame:
    """Usable repository pages: (login, page, repos array).

    Successful 'repos' responses that hold a JSON array; the latest fetch of a page fetched twice;
    pages before the login's first empty page (all pages if none is empty).
    """
    ok = responses.where((F.col("endpoint") == "repos") & (F.col("status") == 200) & F.col("login").isNotNull()
                         & (json_shape(F.when((F.col("endpoint") == "repos") & (F.col("status") == 200), F.col("body"))) == "array"))
    latest = ok.groupBy("login", "page").agg(
        F.max_by("body", F.struct("fetched_at", "response_id")).alias("body"))
    parsed = latest.select("login", "page", F.from_json("body", REPOS_SCHEMA).alias("repos"))
    return concat_pages(parsed, "login", "page", "repos").select("login", "page", "repos")


def repositories(responses: DataFrame) -> DataFrame:
    """One row per repository of every login's usable pages."""
    pages = repository_pages(responses)
    return pages.select("login", "page", F.posexplode("repos").alias("position", "r")).select(
        "login", "page", F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("repo_id"), F.col("r.name").alias("name"),
        F.col("r.stargazers_count").alias("stargazers_count"), F.col("r.fork").alias("fork"),
        F.col("r.language").alias("language"),
    )


def star_stats(responses: DataFrame) -> DataFrame:
    """(login, n_repos, mean_stars) over usable pages, for logins with any."""
    return repositories(responses).groupBy("login").agg(
        F.count(F.lit(1)).alias("n_repos"), F.avg("stargazers_count").alias("mean_stars"))


def catalogue_records(responses: DataFrame) -> DataFrame:
    """One row per record of successful catalogue responses."""
    usable = (F.col("endpoint") == "catalog") & (F.col("status") == 200)
    ok = responses.where(usable & (json_shape(F.when(usable, F.col("body"))) == "records"))
    parsed = ok.select("response_id", F.from_json("body", CATALOG_SCHEMA).alias("b"))
    rec = parsed.select("response_id", F.posexplode("b.records").alias("position", "r"))
    return rec.select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.col("r.recordid").alias("recordid"), F.col("r.datasetid").alias("datasetid"),
        F.col("r.record_timestamp").alias("record_timestamp"),
        F.col("r.fields.nombre_de_reservations").alias("reservations"),
        F.col("r.fields.auteur").alias("author"), F.col("r.fields.titre").alias("title"),
        F.col("r.fields.support").alias("support"),
    )


def problem(shape: Column) -> Column:
    """Why a response can't be used, given the shape of its body; NULL if it can."""
    fits = F.when(F.col("endpoint") == "repos", shape == "array").when(F.col("endpoint") == "catalog", shape == "records")
    return (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(shape.isNull(), F.lit("unparsable"))
        .when(~F.coalesce(fits, F.lit(True)), F.lit("shape"))
    )


def response_problems(responses: DataFrame) -> DataFrame:
    """Each unusable response with its first failing reason."""
    checked = responses.withColumn("_shape", json_shape(F.when(F.col("status") == 200, F.col("body"))))
    return checked.select("response_id", "endpoint", problem(F.col("_shape")).alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- jobs


def fetch_status(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """(login, complete, next_page, n_failed) of every login in ``listed`` or among the 'repos' responses.

    A login is complete once every page up to an empty one is fetched;
    otherwise ``next_page`` is the lowest page still to request. Of several
    usable fetches of a page the latest counts. Responses are checked once
    and reduced to one row per login and page.
    """
    checked = responses.where((F.col("endpoint") == "repos") & F.col("login").isNotNull()).withColumn(
        "_shape", json_shape(F.when(F.col("status") == 200, F.col("body")))).withColumn("_problem", problem(F.col("_shape")))
    path = fresh_path(responses.sparkSession, "fetched-pages")
    good = F.col("_problem").isNull()
    checked.groupBy("login", "page").agg(
        F.max_by(F.when(good, F.json_array_length("body") == 0), F.when(good, F.struct("fetched_at", "response_id"))).alias("empty"),
        F.count("_problem").alias("failed")).write.parquet(path)
    pages = responses.sparkSession.read.parquet(path)

    fetched = pages.where(F.col("empty").isNotNull()).select("login", "page")
    logins = listed.select("login").where("login IS NOT NULL").unionByName(pages.select("login")).distinct()
    gaps = first_gap(fetched.unionByName(logins.withColumn("page", F.lit(0))), "login", "page")
    seen = pages.groupBy("login").agg(
        F.min(F.when(F.col("empty") & (F.col("page") >= 1), F.col("page"))).alias("last"), F.sum("failed").alias("failed"))
    complete = F.coalesce(F.col("last") < F.col("next"), F.lit(False))
    return gaps.join(seen, "login", "left").select(
        "login", complete.alias("complete"), F.when(~complete, F.col("next").cast("int")).alias("next_page"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("n_failed"))


def contributor_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Which contributors' repository lists are completely fetched, and the page to request next for the others."""
    return fetch_status(api_responses(spark, root), listed_logins(spark, root))


def contributor_repositories(spark: SparkSession, root: str) -> DataFrame:
    """All repositories of every contributor, pages concatenated up to the first empty one."""
    return repositories(api_responses(spark, root))


def mean_stars_per_contributor(spark: SparkSession, root: str) -> DataFrame:
    """Repository count and unrounded mean stars of every login with 'repos' responses."""
    responses = api_responses(spark, root)
    logins = responses.where((F.col("endpoint") == "repos") & F.col("login").isNotNull()).select("login").distinct()
    stats = star_stats(responses)
    return logins.join(stats, "login", "left").select(
        "login", F.coalesce("n_repos", F.lit(0)).cast("bigint").alias("n_repos"), "mean_stars")


def contributor_ranking(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Per ranking page, its first ``n`` listed contributors ranked by mean stars."""
    listed = ranking_logins(spark, root, n)
    stats = star_stats(api_responses(spark, root))
    joined = listed.join(stats, "login", "left").select(
        "page_id", "login", F.bround("mean_stars", 1).alias("mean_stars"),
        F.coalesce("n_repos", F.lit(0)).cast("bigint").alias("n_repos"))
    ranked = top_k_per_group(joined, ["page_id"], [F.desc_nulls_last("mean_stars"), F.asc("login")], n)
    return ranked.select("page_id", "rank", "login", "mean_stars", "n_repos")


def catalogue_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue responses flattened to one row per record."""
    return catalogue_records(api_responses(spark, root))


def reservations_by_support(spark: SparkSession, root: str) -> DataFrame:
    """Total reservations and record count per medium."""
    recs = catalogue_records(api_responses(spark, root))
    return recs.groupBy("support").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("reservations"), F.lit(0)).cast("bigint").alias("total_reservations"),
    )


def failed_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses that cannot be used, with the first failing reason."""
    return response_problems(api_responses(spark, root))


def write_failed_responses(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the unusable responses, whole rows plus reason, to a quarantine table."""
    responses = api_responses(spark, root)
    bad = response_problems(responses).select("response_id", "reason")
    responses.join(bad, "response_id").write.mode("overwrite").parquet(out_path)


# ------------------------------------------------ reference SQL (DuckDB)

_REPO_PAGES_SQL = f"""
WITH latest AS (
  SELECT login, page, arg_max(body, (fetched_at, response_id)) AS body
  FROM api_responses WHERE endpoint = 'repos' AND status = 200 AND login IS NOT NULL AND page >= 1 GROUP BY login, page),
parsed AS (SELECT login, page, TRY_CAST(body AS JSON) AS j FROM latest),
typed AS (SELECT login, page, from_json(j, '[{{"id":"BIGINT","name":"VARCHAR","fork":"BOOLEAN","stargazers_count":"BIGINT","language":"VARCHAR"}}]') AS repos
          FROM parsed WHERE json_type(j) = 'ARRAY'),
stops AS (SELECT login, min(page) FILTER (WHERE len(repos) = 0) AS stop FROM typed GROUP BY login)
SELECT t.login, t.page, t.repos FROM typed t JOIN stops s USING (login) WHERE s.stop IS NULL OR t.page < s.stop
"""

CONTRIBUTOR_REPOSITORIES_SQL = f"""
SELECT login, page, (pos - 1)::INTEGER AS position, r.id AS repo_id, r.name AS name,
       r.stargazers_count AS stargazers_count, r.fork AS fork, r.language AS language
FROM (SELECT login, page, unnest(repos) AS r, generate_subscripts(repos, 1) AS pos FROM ({_REPO_PAGES_SQL}))
"""

MEAN_STARS_PER_CONTRIBUTOR_SQL = f"""
WITH logins AS (SELECT DISTINCT login FROM api_responses WHERE endpoint = 'repos' AND login IS NOT NULL),
stats AS (SELECT login, count(*) AS n_repos, avg(stargazers_count) AS mean_stars
          FROM ({CONTRIBUTOR_REPOSITORIES_SQL}) GROUP BY login)
SELECT l.login, coalesce(s.n_repos, 0)::BIGINT AS n_repos, s.mean_stars FROM logins l LEFT JOIN stats s USING (login)
"""

_CATALOG_SQL = """
WITH ok AS (SELECT response_id, from_json(TRY_CAST(body AS JSON),
  '{"records":[{"datasetid":"VARCHAR","recordid":"VARCHAR","record_timestamp":"VARCHAR","fields":{"nombre_de_reservations":"BIGINT","auteur":"VARCHAR","titre":"VARCHAR","support":"VARCHAR"}}]}') AS b
  FROM api_responses WHERE endpoint = 'catalog' AND status = 200)
SELECT response_id, (pos - 1)::INTEGER AS position, r.recordid AS recordid, r.datasetid AS datasetid,
       r.record_timestamp AS record_timestamp, r.fields.nombre_de_reservations AS reservations,
       r.fields.auteur AS author, r.fields.titre AS title, r.fields.support AS support
FROM (SELECT response_id, unnest(b.records) AS r, generate_subscripts(b.records, 1) AS pos FROM ok)
"""

CATALOGUE_RESERVATIONS_SQL = _CATALOG_SQL

RESERVATIONS_BY_SUPPORT_SQL = f"""
SELECT support, count(*)::BIGINT AS n_records, coalesce(sum(reservations), 0)::BIGINT AS total_reservations
FROM ({_CATALOG_SQL}) GROUP BY support
"""
