"""Importing sample and typed files, fetch status, the crawl frontier, correlations, and operators for hot keys."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators.ranking import global_rank
from quarry.plans import api, crawl, workbooks
from quarry.sources.files import scan_csv_typed
from tests.helpers import assert_matches_sql

NOON = datetime(2024, 1, 1, 12)


def test_typed_csv_infers_types_or_records_what_does_not_fit(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,size,name\n1,2,a\n2,x,b\n3,4\n5000000000,6,c\n")
    path = str(tmp_path / "t.csv")
    inferred = scan_csv_typed(spark, path)
    assert dict(inferred.dtypes) == {"id": "bigint", "size": "string", "name": "string"}
    rows = scan_csv_typed(spark, path, spark.createDataFrame([], "id long, size int, name string").schema, rejected="raw").collect()
    assert {(r.id, r.size, r.raw) for r in rows} == {(1, 2, None), (2, None, "2,x,b"), (3, 4, "3,4"), (5000000000, 6, None)}


def response(i, login, page, body, status=200, hours=0, endpoint="repos"):
    return (i, endpoint, login, page, "u", status, NOON + timedelta(hours=hours), body if isinstance(body, str) else json.dumps(body))


def test_fetch_status_finds_gaps_and_failures(spark):
    some, none = [{"id": 1}], []
    rows = [
        response(1, "whole", 1, some), response(2, "whole", 2, none), response(3, "whole", 9, some),
        response(4, "gap", 1, some), response(5, "gap", 3, none),
        response(6, "failed", 1, some), response(7, "failed", 2, {"message": "no"}, 403), response(8, "failed", 2, "[] junk"),
        response(9, "grew", 1, none), response(10, "grew", 1, some, hours=1), response(11, "low", 0, none), response(12, "low", -1, some),
        response(13, "empty", 1, none), response(14, None, 1, some), response(15, "other", 1, some, endpoint="catalog"),
        response(16, "retried", 1, some, 500), response(17, "retried", 1, none, hours=2),
    ]
    responses = spark.createDataFrame(
        rows, "response_id long, endpoint string, login string, page int, url string, status int, fetched_at timestamp, body string")
    listed = spark.createDataFrame([("never",), ("whole",), (None,)], "login string")
    assert {r.login: tuple(r)[1:] for r in api.fetch_status(responses, listed).collect()} == {
        "whole": (True, None, 0), "gap": (False, 2, 0), "failed": (False, 2, 2), "grew": (False, 2, 0), "low": (False, 1, 0),
        "empty": (True, None, 0), "never": (False, 1, 0), "retried": (True, None, 1)}


def test_repository_pages_start_at_one_and_catalogues_are_whole_json(spark):
    rows = [response(1, "a", 0, [{"id": 5}]), response(2, "a", 1, [{"id": 6}]),
            response(3, None, 1, '{"records": [{"recordid": "r"}]} junk', endpoint="catalog"),
            response(4, None, 1, {"records": [{"recordid": "s"}]}, endpoint="catalog")]
    responses = spark.createDataFrame(
        rows, "response_id long, endpoint string, login string, page int, url string, status int, fetched_at timestamp, body string")
    assert [r.repo_id for r in api.repositories(responses).collect()] == [6]
    assert [r.recordid for r in api.catalogue_records(responses).collect()] == ["s"]


def test_frontier_lists_linked_pages_without_a_current_fetch(spark):
    search, news, card = crawl.SEARCH_PREFIX + "q=x", crawl.NEWS_SITE, crawl.CARD_SITE

    def hits(*paths):
        return "".join(f'<a class="c-article-flux__title" href="{p}">t</a>' for p in paths) + '<a class="c-article-flux__title">no link</a>'

    cards = "".join(f'<div class="bloc one-two interne"><p><a href="{p}">c</a><a href="/second">d</a></div>' for p in ("/q/1", "/q/2"))
    rows = [
        (1, search, 0, 200, hits("/articles/old.html")),  # replaced by the next row
        (2, search, 1, 200, hits("/articles/1.html", "/articles/1.html", "/articles/2.html", "/articles/3.html")),
        (3, search, 2, 500, None),
        (4, crawl.SEARCH_PREFIX + "q=y", 0, 200, hits("/articles/1.html")),
        (5, news + "/articles/2.html", 0, 200, "<p>here</p>"),
        (6, news + "/articles/3.html", 0, 404, None), (7, news + "/articles/3.html", 1, 200, ""),
        (8, card + "/quartier/1", 0, 200, cards + hits("/not-a-result")), (9, card + "/q/2", 3, 200, "x"), (10, card + "/q/2", 4, 404, None),
    ]
    pages = spark.createDataFrame([(i, u, NOON + timedelta(hours=h), s, t) for i, u, h, s, t in rows],
                                  "page_id long, url string, fetched_at timestamp, status int, html string")
    assert {tuple(r) for r in crawl.frontier(pages).collect()} == {
        (news + "/articles/1.html", 3, 2, None), (news + "/articles/3.html", 1, 1, 200), (card + "/q/1", 1, 1, None)}


def test_share_history_takes_very_long_numbers(spark, tmp_path):
    rows = [(i, crawl.ARTICLE_PREFIX + "1.html", NOON + timedelta(hours=i), 200, f'<span class="c-sharebox__stats-number">{n}</span>')
            for i, n in enumerate(["5", "1" + "0" * 21, "1" + "0" * 28])]
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string").write.parquet(
        str(tmp_path / "crawl_pages.parquet"))
    changes = {r.page_id: r.change for r in crawl.article_share_history(spark, str(tmp_path)).collect()}
    assert changes[0] is None and changes[1] == pytest.approx(1e21) and changes[2] == pytest.approx(1e28)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    found = workbooks.territory_correlations(spark, root)
    assert found.count() == 28
    assert_matches_sql(found, root, workbooks.TERRITORY_CORRELATIONS_SQL)


def test_correlations_of_constant_and_missing_columns(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 3.0, None), (2.0, 5.0, 1.0, 7.0), (None, 6.0, 2.0, 8.0)], "a double, b double, c double, d double")
    found = {(r.x1, r.x2): (r.n, r.correlation) for r in workbooks.pair_correlations(rows, ["a", "b"], ["c", "d"], ("x1", "x2")).collect()}
    assert found == {("a", "c"): (2, pytest.approx(-1)), ("a", "d"): (1, None), ("b", "c"): (3, pytest.approx(0, abs=1e-12)), ("b", "d"): (2, pytest.approx(1))}
    assert workbooks.pair_correlations(rows.limit(0), ["a"], ["c", "d"], ("x1", "x2")).count() == 2


def test_ranks_need_one_sort(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(7)
    ranked = global_rank(rows, [F.col("v")])
    assert [r["rank"] for r in ranked.orderBy("v").collect()] == list(range(1, 5001))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Sort [v#" not in plan and "rangepartitioning" not in plan
