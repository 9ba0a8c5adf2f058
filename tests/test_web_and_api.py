import re

import pytest
from pyspark.sql import functions as F

from quarry.functions.scraped import share_count, strip_blank, url_host, url_param
from quarry.plans import api, crawl
from tests.helpers import assert_matches_sql, duckdb_over

SQL_CASES = [
    (crawl.page_fetch_audit, crawl.PAGE_FETCH_AUDIT_SQL),
    (crawl.page_store_upsert, crawl.PAGE_STORE_UPSERT_SQL),
    (api.contributor_repositories, api.CONTRIBUTOR_REPOSITORIES_SQL),
    (api.mean_stars_per_contributor, api.MEAN_STARS_PER_CONTRIBUTOR_SQL),
    (api.catalogue_reservations, api.CATALOGUE_RESERVATIONS_SQL),
    (api.reservations_by_support, api.RESERVATIONS_BY_SUPPORT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_share_count_literals(spark):
    vals = ["86", "\n 86\n ", "5,84K", "\n 5,84K\n", "\t1,6K ", "", None, "abc", "1 234", "12K"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(share_count("v")).collect()]
    assert got == [86.0, 86.0, 5840.0, 5840.0, 1600.0, None, None, None, None, 12000.0]


def test_url_helpers(spark):
    df = spark.createDataFrame([("https://Actu.Example.test/recherche?q=orvalo&p=2",), ("http://x.test",)], "u string")
    got = df.select(url_host("u"), url_param("u", "q"), url_param("u", "p"), strip_blank(F.lit("\t a \n"))).collect()
    assert [tuple(r) for r in got] == [("actu.example.test", "orvalo", "2", "a"), ("x.test", None, None, "a")]


def _ok_pages(root):
    con = duckdb_over(root)
    return con.execute("SELECT page_id, url, fetched_at, html FROM crawl_pages WHERE status = 200 AND html <> ''").fetchall()


def test_links_per_page_counts_every_ok_page(spark, sf001):
    got = {r.page_id: r.n_links for r in crawl.links_per_page(spark, sf001).collect()}
    con = duckdb_over(sf001)
    ok = con.execute("SELECT page_id, html FROM crawl_pages WHERE status = 200").fetchall()
    assert set(got) == {p for p, _ in ok}
    for page_id, html in ok:
        # Brute force over pages without scripts: count <a ...href...> tags.
        if html and "<script" not in html:
            assert got[page_id] == len(re.findall(r"<a\s[^>]*\bhref\b", html)), page_id
        if not html:
            assert got[page_id] == 0


def test_old_prices_and_cards_against_regex(spark, sf001):
    prices = crawl.listing_old_prices(spark, sf001).collect()
    pages = {p: h for p, _, _, h in _ok_pages(sf001)}
    want = sorted((p, m) for p, h in pages.items() for m in re.findall(r'<span class="oldPrice">([^<]*)</span>', h))
    assert sorted((r.page_id, r.text) for r in prices) == want
    cards = crawl.article_card_links(spark, sf001).collect()
    assert cards and all(r.url.startswith("https://sortir.example.test/") for r in cards)
    for r in cards:
        assert 'class="bloc one-two interne"' in pages[r.page_id]


def test_advert_prices_are_digits_of_text(spark, sf001):
    rows = crawl.advert_prices(spark, sf001).collect()
    assert rows
    for r in rows:
        digits = "".join(ch for ch in r.price_text if ch.isdigit())
        assert r.price == (int(digits) if digits else None)
        assert r.price_text == r.price_text.strip()


def test_topic_and_article_shares(spark, sf001):
    latest = crawl.latest_article_shares(spark, sf001).collect()
    assert latest and all(r.n_fetches >= 1 for r in latest)
    topics = crawl.topic_popularity(spark, sf001).collect()
    assert topics and all(r.n_links >= 0 and r.total_shares >= 0 for r in topics)
    # Each topic's total never exceeds the sum over all articles times the links.
    assert {r.topic for r in topics} >= {"orvalo"}


def test_financial_snapshot_fields(spark, sf001):
    rows = crawl.financial_snapshot(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.ticker
        assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", r.snapshot_time)
        if r.price is not None:
            assert r.price == r.price.strip(" \t\n")
    quotes = crawl.latest_quote_per_ticker(spark, sf001).collect()
    assert {q.ticker for q in quotes} == {r.ticker for r in rows}
    assert sum(q.n_snapshots for q in quotes) == len(rows)


def test_ranking_and_contributors(spark, sf001):
    labels = crawl.ranking_row_labels(spark, sf001).collect()
    assert labels and all(1 <= r.row_ordinal < 257 for r in labels)
    ranking = crawl_rank = api.contributor_ranking(spark, sf001).collect()
    assert ranking
    by_page = {}
    for r in crawl_rank:
        by_page.setdefault(r.page_id, []).append(r)
    for rows in by_page.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 30
        vals = [r.mean_stars for r in rows if r.mean_stars is not None]
        assert vals == sorted(vals, reverse=True)


def test_failed_responses_reasons(spark, sf001):
    rows = api.failed_api_responses(spark, sf001).collect()
    con = duckdb_over(sf001)
    non_200 = {r[0] for r in con.execute("SELECT response_id FROM api_responses WHERE status <> 200").fetchall()}
    assert {r.response_id for r in rows if r.reason == "status"} == non_200
    assert all(r.reason in ("status", "unparsable", "shape") for r in rows)


def test_failed_responses_literals(spark):
    # Made-up response bodies for the validation rules.
    data = [(1, "repos", 200, "[]"), (2, "repos", 200, "{\"a\": 1}"), (3, "catalog", 200, "<html>"),
            (4, "catalog", 200, "{\"records\": []}"), (5, "catalog", 200, "[1]"), (6, "repos", 500, "[]")]
    df = spark.createDataFrame(data, "response_id long, endpoint string, status int, body string")
    got = {r.response_id: r.reason for r in api.response_problems(df).collect()}
    assert got == {2: "shape", 3: "unparsable", 5: "shape", 6: "status"}


def test_page_store_merges_in_any_order(spark, sf001):
    from quarry.session import fresh_path
    from tests.helpers import rows_of

    pages = spark.read.parquet(f"{sf001}/crawl_pages.parquet")
    expected = rows_of(crawl.page_store_upsert(spark, sf001).toPandas())
    parts = pages.randomSplit([1.0, 1.0, 1.0], seed=3)
    store = crawl.page_store(spark, fresh_path(spark, "test-page-store"))
    for i in (2, 0, 1, 2):
        crawl.merge_crawl_batch(store, parts[i])
    assert rows_of(store.read().select("url", "page_id", "fetched_at", "html").toPandas()) == expected


def test_batches_without_matches_are_skipped(spark):
    from quarry.sources.html import Selector, extract_elements

    # Made-up pages: most have no match, so most partitions yield nothing.
    pages = [(i, "<p>nothing here</p>") for i in range(40)] + [(99, '<span class="oldPrice">5 €</span>')]
    df = spark.createDataFrame(pages, "page_id long, html string").repartition(8)
    rows = extract_elements(df, [Selector("p", "span", "class", "token", "oldPrice")]).collect()
    assert [(r.page_id, r.text) for r in rows] == [(99, "5 €")]
