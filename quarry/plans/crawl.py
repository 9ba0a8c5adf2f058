"""Jobs over stored crawled pages: extraction, audits and latest snapshots.

Input: a ``crawl_pages`` table (page_id, url, fetched_at, status, html). Only
successful fetches with non-empty HTML are parsed. Pages are filtered and
pruned before the Python parsing stage, and where only the latest fetch of a
URL matters, the latest fetch is chosen first so each page is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scraped import last_field, share_count, shown_number, strip_blank, trim_white_space, url_host, url_param
from quarry.functions.times import utc_minute_label
from quarry.operators.keyed import KeyedTable, latest_per_key
from quarry.operators.relational import join_spread
from quarry.session import fresh_path, table
from quarry.sources.html import Selector, count_elements, extract_elements, first_match_text, match_text, texts_per_page

# Site prefixes and page kinds of the stored crawl.
CARD_SITE = "https://sortir.example.test"
NEWS_SITE = "https://actu.example.test"
SEARCH_PREFIX = "https://actu.example.test/recherche?"
ARTICLE_PREFIX = "https://actu.example.test/articles/"
QUOTE_PREFIX = "https://bourse.example.test/stocks/overview?"
RANKING_PREFIX = "https://classement.example.test/top"

# Selectors, written as the pages' CSS classes and attributes.
CARD = Selector("card", "div", "class", "exact", "bloc one-two interne",
                child_tag="a", child_attr="href", child_keep_attr="href")
OLD_PRICE = Selector("old_price", "span", "class", "token", "oldPrice")
ADVERT = Selector("advert", "div", "class", "token", "adContainer", child_tag="span")
ADVERT_MODEL = Selector("model", "div", "class", "token", "adContainer", child_tag="h2")
ADVERT_YEAR = Selector("year", "div", "class", "token", "adContainer", child_tag="span", child_number=1)
RANK_ROW = Selector("row", "tr", child_tag="a")
LINK = Selector("link", "a", "href", "present")
RESULT_LINK = Selector("result", "a", "class", "token", "c-article-flux__title", keep_attr="href")
SHARE_COUNT = Selector("shares", "span", "class", "token", "c-sharebox__stats-number", ordinals=frozenset({0}))
# Quote page cells by position: sales, dividend yield of the company, its
# industry and its sector, and the institutional share.
QUOTE_CELLS = {"sales": 0, "yield_company": 67, "yield_industry": 68, "yield_sector": 69, "institutional_share": 213}
DATA_CELL = Selector("cell", "td", "class", "token", "data", ordinals=frozenset(QUOTE_CELLS.values()))
PRICE = Selector("price", None, "style", "exact", "font-size: 23px;", ordinals=frozenset({0}))
RISE = Selector("pos", "span", "class", "token", "pos")
FALL = Selector("neg", "span", "class", "token", "neg")

RANK_START, RANK_STOP = 1, 257
TOP_CONTRIBUTORS = 30


def crawl_pages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "crawl_pages")


def ok_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches with some HTML."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))


def latest_fetch(pages: DataFrame, key: str = "url") -> DataFrame:
    """The latest fetch per ``key`` (fetched_at, then the larger page_id)."""
    return latest_per_key(pages, key, [F.col("fetched_at"), F.col("page_id")])


def whole_price(text: Column) -> Column:
    """All digits of a price text read as one integer; NULL without any."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


# ---------------------------------------------------------------- jobs


def article_card_links(spark: SparkSession, root: str) -> DataFrame:
    """Absolute link of the first anchor of each article card."""
    pages = ok_pages(crawl_pages(spark, root)).select("page_id", "html")
    cards = extract_elements(pages, [CARD]).where("has_child")
    return cards.select("page_id", F.col("ordinal").alias("card"),
                        F.concat(F.lit(CARD_SITE), F.col("child_attr")).alias("url"))


def listing_old_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every crossed-out old price on listing pages, text as found."""
    pages = ok_pages(crawl_pages(spark, root)).select("page_id", "html")
    return extract_elements(pages, [OLD_PRICE]).select("page_id", "ordinal", "text")


def advert_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price of every car advert, as trimmed text and as an integer of its digits."""
    pages = ok_pages(crawl_pages(spark, root)).select("page_id", "html")
    ads = extract_elements(pages, [ADVERT]).where("has_child")
    price_text = trim_white_space("child_text")
    return ads.select("page_id", "ordinal", price_text.alias("price_text"), whole_price(price_text).alias("price"))


def car_adverts(pages: DataFrame) -> DataFrame:
    """(page_id, ordinal, model, year, price) of the car adverts on ``pages``; those without any span are left out."""
    found = extract_elements(pages, [ADVERT, ADVERT_MODEL, ADVERT_YEAR], carry=["url"]).where("has_child")

    def field(selector: Selector) -> Column:
        return F.max(F.when(F.col("selector") == selector.name, F.col("child_text")))

    adverts = found.groupBy("page_id", "url", "ordinal").agg(
        field(ADVERT).alias("price"), trim_white_space(field(ADVERT_MODEL)).alias("model"),
        trim_white_space(field(ADVERT_YEAR)).alias("year")).where("price IS NOT NULL")
    return adverts.select(
        "page_id", "ordinal", F.when(F.col("model") != "", F.col("model")).alias("model"),
        F.when(F.col("year").rlike(r"^[0-9]{4}\z"), F.col("year").try_cast("int")).alias("year"), whole_price(F.col("price")).alias("price"))


def car_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Every current car advert beside the median price of its model and year; a negative difference is a cheap car.

    Of a page fetched again only the latest fetch counts. The parsed adverts
    are written once, as both the medians and the comparison read them.
    """
    pages = latest_fetch(ok_pages(crawl_pages(spark, root)).select("url", "fetched_at", "page_id", "html"))
    path = fresh_path(spark, "car-adverts")
    car_adverts(pages).withColumn("kind", F.when(F.col("model").isNotNull() & F.col("year").isNotNull(), F.struct("model", "year"))) \
        .write.parquet(path)
    adverts = spark.read.parquet(path)
    known = adverts.where("kind IS NOT NULL")
    usual = known.groupBy("kind").agg(F.count("price").alias("n_comparable"), F.median("price").alias("median_price"))
    compared = join_spread(known, usual, "kind", "page_id").unionByName(
        adverts.where("kind IS NULL").withColumn("n_comparable", F.lit(0).cast("long")), allowMissingColumns=True)
    return compared.select("page_id", "ordinal", "model", "year", "price", "n_comparable", "median_price",
                           (F.col("price") - F.col("median_price")).alias("difference"))


def ranking_row_labels(spark: SparkSession, root: str, start: int = RANK_START, stop: int = RANK_STOP) -> DataFrame:
    """Label (first anchor text) of ranking-table rows start <= ordinal < stop."""
    pages = ok_pages(crawl_pages(spark, root)).where(F.col("url").startswith(RANKING_PREFIX)).select("page_id", "html")
    sel = Selector(RANK_ROW.name, RANK_ROW.tag, child_tag="a", ordinals=frozenset(range(start, stop)))
    rows = extract_elements(pages, [sel])
    return rows.select("page_id", F.col("ordinal").alias("row_ordinal"), F.col("child_text").alias("label"))


def links_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Anchors with an href on every successful fetch, 0 included."""
    pages = crawl_pages(spark, root).where(F.col("status") == 200).select("page_id", "html")
    return count_elements(pages, LINK).withColumnRenamed("n", "n_links")


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per host and status: fetches, distinct URLs, URLs fetched more than once."""
    pages = crawl_pages(spark, root).select(url_host("url").alias("host"), "status", "url")
    per_url = pages.groupBy("host", "status", "url").agg(F.count(F.lit(1)).alias("k"))
    return per_url.groupBy("host", "status").agg(
        F.sum("k").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_urls"),
        F.count(F.when(F.col("k") > 1, True)).alias("n_refetched_urls"),
    )


def latest_article_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share count of every article from its latest fetch, with the fetch count."""
    articles = ok_pages(crawl_pages(spark, root)).where(F.col("url").startswith(ARTICLE_PREFIX))
    per_url = articles.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(F.struct("fetched_at", "page_id", "html")).alias("latest"),
    )
    latest = per_url.select("url", "n_fetches", "latest.fetched_at", "latest.page_id", "latest.html")
    found = extract_elements(latest, [SHARE_COUNT], carry=["url"])
    shares = found.select("url", share_count("text").alias("shares"))
    return latest.join(shares, "url", "left").select("url", "fetched_at", "shares", "n_fetches")


def article_share_history(spark: SparkSession, root: str) -> DataFrame:
    """Share count of every article at each fetch, numbered by fetch time, and the change since the one before."""
    articles = ok_pages(crawl_pages(spark, root)).where(F.col("url").startswith(ARTICLE_PREFIX))
    counted = first_match_text(articles, SHARE_COUNT, carry=["url", "fetched_at"]).withColumn("shares", share_count("text"))
    fetches = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    # Shown numbers have six decimals at most; 32 digits before them are more than a double keeps apart.
    exact = F.col("shares").try_cast("decimal(38,6)")
    change = F.coalesce((exact - F.lag(exact).over(fetches)).cast("double"), F.col("shares") - F.lag("shares").over(fetches))
    return counted.select(
        "page_id", "url", F.row_number().over(fetches).cast("bigint").alias("fetch_no"), "fetched_at", "shares",
        change.alias("change"))


def topic_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Total shares of the articles each search topic links to.

    Latest fetch of each search page -> result links (repeats kept) ->
    latest fetch of each linked article -> share counter. Missing articles
    or counters add 0.
    """
    pages = ok_pages(crawl_pages(spark, root))
    searches = latest_fetch(pages.where(F.col("url").startswith(SEARCH_PREFIX)).select("url", "fetched_at", "page_id", "html"))
    searches = searches.withColumn("topic", url_param("url", "q"))
    links = extract_elements(searches, [RESULT_LINK], carry=["topic"]).select(
        "topic", F.concat(F.lit(NEWS_SITE), F.col("attr")).alias("article_url"))
    articles = latest_fetch(pages.where(F.col("url").startswith(ARTICLE_PREFIX)).select("url", "fetched_at", "page_id", "html"))
    shares = extract_elements(articles, [SHARE_COUNT], carry=["url"]).select(
        F.col("url").alias("article_url"), share_count("text").alias("shares"))
    per_topic = links.join(shares, "article_url", "left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.coalesce(F.sum("shares"), F.lit(0.0)).alias("total_shares"),
    )
    topics = searches.select("topic").distinct()
    return topics.join(per_topic, "topic", "left").select(
        "topic", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("total_shares", F.lit(0.0)).alias("total_shares"))


def quote_fields(pages: DataFrame) -> DataFrame:
    """(page_id, ticker, fetched_at, five indicators, price, change) of every quote page, as stripped text.

    Only successful fetches of quote pages count. A page without some field
    has NULL there. Works on streams, as every page is parsed to one row.
    """
    quotes = ok_pages(pages).where(F.col("url").startswith(QUOTE_PREFIX))
    found = texts_per_page(quotes, [DATA_CELL, PRICE, RISE, FALL], carry=["url", "fetched_at"])
    # The second rise if the page shows any rise at all, else the second fall.
    change = F.when(F.exists("found", lambda m: m["selector"] == RISE.name), match_text(RISE.name, 1)).otherwise(
        match_text(FALL.name, 1))
    return found.select(
        "page_id", url_param("url", "symbol").alias("ticker"), "fetched_at",
        *[strip_blank(match_text(DATA_CELL.name, i)).alias(name) for name, i in QUOTE_CELLS.items()],
        strip_blank(match_text(PRICE.name, 0)).alias("price"), strip_blank(change).alias("change"))


def financial_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per quote page: five indicators, price, change and snapshot time, as text."""
    return quote_fields(crawl_pages(spark, root)).select(
        "page_id", "ticker", *QUOTE_CELLS, "price", "change", utc_minute_label("fetched_at").alias("snapshot_time"))


def frontier(pages: DataFrame) -> DataFrame:
    """(url, n_links, n_pages, last_status): pages that current pages link to but that have no current page.

    The current page of a URL is its latest successful fetch. Result links on
    search pages and card links on any page count. ``last_status`` is that of
    the URL's latest fetch, NULL if it was never requested.
    """
    current = latest_fetch(ok_pages(pages).select("url", "fetched_at", "page_id", "html"))
    found = extract_elements(current, [RESULT_LINK, CARD], carry=["url"])
    result = F.when((F.col("selector") == RESULT_LINK.name) & F.col("url").startswith(SEARCH_PREFIX),
                    F.concat(F.lit(NEWS_SITE), F.col("attr")))
    card = F.when((F.col("selector") == CARD.name) & F.col("has_child"), F.concat(F.lit(CARD_SITE), F.col("child_attr")))
    links = found.select("page_id", F.coalesce(result, card).alias("url")).where("url IS NOT NULL")
    # Counted per page first, so a URL that most pages link to is reduced before it meets in one place.
    counted = links.groupBy("url", "page_id").agg(F.count(F.lit(1)).alias("n")).groupBy("url").agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_pages"))
    requested = pages.groupBy("url").agg(
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
        F.max((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")).alias("_current"))
    return counted.join(requested, "url", "left").where(~F.coalesce("_current", F.lit(False))).select(
        "url", "n_links", "n_pages", "last_status")


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Linked article and district pages that the crawl has not yet fetched successfully."""
    return frontier(crawl_pages(spark, root))


def latest_quote_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Latest price of every ticker as a number, with its snapshot count."""
    quotes = ok_pages(crawl_pages(spark, root)).where(F.col("url").startswith(QUOTE_PREFIX)) \
        .select(url_param("url", "symbol").alias("ticker"), "fetched_at", "page_id", "html")
    per_ticker = quotes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max(F.struct("fetched_at", "page_id", "html")).alias("latest"),
    ).select("ticker", "n_snapshots", "latest.fetched_at", "latest.page_id", "latest.html")
    found = extract_elements(per_ticker, [PRICE], carry=["ticker"])
    price = strip_blank("text")
    prices = found.select("ticker", F.when(price.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), price.try_cast("double")).alias("price"))
    return per_ticker.join(prices, "ticker", "left").select("ticker", "n_snapshots", "fetched_at", "price")


def dividend_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Latest price, institutional share and dividend yield of every ticker, and how far the yield exceeds its industry's and sector's."""
    quotes = ok_pages(crawl_pages(spark, root)).where(F.col("url").startswith(QUOTE_PREFIX)) \
        .select(url_param("url", "symbol").alias("ticker"), "fetched_at", "page_id", "html")
    found = texts_per_page(latest_fetch(quotes, "ticker"), [DATA_CELL, PRICE], carry=["ticker", "fetched_at"])
    numbers = {name: shown_number(match_text(DATA_CELL.name, i)) for name, i in QUOTE_CELLS.items() if name != "sales"}
    # The price element can hold a label and a tab before the price.
    shown = found.select("ticker", "fetched_at", shown_number(last_field(match_text(PRICE.name, 0))).alias("price"),
                         *[number.alias(name) for name, number in numbers.items()])
    return shown.select("*", (F.col("yield_company") - F.col("yield_industry")).alias("above_industry"),
                        (F.col("yield_company") - F.col("yield_sector")).alias("above_sector"))


def ranking_logins(spark: SparkSession, root: str, n: int = TOP_CONTRIBUTORS) -> DataFrame:
    """(page_id, login): first anchor text of ranking rows 1..n, rows without one skipped."""
    pages = ok_pages(crawl_pages(spark, root)).where(F.col("url").startswith(RANKING_PREFIX)).select("page_id", "html")
    sel = Selector(RANK_ROW.name, RANK_ROW.tag, child_tag="a", ordinals=frozenset(range(1, n + 1)))
    rows = extract_elements(pages, [sel]).where("has_child")
    return rows.select("page_id", F.col("child_text").alias("login")).distinct()


def listed_logins(spark: SparkSession, root: str) -> DataFrame:
    """(login): first anchor text of every ranking row after the header, to the page's end."""
    pages = ok_pages(crawl_pages(spark, root)).where(F.col("url").startswith(RANKING_PREFIX)).select("page_id", "html")
    rows = extract_elements(pages, [RANK_ROW]).where(F.col("has_child") & (F.col("ordinal") >= RANK_START))
    return rows.select(F.col("child_text").alias("login")).distinct()


def page_store(spark: SparkSession, path: str) -> KeyedTable:
    """Store of the latest successful fetch per URL (fetched_at, then page_id)."""
    return KeyedTable(spark, path, "url", [F.col("fetched_at"), F.col("page_id")])


def merge_crawl_batch(store: KeyedTable, batch: DataFrame) -> None:
    """Merge a crawl batch into the store: only status 200 rows count."""
    ok = batch.where(F.col("status") == 200).select("url", "page_id", "fetched_at", "html")
    store.merge(ok)


def page_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all stored crawl rows into a fresh page store and return it."""
    store = page_store(spark, fresh_path(spark, "page-store"))
    merge_crawl_batch(store, crawl_pages(spark, root))
    return store.read().select("url", "page_id", "fetched_at", "html")


# ------------------------------------------------ reference SQL (DuckDB)

PAGE_STORE_UPSERT_SQL = """
SELECT url, page_id, fetched_at, html FROM (
  SELECT url, page_id, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages WHERE status = 200) WHERE rn = 1
"""

PAGE_FETCH_AUDIT_SQL = """
SELECT host, status, sum(k)::BIGINT AS n_rows, count(*)::BIGINT AS n_urls, count(*) FILTER (WHERE k > 1)::BIGINT AS n_refetched_urls
FROM (SELECT lower(regexp_extract(url, '://([^/?]*)', 1)) AS host, status, url, count(*) AS k
      FROM crawl_pages GROUP BY ALL)
GROUP BY host, status
"""
