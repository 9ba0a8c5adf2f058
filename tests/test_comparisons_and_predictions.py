"""Price and yield comparisons, process lineage, the word index, and predictions for rows without a result."""

from collections import deque
from datetime import datetime, timedelta

import pytest

from quarry.functions.scraped import last_field, shown_number
from quarry.plans import crawl, text_lines

NOON = datetime(2024, 1, 1, 12)
PAGES = "page_id long, url string, fetched_at timestamp, status int, html string"


def stored(spark, folder, pages):
    spark.createDataFrame(pages, PAGES).write.parquet(f"{folder}/crawl_pages.parquet")
    return str(folder)


def test_index_ignores_outer_marks_and_line_order(spark, tmp_path):
    lines = [("a", 7, "We (we) -- don't «we,»"), ("a", 2, "WE €5"), ("a", 2, "we"), ("b", 9, "w-e é"), ("b", None, "é"), ("b", 1, None), (None, 3, "é")]
    index = text_lines.write_word_index(spark.createDataFrame(lines, "file_name string, line_no long, value string"), str(tmp_path / "i"), 5)
    got = {(r.word, r.file_name, r.block): (r.line_nos, r.n) for r in index.collect()}
    assert got == {("we", "a", 0): ([2], 2), ("we", "a", 1): ([7], 3), ("don't", "a", 1): ([7], 1), ("5", "a", 0): ([2], 1), ("w-e", "b", 1): ([9], 1),
                   ("é", "b", 1): ([9], 1), ("é", "b", None): ([], 1), ("é", None, 0): ([3], 1)}


def test_shown_numbers(spark):
    texts = ["1,234.50", " 4%\n", "-0.5", "+12", "1,23", "12,345,678", "--", "", "4%%", "1.", ".5", "1e3", None, "Price:\t\t 7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(shown_number(last_field("t")).alias("n")).collect()
    assert [r.n for r in rows] == [1234.5, 4.0, -0.5, 12.0, None, 12345678.0, None, None, None, None, None, None, None, 7.0]


def advert(model, *spans):
    return f"<div class='x adContainer'><h2> {model} </h2>" + "".join(f"<p><span>{s}</span>" for s in spans) + "</div>"


def test_cars_beside_their_usual_price(spark, tmp_path):
    site = "https://annonces.example.test/voitures/"
    root = stored(spark, tmp_path, [
        (1, site + "1", NOON, 200, advert("Clio", "1 €", "2010")),  # replaced by page 2
        (2, site + "1", NOON + timedelta(1), 200, advert("Clio", "1 000 €", " 2010 ") + advert("Clio", "3 000 €", "2010") + advert("Clio")),
        (3, site + "2", NOON, 200, advert("Clio", "gone", "2010") + advert("clio", "9", "2010") + advert("", "5", "2010") + advert("Clio", "7", "20100")),
        (4, site + "3", NOON, 404, advert("Clio", "1", "2010"))])
    got = {(r[0], r[1]): tuple(r)[2:] for r in crawl.car_price_check(spark, root).collect()}
    assert got == {(2, 0): ("Clio", 2010, 1000, 2, 2000.0, -1000.0), (2, 1): ("Clio", 2010, 3000, 2, 2000.0, 1000.0),
                   (3, 0): ("Clio", 2010, None, 2, 2000.0, None), (3, 1): ("clio", 2010, 9, 1, 9.0, 0.0),
                   (3, 2): (None, 2010, 5, 0, None, None), (3, 3): ("Clio", None, 7, 0, None, None)}


def test_dividends_come_from_the_latest_page_alone(spark, tmp_path):
    def page(cells, price):
        return "".join(f"<td class=data>{cells.get(i, '--')}</td>" for i in range(214)) + f"<b style='font-size: 23px;'>{price}</b>"

    url = crawl.QUOTE_PREFIX + "symbol="
    root = stored(spark, tmp_path, [
        (1, url + "A", NOON, 200, page({67: "9%", 68: "1%", 69: "1%", 213: "5%"}, "8")),
        (2, url + "A", NOON, 200, page({67: "4.5%", 68: "3%", 213: "61.5%"}, "EUR 1\t\n1,234.5\n")),
        (3, url + "B", NOON, 200, "<p>nothing")])
    got = {r.ticker: tuple(r)[2:] for r in crawl.dividend_comparison(spark, root).collect()}
    assert got == {"A": (1234.5, 4.5, 3.0, None, 61.5, 1.5, None), "B": (None,) * 7}


def shortest_chains(edges):
    """Steps from every process to all it can reach, by a plain search from each."""
    after, found = {}, {}
    for sample, parent, child in edges:
        after.setdefault((sample, parent), set()).add(child)
    for sample, first in after:
        queue = deque([(first, 0)])
        while queue:
            name, steps = queue.popleft()
            for child in after.get((sample, name), ()):
                if (sample, first, child) not in found:
                    found[sample, first, child] = steps + 1
                    queue.append((child, steps + 1))
    return found
