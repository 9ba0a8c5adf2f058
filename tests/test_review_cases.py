"""Literal cases that stored data rarely shows, with their exact results."""

import pytest

from concurrent.futures import ThreadPoolExecutor

from quarry.functions.casts import lenient_int, plain_decimal
from quarry.functions.stop_words import ENGLISH_STOP_WORDS
from quarry.operators.keyed import KeyedTable
from quarry.operators.profiling import histogram
from quarry.plans.api import json_shape, repositories
from quarry.session import table_version, work_dir
from quarry.sources.html import Selector, parse_page
from quarry.streaming.jobs import run_word_count, table_stream, word_count_table
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F


def test_a_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("12\n",), (" 12.5 ",)], "v string")
    assert [tuple(r) for r in rows.select(lenient_int("v"), plain_decimal("v")).collect()] == [(None, None), (12, 12.5)]


def test_stop_words_are_sparks_own(spark):
    assert ENGLISH_STOP_WORDS == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_whole_numbers_fall_in_their_exact_bin(spark):
    values = list(range(1859, 3850, 7))
    bins = histogram(spark.createDataFrame([(v,) for v in values], "v int"), ["v"], 50).collect()
    lo, span = values[0], values[-1] - values[0]
    want = [min((v - lo) * 50 // span, 49) for v in values]
    assert {r["bin"]: r["n"] for r in bins} == {b: want.count(b) for b in range(50)}


def test_json_is_checked_strictly(spark):
    bodies = ["[1]", "[1] junk", '{"a": 1, "a": 2}', '{"records": []}', "<html>", None, "[NaN]"]
    got = spark.createDataFrame([(b,) for b in bodies], "b string").coalesce(1).select(json_shape(F.col("b"))).collect()
    assert [r[0] for r in got] == ["array", None, "other", "records", None, None, None]


def test_an_error_object_is_no_repository(spark):
    rows = [("repos", 200, "ann", 1, '{"message": "error"}', 1), ("repos", 200, "ann", 2, '[{"id": 5, "name": "x"}]', 2)]
    pages = spark.createDataFrame(rows, "endpoint string, status int, login string, page int, body string, response_id long")
    assert [r["repo_id"] for r in repositories(pages.withColumn("fetched_at", F.current_timestamp())).collect()] == [5]


def test_html_is_read_as_browsers_do():
    span = Selector(name="s", tag="span")
    assert parse_page('<span class="oldPrice"/>12 E</span>', [span])[0][2] == "12 E"
    div = Selector(name="d", tag="div")
    assert parse_page('<a href="1"><div>x <a href="2">y</a> 9 E</div></a>', [div])[0][2] == "x y 9 E"


def test_writers_of_one_table_lose_no_rows(spark, tmp_path):
    order = [F.col("n")]
    one, two = (KeyedTable(spark, str(tmp_path / "t"), "k", order) for _ in range(2))

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k string, n long")

    one.merge(rows(("a", 1)))
    with ThreadPoolExecutor() as writers:  # both write at once
        list(writers.map(lambda job: job[0].merge(job[1]), [(one, rows(("b", 1), ("b", 0))), (two, rows(("c", 1), ("a", 2)))]))
    for n in (0, 3, 1, 3):
        two.merge(rows(("d", n)))
    want = [("a", 2), ("b", 1), ("c", 1), ("d", 3)]
    assert sorted(map(tuple, two.read().collect())) == want
    assert sorted(map(tuple, one.compact(str(tmp_path / "small")).read().collect())) == want


def test_streams_read_tables_of_part_files(spark, tmp_path):
    lines = spark.createDataFrame([("a b",), ("b",), ("b c",)], "value string")
    lines.repartition(3).write.parquet(str(tmp_path / "text_lines.parquet"))
    run_word_count(spark, table_stream(spark, str(tmp_path), "text_lines"), str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted(map(tuple, word_count_table(spark, str(tmp_path / "out")).read().collect())) == [("a", 1), ("b", 3), ("c", 1)]


def test_changed_data_has_another_version(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    before = table_version(spark, str(tmp_path), "t")
    assert before == table_version(spark, str(tmp_path), "t")
    spark.range(4).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert before != table_version(spark, str(tmp_path), "t")


def test_a_cluster_needs_shared_storage():
    class Cluster:
        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(Cluster)


def test_unknown_marked_sections_do_not_end_a_page():
    # Markup made up for the test.
    page = f'<a href="1">x</a><![foo]><a href="2">y</a><![ >&#{"9" * 5000};<a href="3">z</a>'
    assert [m[3] for m in parse_page(page, [Selector("a", "a", keep_attr="href")])] == ["1", "2", "3"]
