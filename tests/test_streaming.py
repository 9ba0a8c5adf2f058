import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from quarry.plans import campaigns as cp
from quarry.plans import crawl
from quarry.plans import text_lines as tl
from quarry.session import fresh_path
from quarry.streaming import jobs as sj
from tests.helpers import rows_of


def _split_files(spark, root, name, parts, seed=5):
    """Write the table as several Parquet files into a fresh folder, in random order."""
    folder = fresh_path(spark, f"stream-src-{name}")
    df = spark.read.parquet(f"{root}/{name}.parquet")
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=seed)):
        part.coalesce(1).write.parquet(f"{folder}/batch{i}")
    return folder, [f"{folder}/batch{i}" for i in range(parts)]


def _stage(spark, folder_in, dirs, upto):
    """A source folder holding the first ``upto`` batch files."""
    staged = f"{folder_in}-staged"
    os.makedirs(staged, exist_ok=True)
    for i, d in enumerate(dirs[:upto]):
        for f in glob.glob(f"{d}/*.parquet"):
            target = f"{staged}/b{i}-{os.path.basename(f)}"
            if not os.path.exists(target):
                shutil.copy(f, target)
    return staged


def test_campaign_upsert_stream_equals_batch(spark, sf001):
    got = rows_of(sj.streaming_campaign_upsert(spark, sf001).toPandas())
    assert got == rows_of(cp.latest_campaign_state(spark, sf001).toPandas())


def test_campaign_upsert_batches_and_restart(spark, sf001):
    folder, dirs = _split_files(spark, sf001, "campaigns", 4)
    base = fresh_path(spark, "test-campaign-stream")
    staged = _stage(spark, folder, dirs, 2)
    sj.run_campaign_upsert(spark, sj.table_stream(spark, staged, "campaigns", max_files=1), f"{base}/t", f"{base}/c")
    staged = _stage(spark, folder, dirs, 4)
    sj.run_campaign_upsert(spark, sj.table_stream(spark, staged, "campaigns", max_files=1), f"{base}/t", f"{base}/c")
    table = cp.campaign_table(spark, f"{base}/t")
    assert len(glob.glob(f"{base}/t/batch-*")) == 4
    got = rows_of(table.read().select(*cp.CLEAN_COLUMNS).toPandas())
    assert got == rows_of(cp.latest_campaign_state(spark, sf001).toPandas())


def test_word_count_stream_equals_batch(spark, sf001):
    got = rows_of(sj.streaming_word_count(spark, sf001).toPandas())
    assert got == rows_of(tl.word_frequencies(spark, sf001).select("word", "n").toPandas())


def test_word_count_restart_neither_loses_nor_repeats(spark, sf001):
    folder, dirs = _split_files(spark, sf001, "text_lines", 3)
    base = fresh_path(spark, "test-word-stream")
    for upto in (1, 3, 3):
        staged = _stage(spark, folder, dirs, upto)
        sj.run_word_count(spark, sj.table_stream(spark, staged, "text_lines", max_files=1), f"{base}/t", f"{base}/c")
    got = rows_of(sj.word_count_table(spark, f"{base}/t").read().select("word", "n").toPandas())
    assert got == rows_of(tl.word_frequencies(spark, sf001).select("word", "n").toPandas())


def test_article_share_stream(spark, sf001):
    got = sj.streaming_article_shares(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/crawl_pages.parquet")
    batch = sj.article_shares(pages)
    assert rows_of(got.toPandas()) == rows_of(batch.toPandas())
    articles = pages.where((F.col("status") == 200) & (F.col("html") != "")
                           & F.col("url").startswith("https://actu.example.test/articles/")).count()
    assert got.count() == articles


def test_quote_stream_equals_batch_after_a_restart(spark, sf001):
    folder, dirs = _split_files(spark, sf001, "crawl_pages", 3, seed=2)
    base = fresh_path(spark, "test-quote-stream")
    for upto in (1, 3, 3):
        staged = _stage(spark, folder, dirs, upto)
        sj.run_quote_snapshots(spark, sj.table_stream(spark, staged, "crawl_pages", max_files=1), f"{base}/out", f"{base}/c")
    got = spark.read.parquet(f"{base}/out")
    want = crawl.quote_fields(crawl.crawl_pages(spark, sf001))
    assert got.columns == want.columns == sj.streaming_quote_snapshots(spark, sf001).columns
    assert rows_of(got.toPandas()) == rows_of(want.toPandas()) and got.count() > 0
