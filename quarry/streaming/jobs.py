"""Structured Streaming versions of the incremental jobs.

Each job reads its table as a stream of Parquet files, keeps its state in
Spark's state store or in a keyed table, checkpoints progress, and writes
with an idempotent sink, so a restart from the checkpoint neither loses nor
double-counts rows. ``run_*`` functions start a query and wait for it; with
``available_now`` they process what exists and stop, as a scheduled job would.

Keyed sinks merge each micro-batch into a :class:`KeyedTable`; merging is
idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scraped import share_count
from quarry.functions.text import whitespace_tokens
from quarry.operators.keyed import KeyedTable
from quarry.plans import campaigns as cp
from quarry.plans.crawl import ARTICLE_PREFIX, QUOTE_CELLS, SHARE_COUNT, quote_fields
from quarry.session import file_system, fresh_path
from quarry.sources.html import first_match_text


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder``: one Parquet file, or a folder of part files that may grow.

    Without a table of that name, ``folder`` itself holds the part files.
    """
    path = f"{folder}/{name}.parquet"
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        path, jpath = folder, file_system(spark, folder)[1]
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(query_builder, checkpoint: str, available_now: bool = True, query_name: str | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------ campaign current state


def run_campaign_upsert(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True):
    """Merge each micro-batch of raw campaign rows into the keyed current-state table."""
    target = cp.campaign_table(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        target.merge(cp.clean(batch))

    return _run(source.writeStream.foreachBatch(merge), checkpoint, available_now)


def streaming_campaign_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the campaign export into a keyed table; return the table's state."""
    base = fresh_path(spark, "campaign-stream")
    run_campaign_upsert(spark, table_stream(spark, root, "campaigns"), f"{base}/table", f"{base}/checkpoint")
    return cp.campaign_table(spark, f"{base}/table").read().select(*cp.CLEAN_COLUMNS)


# ------------------------------------------------ running word counts


def word_count_table(spark: SparkSession, path: str) -> KeyedTable:
    # Running totals only grow, so the larger count is the newer one.
    return KeyedTable(spark, path, "word", [F.col("n")])


def run_word_count(spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = True):
    """Running lowercase word counts: state-store totals, changed words merged per batch."""
    words = lines.select(F.explode(whitespace_tokens("value", lowercase=True)).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    target = word_count_table(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch)

    return _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "word-stream")
    run_word_count(spark, table_stream(spark, root, "text_lines"), f"{base}/table", f"{base}/checkpoint")
    return word_count_table(spark, f"{base}/table").read().select("word", "n")


# ------------------------------------------------ per-sample trace metrics


def trace_state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["sample_id", "kind", "value"], [F.col("n")])


def run_trace_metrics(spark: SparkSession, rows: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True):
    """Keep, per sample, a running row count and the set of call sites and names.

    State is one counter per (sample, kind, value): kind 'seen' counts every
    row (so a sample whose call columns are all NULL is still known), 'rows'
    counts rows with a process, 'rpi' and 'api' hold each distinct value. A
    hot sample's values spread over state partitions by value.
    """
    facts = rows.select("sample_id", F.inline(F.array(
        F.struct(F.lit("seen").alias("kind"), F.lit("").alias("value")),
        F.struct(F.lit("rows").alias("kind"), F.when(F.col("process").isNotNull(), F.lit("")).alias("value")),
        F.struct(F.lit("rpi").alias("kind"), F.col("rpi").alias("value")),
        F.struct(F.lit("api").alias("kind"), F.col("api").alias("value")),
    ))).where(F.col("value").isNotNull())
    counts = facts.groupBy("sample_id", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    target = trace_state_table(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch)

    return _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def trace_metrics_from_state(state: DataFrame) -> DataFrame:
    """Per-sample metrics from the maintained state table."""
    return state.groupBy("sample_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "rows", F.col("n"))), F.lit(0)).cast("bigint").alias("Behavior_lenght"),
        F.count(F.when(F.col("kind") == "rpi", True)).alias("Behavior_dist_RPI"),
        F.count(F.when(F.col("kind") == "api", True)).alias("Behavior_dist_API"),
    )


def streaming_trace_metrics(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "trace-stream")
    run_trace_metrics(spark, table_stream(spark, root, "trace_rows"), f"{base}/table", f"{base}/checkpoint")
    return trace_metrics_from_state(trace_state_table(spark, f"{base}/table").read())


# ------------------------------------------------ article share extraction


def article_shares(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, shares) of successful article fetches; works on streams."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")
                     & F.col("url").startswith(ARTICLE_PREFIX))
    first = first_match_text(ok, SHARE_COUNT, carry=["url", "fetched_at"])
    return first.select("page_id", "url", "fetched_at", share_count("text").alias("shares"))


def run_article_shares(spark: SparkSession, pages: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True):
    """Append one row per article fetch to a Parquet folder (exactly-once file sink)."""
    writer = article_shares(pages).writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _run(writer, checkpoint, available_now)


def streaming_article_shares(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "share-stream")
    run_article_shares(spark, table_stream(spark, root, "crawl_pages"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("page_id", "url", "fetched_at", "shares")


# ------------------------------------------------ stock quote snapshots


def run_quote_snapshots(spark: SparkSession, pages: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True):
    """Append the fields of every stock quote page to a Parquet folder (exactly-once file sink)."""
    writer = quote_fields(pages).writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _run(writer, checkpoint, available_now)


def streaming_quote_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Fields of stock quote pages, one row per fetch, extracted as crawled pages stream in."""
    base = fresh_path(spark, "quote-stream")
    run_quote_snapshots(spark, table_stream(spark, root, "crawl_pages"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("page_id", "ticker", "fetched_at", *QUOTE_CELLS, "price", "change")
