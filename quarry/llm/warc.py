"""Writing crawled pages as WARC archives and reading them back in chunks.

Pages become WARC/1.1 ``response`` records; pages whose payload another page
also has become ``revisit`` records that refer to it. A payload above
``chunk_chars`` is spread over ``continuation`` records, the standard's own
segments, so neither writer nor reader holds more than a chunk of it besides
its source row. Reading yields a table of chunks: one row per record and chunk
number with the bytes and SHA-1 digest of the payload so far.

Archives are gzip files written and read by Spark's text source, so they can
lie on any storage Spark reaches. The reader splits a file where a blank line
meets the next record's first line; the writer never leaves that line whole
inside a segment, whatever a page contains.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep
from quarry.session import fresh_path, table

VERSION = "WARC/1.1"
FIRST_LINE = f"{VERSION}\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK_SCHEMA = ("page_id long, record_type string, refers_to long, chunk int, last boolean, payload_bytes long, "
                "payload_digest string, payload string")


def payload_chunks(payload: str, chunk_chars: int) -> Iterator[str]:
    """Cut a payload after ``chunk_chars`` characters and inside every text that could begin a record's first line.

    An empty payload is one empty chunk.
    """
    start, end = 0, -1
    while end < len(payload):
        end = min(start + chunk_chars, len(payload))
        at = payload.find(VERSION, start, end + len(VERSION) - 1)
        if at >= 0:
            end = min(end, at + 1)
        yield payload[start:end]
        start = end


def _record(kind: str, record_id: str, url: str, date: str, block: str, more: dict) -> str:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": url,
            **more, "Content-Length": len(block.encode())}
    return FIRST_LINE + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None) + "\r\n" + block


def page_records(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str,
                 chunk_chars: int) -> Iterator[str]:
    """The WARC records of one page."""
    name, payload = f"urn:page:{'' if page_id is None else page_id}", html or ""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    digest, size, count = hashlib.sha1(), 0, 0
    for chunk in payload_chunks(payload, chunk_chars):
        data = chunk.encode()
        digest.update(data)
        size, count = size + len(data), count + 1
    more = {"WARC-Payload-Digest": f"sha1:{digest.hexdigest()}", "Payload-Length": size,
            "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record("revisit", name, url, date, HTTP_HEAD, more | {
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"})
        return
    for number, chunk in enumerate(payload_chunks(payload, chunk_chars), 1):
        segment = {"WARC-Segment-Number": number} if count > 1 else {}
        if number == 1:
            yield _record("response", name, url, date, HTTP_HEAD + chunk, more | segment)
        else:
            total = {"WARC-Segment-Total-Length": len(HTTP_HEAD) + size} if number == count else {}
            yield _record("continuation", f"{name}:{number}", url, date, chunk,
                          segment | {"WARC-Segment-Origin-ID": f"<{name}>"} | total)


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000, chunk_chars: int = 1 << 20) -> None:
    """Write ``pages`` (page_id, url, html) as WARC archives under ``folder``, which must be new.

    Of equal payloads of at least ``least_shared`` bytes, the page of largest
    page_id is the response and the others revisit it. NULL payloads are empty.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("content"))
    shared = keep(pages.where(F.octet_length(html) >= least_shared).groupBy(F.sha2(html, 256).alias("_content")).agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    decided = named.join(shared, F.col("content") == F.col("_content"), "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for row in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                ids = [None if pd.isna(i) else int(i) for i in (row.page_id, row.refers_to)]
                for record in page_records(ids[0], row.url, row.html, ids[1], date, chunk_chars):
                    rows.append(record)
                    held += len(record)
                    if held > 1 << 23:
                        yield pd.DataFrame({"value": rows})
                        rows, held = [], 0
            yield pd.DataFrame({"value": rows}, dtype=object)

    decided.mapInPandas(run, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def _page_of(name: str | None) -> int | None:
    digits = (name or "").strip("<>").split(":")[2:3]
    return int(digits[0]) if digits and digits[0] else None


def parse_chunks(records: Iterator[str], with_payload: bool) -> Iterator[tuple]:
    """Rows of CHUNK_SCHEMA from records in archive order; the digest runs on from chunk to chunk."""
    page, digest, size, chunk, whole = None, hashlib.sha1(), 0, 0, None
    for text in records:
        head, _, rest = text.removeprefix(FIRST_LINE).partition(RECORD_END)
        fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
        block = rest.encode()[:int(fields["Content-Length"])]
        kind = fields["WARC-Type"]
        if kind == "revisit":
            yield (_page_of(fields["WARC-Record-ID"]), kind, _page_of(fields["WARC-Refers-To"]), 0, True,
                   int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None)
            continue
        if kind == "response":
            page, digest, size, chunk = fields["WARC-Record-ID"], hashlib.sha1(), 0, 0
            whole = fields["WARC-Payload-Digest"], int(fields["Payload-Length"])
            block = block.partition(b"\r\n\r\n")[2]
        elif fields["WARC-Segment-Origin-ID"] != page:
            raise ValueError(f"segment {fields['WARC-Record-ID']} does not follow its record")
        digest.update(block)
        size += len(block)
        last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
        if last and whole != (f"sha1:{digest.hexdigest()}", size):
            raise ValueError(f"payload of {page} differs from its digest")
        yield (_page_of(page), "response", None, chunk, last, size, digest.hexdigest(), block.decode() if with_payload else None)
        chunk += 1


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The chunk table of all archives under ``folder``; a record's last chunk has its full size and digest."""
    lines = spark.read.option("lineSep", RECORD_END + FIRST_LINE).text(folder)
    names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for row in parse_chunks((text for batch in batches for text in batch["value"]), with_payload):
            rows.append(row)
            held += 100 + len(row[-1] or "")
            if held > 1 << 23:
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return lines.mapInPandas(run, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each page's record.

    Returns page_id, the full payload's bytes and SHA-1, response or revisit,
    and for a revisit the page that holds the payload.
    """
    folder = fresh_path(spark, "warc")
    write_archives(table(spark, root, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
