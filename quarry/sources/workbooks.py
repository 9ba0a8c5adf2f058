"""Reading ``.xlsx`` workbooks into sheet rows: (book, sheet, row_no, cells).

Spark has no spreadsheet source, so workbooks are read as binary files and
unpacked in a ``mapInPandas`` stage with the standard library (``zipfile``
and an XML parser), one workbook per row, workbooks spread over tasks. The
output has the shape of the stored sheet-row table the workbook jobs read:
``row_no`` is 0-based, ``cells`` holds each cell's text up to the last
non-empty cell of the row, and empty cells are NULL. Shared strings, inline
strings, booleans and numbers are read as their stored (cached) values;
formulas are not evaluated. Rows without any cell are not stored in the
file and so do not appear.

A workbook is a zip archive and is necessarily unpacked by one task; it
never passes through the Spark driver.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

SCHEMA = "book string, sheet string, row_no int, cells array<string>"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of all <t> elements under ``node`` (rich text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text_of(si) for si in root.findall(f"{_MAIN}si")]


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path) in workbook order."""
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else None
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        index = int(value.text)
        return shared[index] if 0 <= index < len(shared) else None
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def read_workbook(data: bytes, book: str) -> list[tuple[str, str, int, list]]:
    """All sheet rows of one workbook as (book, sheet, row_no, cells)."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = _shared_strings(zf)
        for sheet_name, path in _sheet_paths(zf):
            sheet = ElementTree.fromstring(zf.read(path))
            for row in sheet.iter(f"{_MAIN}row"):
                cells: dict[int, str | None] = {}
                next_col = 0
                for cell in row.findall(f"{_MAIN}c"):
                    ref = _CELL_REF.match(cell.get("r") or "")
                    col = _column_index(ref.group(1)) if ref else next_col
                    next_col = col + 1
                    value = _cell_value(cell, shared)
                    cells[col] = None if value == "" else value
                filled = [c for c, v in cells.items() if v is not None]
                width = max(filled) + 1 if filled else 0
                row_no = int(row.get("r")) - 1 if row.get("r") else len(rows)
                rows.append((book, sheet_name, row_no, [cells.get(i) for i in range(width)]))
    return rows


def _read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"].tolist(), pdf["content"].tolist()):
            out.extend(read_workbook(bytes(content), posixpath.basename(path)))
        if out:
            yield pd.DataFrame(out, columns=["book", "sheet", "row_no", "cells"]).astype({"row_no": "int32"})


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every ``.xlsx`` workbook under ``path``, one scan."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    cores = spark.sparkContext.defaultParallelism
    files = files.select("path", "content")
    if files.rdd.getNumPartitions() < cores:
        files = files.repartition(cores)
    return files.mapInPandas(_read_partition, SCHEMA).select(
        "book", "sheet", "row_no", F.col("cells"))


def _ship_by_value() -> None:
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
