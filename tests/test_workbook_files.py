import re
import zipfile
from xml.sax.saxutils import escape

from quarry.plans import workbooks as wb
from quarry.sources.workbooks import scan_workbooks
from tests.helpers import rows_of

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, sheets):
    """A minimal .xlsx: numbers as plain values, other text alternately as
    shared and inline strings, empty cells left out."""
    shared, index = [], {}
    sheet_xml = []
    for s_no, (name, rows) in enumerate(sheets):
        out = []
        for row_no, cells in rows:
            cs = []
            for c, v in enumerate(cells):
                if v is None or v == "":
                    continue
                ref = f"{_col(c)}{row_no + 1}"
                if re.fullmatch(r"-?\d+(\.\d+)?", v):
                    cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif (row_no + c) % 2:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                else:
                    if v not in index:
                        index[v] = len(shared)
                        shared.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            if cs:
                out.append(f'<row r="{row_no + 1}">{"".join(cs)}</row>')
        sheet_xml.append(f'<worksheet {_NS}><sheetData>{"".join(out)}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {_NS} {_RNS}><sheets>' + "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst {_NS}>' + "".join(
            f"<si><t>{escape(v)}</t></si>" for v in shared) + "</sst>")
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_workbooks_round_trip(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/workbook_rows.parquet").distinct().toPandas()
    books = {}
    for book, sheet, row_no, cells in table.sort_values(["book", "sheet", "row_no"]).itertuples(index=False):
        books.setdefault(book, {}).setdefault(sheet, []).append((int(row_no), list(cells)))
    for book, sheets in books.items():
        write_xlsx(tmp_path / (book if book.endswith(".xlsx") else book + ".xlsx"), list(sheets.items()))
    scanned = scan_workbooks(spark, str(tmp_path))
    got = {(b.replace(".xls.xlsx", ".xls"), s, r): c for b, s, r, c in scanned.collect()}
    for book, sheets in books.items():
        for sheet, rows in sheets.items():
            for row_no, cells in rows:
                kept = [None if v == "" else v for v in cells]
                while kept and kept[-1] is None:
                    kept.pop()
                if kept:
                    assert got[(book, sheet, row_no)] == kept
    renamed = scanned.selectExpr("replace(book, '.xls.xlsx', '.xls') AS book", "sheet", "row_no", "cells")
    assert rows_of(wb.territory_table(renamed).toPandas()) == rows_of(wb.territory_comparison(spark, sf001).toPandas())
