import pytest

from quarry.plans import workbooks as wb
from tests.helpers import assert_matches_sql

SQL_CASES = [
    (wb.workbook_sheet_table, wb.WORKBOOK_SHEET_TABLE_SQL),
    (wb.territory_comparison, wb.TERRITORY_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_sheet_literals(spark):
    # Made-up sheet rows: banner, header, a unit row to skip, data, a repeated copy.
    rows = [("b", "s", 0, ["Banner", None]), ("b", "s", 1, ["Code", "Total", None]), ("b", "s", 2, [None, "units"]),
            ("b", "s", 3, ["01", "", "x"]), ("b", "s", 3, ["01", "", "x"]), ("b", "s", 4, ["02"])]
    df = spark.createDataFrame(rows, "book string, sheet string, row_no int, cells array<string>")
    got = sorted(tuple(r) for r in wb.sheet_cells(df, "b", "s", [0, 2]).select("row_no", "column_name", "value").collect())
    assert got == [(3, "Code", "01"), (3, "Total", None), (4, "Code", "02"), (4, "Total", None)]


def test_territory_drops_total_and_keeps_unmatched(spark, sf001):
    rows = {r.code: r for r in wb.territory_comparison(spark, sf001).collect()}
    assert "TO" not in rows
    # Population codes are kept whole, so overseas codes meet no density or fee row.
    assert rows["97"].children is None and rows["971"].density_ensemble is None
    assert any(r.density_ensemble is None for r in rows.values()) or any(r.children is None for r in rows.values())
