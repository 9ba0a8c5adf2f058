"""Workbook sheets stored as rows, and the per-territory comparison built on them.

Input: ``workbook_rows`` (book, sheet, row_no, cells array<string>), one row
per sheet row as a spreadsheet reader returns it; repeated copies of a row
may occur. A sheet becomes named rows by dropping listed rows and taking the
first remaining row as header; everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.casts import plain_decimal
from quarry.operators.relational import align_on_key, drop_last_group, group_sum
from quarry.session import table

# Sheets of the territory comparison and the rows each one skips.
DENSITY = ("densite_medecins.xlsx", "Densité", list(range(1, 17)))
POPULATION = ("population_ages.xlsx", "Population", [0, 1, 2, 3, 5])
FEES = ("honoraires.xls", "Spécialistes", [])
# Header names as they appear in the sheets.
DENSITY_KEY = "ZONE INSCRIPT"
DENSITY_OUTPUT = [
    "density_generalistes", "density_pediatres", "density_gynecologues", "density_ophtalmologues",
    "density_psychiatres", "density_specialistes", "density_ensemble",
]
POPULATION_KEY = "Département"
CHILD_BANDS = ["0 à 2 ans", "3 à 5 ans", "6 à 10 ans"]
BAND_65_79 = "65 à 79 ans"
BAND_80_PLUS = "80 ans et plus"
FEES_KEY = "DEPARTEMENT"
FEES_VALUE = "DEPASSEMENTS (Euros)"
CODE_LENGTH = 2


def sheet_cells(rows: DataFrame, book: str, sheet: str, skip: Iterable[int] = ()) -> DataFrame:
    """Named cells of one sheet: (row_no, position, column_name, value).

    Listed rows are dropped, repeated copies of a row count once, and the
    first remaining row is the header. Empty and missing cells are NULL;
    header cells that are empty name no column.
    """
    skip = list(skip)
    kept = rows.where((F.col("book") == book) & (F.col("sheet") == sheet))
    if skip:
        kept = kept.where(~F.col("row_no").isin(skip))
    kept = kept.select("book", "sheet", "row_no", "cells").distinct()
    # The header: one row, since the filter keeps a single sheet; joined on
    # the sheet to its data rows.
    header = kept.groupBy("book", "sheet").agg(
        F.min_by("cells", "row_no").alias("header"), F.min("row_no").alias("header_row"))
    data = kept.join(F.broadcast(header), ["book", "sheet"]).where(F.col("row_no") > F.col("header_row"))
    named = data.select("row_no", F.posexplode("header").alias("pos", "column_name"), "cells")
    value = F.try_element_at(F.col("cells"), (F.col("pos") + 1).cast("int"))
    return named.where(F.col("column_name").isNotNull() & (F.col("column_name") != "")).select(
        "row_no", F.col("pos").cast("int").alias("position"), "column_name",
        F.when(value != "", value).alias("value"))


def _per_row(cells: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """One row per sheet row with the wanted columns (header name -> output name)."""
    aggs = [F.max(F.when(F.col("column_name") == name, F.col("value"))).alias(out) for name, out in wanted.items()]
    return cells.groupBy("row_no").agg(*aggs)


def density_by_code(rows: DataFrame) -> DataFrame:
    book, sheet, skip = DENSITY
    cells = sheet_cells(rows, book, sheet, skip)
    by_pos = cells.groupBy("row_no").agg(
        F.max(F.when(F.col("column_name") == DENSITY_KEY, F.col("value"))).alias("label"),
        *[F.max(F.when(F.col("position") == i + 1, F.col("value"))).alias(out) for i, out in enumerate(DENSITY_OUTPUT)],
    )
    coded = by_pos.withColumn("code", F.substring("label", 1, CODE_LENGTH))
    return group_sum(coded, ["code"], {c: plain_decimal(F.col(c)) for c in DENSITY_OUTPUT})


def population_by_code(rows: DataFrame) -> DataFrame:
    book, sheet, skip = POPULATION
    wanted = {POPULATION_KEY: "code", **{b: f"b{i}" for i, b in enumerate(CHILD_BANDS)},
              BAND_65_79: "b65", BAND_80_PLUS: "b80"}
    per_row = _per_row(sheet_cells(rows, book, sheet, skip), wanted)
    sums = group_sum(per_row, ["code"], {c: plain_decimal(F.col(c)) for c in wanted.values() if c != "code"})
    return sums.select(
        "code",
        (F.col("b0") + F.col("b1") + F.col("b2")).cast("bigint").alias("children"),
        (F.col("b65") + F.col("b80")).cast("bigint").alias("age_65_plus"),
        F.col("b80").cast("bigint").alias("age_80_plus"),
    )


def fees_by_code(rows: DataFrame) -> DataFrame:
    book, sheet, skip = FEES
    per_row = _per_row(sheet_cells(rows, book, sheet, skip), {FEES_KEY: "label", FEES_VALUE: "fees"})
    coded = per_row.withColumn("code", F.substring("label", 1, CODE_LENGTH))
    sums = group_sum(coded, ["code"], {"excess_fees": plain_decimal(F.col("fees"))})
    # The code sorting last is the sheet's total row.
    return drop_last_group(sums, "code")


# ---------------------------------------------------------------- jobs


def workbook_sheet_table(spark: SparkSession, root: str, book: str = POPULATION[0], sheet: str = POPULATION[1],
                         skip: Iterable[int] = tuple(POPULATION[2])) -> DataFrame:
    """Named rows of one sheet in long form: (row_no, column_name, value)."""
    return sheet_cells(table(spark, root, "workbook_rows"), book, sheet, skip).select("row_no", "column_name", "value")


def territory_table(rows: DataFrame) -> DataFrame:
    """The per-territory comparison from sheet rows (a stored table or scanned workbooks)."""
    joined = align_on_key([density_by_code(rows), fees_by_code(rows), population_by_code(rows)], "code")
    return joined.select("code", *DENSITY_OUTPUT, "excess_fees", "children", "age_65_plus", "age_80_plus")


def territory_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per territory code: doctor densities, excess specialist fees, child and senior populations."""
    return territory_table(table(spark, root, "workbook_rows"))


MEASURE_OUTPUT = ["excess_fees", "children", "age_65_plus", "age_80_plus"]


def pair_correlations(rows: DataFrame, first: list[str], second: list[str], names: tuple[str, str]) -> DataFrame:
    """Pearson correlation of every column in ``first`` with every one in ``second``, one row per pair.

    Returns the two column names, n and correlation. A row counts for a pair
    if both its values are there. The correlation is NULL below two such rows
    or where a column has one value in all of them. All pairs come from one
    pass over ``rows`` and are listed even if the table is empty.
    """
    def pairs(x, y) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]), x(a).alias("x"), y(b).alias("y"))
                                  for a in first for b in second]))

    def value(name: str) -> Column:
        return F.col(name).cast("double")

    none = rows.sparkSession.range(1).select(pairs(*[lambda name: F.lit(None).cast("double")] * 2))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return rows.select(pairs(value, value)).unionByName(none).groupBy(*names).agg(
        F.count(F.when(both, True)).alias("n"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(x, y)))).alias("correlation"))


def territory_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of doctor density with excess fees and child and elderly population, per specialty."""
    return pair_correlations(territory_comparison(spark, root), DENSITY_OUTPUT, MEASURE_OUTPUT, ("density", "measure"))


# ------------------------------------------------ reference SQL (DuckDB)


def _cells_sql(book: str, sheet: str, skip: list[int]) -> str:
    skip_sql = f"AND row_no NOT IN ({', '.join(map(str, skip))})" if skip else ""
    return f"""
    (WITH s AS (SELECT DISTINCT row_no, cells FROM workbook_rows WHERE book = '{book}' AND sheet = '{sheet}' {skip_sql}),
     h AS (SELECT row_no AS hrow, cells AS header FROM s ORDER BY row_no LIMIT 1)
     SELECT s.row_no, i - 1 AS position, header[i] AS column_name, CASE WHEN s.cells[i] = '' THEN NULL ELSE s.cells[i] END AS value
     FROM s, h, range(1, len(header) + 1) t(i) WHERE s.row_no > hrow AND header[i] IS NOT NULL AND header[i] <> '')"""


WORKBOOK_SHEET_TABLE_SQL = f"SELECT row_no::INTEGER AS row_no, column_name, value FROM {_cells_sql(*POPULATION)}"

_NUM = "(CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN trim({v})::DOUBLE END)"


def _num(v: str) -> str:
    return _NUM.format(v=v)


_DENSITY_COLS = ", ".join(
    f"max(CASE WHEN position = {i + 1} THEN value END) AS {c}" for i, c in enumerate(DENSITY_OUTPUT))
_DENSITY_SUMS = ", ".join(f"coalesce(sum({_num(c)}), 0) AS {c}" for c in DENSITY_OUTPUT)

TERRITORY_COMPARISON_SQL = f"""
WITH d AS (SELECT left(label, {CODE_LENGTH}) AS code, {_DENSITY_SUMS} FROM (
        SELECT row_no, max(CASE WHEN column_name = '{DENSITY_KEY}' THEN value END) AS label, {_DENSITY_COLS}
        FROM {_cells_sql(*DENSITY)} GROUP BY row_no) GROUP BY ALL),
f0 AS (SELECT left(label, {CODE_LENGTH}) AS code, coalesce(sum({_num('fees')}), 0) AS excess_fees FROM (
        SELECT row_no, max(CASE WHEN column_name = '{FEES_KEY}' THEN value END) AS label,
               max(CASE WHEN column_name = '{FEES_VALUE}' THEN value END) AS fees
        FROM {_cells_sql(*FEES)} GROUP BY row_no) GROUP BY ALL),
f AS (SELECT * FROM f0 WHERE code IS DISTINCT FROM (SELECT max(code) FROM f0)),
p AS (SELECT code, (coalesce(sum({_num('b0')}), 0) + coalesce(sum({_num('b1')}), 0) + coalesce(sum({_num('b2')}), 0))::BIGINT AS children,
             (coalesce(sum({_num('b65')}), 0) + coalesce(sum({_num('b80')}), 0))::BIGINT AS age_65_plus,
             coalesce(sum({_num('b80')}), 0)::BIGINT AS age_80_plus
      FROM (SELECT row_no, max(CASE WHEN column_name = '{POPULATION_KEY}' THEN value END) AS code,
                   {", ".join(f"max(CASE WHEN column_name = '{b}' THEN value END) AS b{i}" for i, b in enumerate(CHILD_BANDS))},
                   max(CASE WHEN column_name = '{BAND_65_79}' THEN value END) AS b65,
                   max(CASE WHEN column_name = '{BAND_80_PLUS}' THEN value END) AS b80
            FROM {_cells_sql(*POPULATION)} GROUP BY row_no) GROUP BY code)
SELECT coalesce(d.code, f.code, p.code) AS code, {", ".join(f"d.{c}" for c in DENSITY_OUTPUT)},
       f.excess_fees, p.children, p.age_65_plus, p.age_80_plus
FROM d FULL JOIN f ON d.code = f.code FULL JOIN p ON coalesce(d.code, f.code) = p.code
"""

TERRITORY_CORRELATIONS_SQL = " UNION ALL ".join(f"""
SELECT '{d}' AS density, '{m}' AS measure, count(*) FILTER ({d} IS NOT NULL AND {m} IS NOT NULL) AS n,
       CASE WHEN min({d}) FILTER ({m} IS NOT NULL) < max({d}) FILTER ({m} IS NOT NULL)
             AND min({m}) FILTER ({d} IS NOT NULL) < max({m}) FILTER ({d} IS NOT NULL) THEN corr({d}, {m}) END AS correlation
FROM ({TERRITORY_COMPARISON_SQL})""" for d in DENSITY_OUTPUT for m in MEASURE_OUTPUT)
