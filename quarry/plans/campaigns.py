"""Crowdfunding export: cleaning, current state per project, profiling.

The raw export has every column as text (as a CSV reader returns it), dirty
numbers, shifted country/currency values, and later re-exports of the same
project. Cleaning is one projection; the current state of each project is a
keyed "latest row" aggregate (see :mod:`quarry.operators.keyed`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.casts import lenient_int
from quarry.functions.times import utc_day_from_epoch, utc_month_from_epoch
from quarry.operators.keyed import KeyedTable, latest_per_key
from quarry.operators.profiling import describe_columns, digit_profile as digit_profile_op, table_shape as shape_op
from quarry.operators.ranking import top_k
from quarry.session import fresh_path, table
from quarry.sources.files import scan_csv_strings, write_parquet

RAW_COLUMNS = [
    "project_id", "name", "desc", "goal", "keywords", "disable_communication", "country", "currency",
    "deadline", "state_changed_at", "created_at", "launched_at", "backers_count", "final_status",
]
INT_COLUMNS = ["goal", "deadline", "state_changed_at", "created_at", "launched_at", "backers_count", "final_status"]
CLEAN_COLUMNS = [
    "project_id", "name", "desc", "goal", "keywords", "deadline", "state_changed_at", "created_at",
    "launched_at", "backers_count", "final_status", "country2", "currency2",
]
# Marker a shifted row carries in its country column.
SHIFTED_MARKER = "False"
CURRENCY_LENGTH = 3
HEAD_ROWS = 20


def raw_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "campaigns")


def repair_country(country: Column, currency: Column, marker: str = SHIFTED_MARKER) -> Column:
    """Shifted rows hold the country code in the currency column."""
    return F.when(country == F.lit(marker), currency).otherwise(country)


def null_unless_length(code: Column, n: int = CURRENCY_LENGTH) -> Column:
    """Codes of the wrong length become NULL (spaces count)."""
    return F.when(code.isNull() | (F.char_length(code) == n), code)


def clean(raw: DataFrame) -> DataFrame:
    """Cast seven numeric columns, drop disable_communication, repair codes."""
    casts = {c: lenient_int(F.col(c)).alias(c) for c in INT_COLUMNS}
    extra = {
        "country2": repair_country(F.col("country"), F.col("currency")).alias("country2"),
        "currency2": null_unless_length(F.col("currency")).alias("currency2"),
    }
    return raw.select(*[casts.get(c, extra.get(c, F.col(f"`{c}`"))) for c in CLEAN_COLUMNS])


def latest_order() -> list[Column]:
    """Newest state first; then more backers."""
    return [F.col("state_changed_at"), F.col("backers_count")]


def current_state(cleaned: DataFrame) -> DataFrame:
    """One row per project: greatest state_changed_at (NULL oldest), then backers."""
    return latest_per_key(cleaned, "project_id", latest_order()).select(*CLEAN_COLUMNS)


def campaign_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed current-state table stored at ``path``."""
    return KeyedTable(spark, path, "project_id", latest_order())


def prepare(current: DataFrame) -> DataFrame:
    """Training rows from current states: labelled projects with text and durations."""
    return with_inputs(current.where(F.col("final_status").isin(0, 1)))


def with_inputs(current: DataFrame, *more: str) -> DataFrame:
    """What the classifier reads of each project (text, durations, goal and codes), with its status and columns ``more``."""
    parts = F.array(F.trim("name"), F.trim("desc"), F.trim("keywords"))
    text = F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != F.lit(""))), " ")
    delta = F.col("launched_at").cast("long") - F.col("created_at").cast("long")
    # Hours rounded half-up to 3 decimals, in exact integer arithmetic.
    thousandths = F.signum(delta).cast("long") * F.expr("(abs(launched_at - cast(created_at AS BIGINT)) * 10 + 18) div 36")
    return current.select(
        "project_id",
        text.alias("text"),
        (utc_day_from_epoch("deadline") - utc_day_from_epoch("launched_at")).cast("int").alias("days_campaign"),
        (thousandths.cast("double") / F.lit(1000.0)).alias("hours_prepa"),
        "goal", "country2", "currency2", "final_status", *more,
    )


# ---------------------------------------------------------------- jobs


def clean_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned export, one row per raw row."""
    return clean(raw_campaigns(spark, root))


def clean_campaign_export(spark: SparkSession, csv_path: str, out_path: str,
                          null_value: str | None = None) -> None:
    """Read a header CSV export as text, clean it and write Parquet."""
    write_parquet(clean(scan_csv_strings(spark, csv_path, RAW_COLUMNS, null_value)), out_path)


def latest_campaign_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole export into a fresh keyed table and return its state."""
    target = campaign_table(spark, fresh_path(spark, "campaign-state"))
    target.merge(clean(raw_campaigns(spark, root)))
    return target.read().select(*CLEAN_COLUMNS)


def prepare_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Prepared training table: one current, labelled row per project."""
    return prepare(current_state(clean(raw_campaigns(spark, root))))


def write_training_set(spark: SparkSession, root: str, out_path: str) -> None:
    write_parquet(prepare_training_set(spark, root), out_path)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count and every column's position, name and type of the raw export."""
    return shape_op(raw_campaigns(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min, max of cleaned goal, backers, status."""
    cleaned = clean(raw_campaigns(spark, root))
    cols = {c: F.col(c) for c in ["goal", "backers_count", "final_status"]}
    return describe_columns(cleaned, cols, value_type="bigint")


def head_rows(spark: SparkSession, root: str, n: int = HEAD_ROWS) -> DataFrame:
    """First ``n`` rows by creation time, as an export preview."""
    raw = raw_campaigns(spark, root).select(
        "project_id",
        lenient_int("created_at").alias("created_at"),
        lenient_int("state_changed_at").alias("state_changed_at"),
    )
    order = [F.col("created_at").asc_nulls_last(), F.col("project_id").asc(), F.col("state_changed_at").asc_nulls_first()]
    return top_k(raw, order, n).select("rank", "project_id", "created_at", "state_changed_at")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of each hyphen-separated keyword token, per raw row."""
    pieces = F.split(F.col("keywords"), "-", -1)
    return raw_campaigns(spark, root).select("project_id", F.transform(pieces, lambda p: F.char_length(p)).alias("lengths"))


def digit_profile(spark: SparkSession, root: str) -> DataFrame:
    """Digit-by-position profile of cleaned backer counts."""
    return digit_profile_op(raw_campaigns(spark, root), lenient_int("backers_count"))


def _labelled_current(spark: SparkSession, root: str) -> DataFrame:
    return current_state(clean(raw_campaigns(spark, root))).where(F.col("final_status").isin(0, 1))


def _success_rate(df: DataFrame, key: Column, name: str) -> DataFrame:
    return df.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("final_status") == 1, True)).alias("funded"),
    ).withColumn("funded_rate", F.col("funded") / F.col("n"))


def campaign_success_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Funding success rate per repaired country over current project states."""
    return _success_rate(_labelled_current(spark, root), F.col("country2"), "country2")


def funded_rate_by_launch_month(spark: SparkSession, root: str) -> DataFrame:
    """Funding success rate per UTC launch month over current project states."""
    return _success_rate(_labelled_current(spark, root), utc_month_from_epoch("launched_at"), "month")


def campaign_goal_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Goal spread and success rate per repaired currency over current labelled projects.

    Quartiles interpolate exactly; the percentile buffer per currency holds
    distinct goal values, not rows. Goals in a currency far from the others
    point at unit mix-ups in the export.
    """
    current = _labelled_current(spark, root)
    q = F.percentile(F.col("goal"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    per = current.groupBy("currency2").agg(
        F.count(F.lit(1)).alias("n"), F.count("goal").alias("n_goal"), q.alias("q"),
        (F.count(F.when(F.col("final_status") == 1, True)) / F.count(F.lit(1))).alias("funded_rate"),
    )
    return per.select("currency2", "n", "n_goal", F.col("q")[0].alias("goal_q25"), F.col("q")[1].alias("goal_q50"),
                      F.col("q")[2].alias("goal_q75"), "funded_rate")


def duplicate_campaign_audit(spark: SparkSession, root: str) -> DataFrame:
    """Projects exported more than once, with how their rows differ."""
    raw = raw_campaigns(spark, root)
    whole_row = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    return (
        raw.groupBy("project_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole_row).alias("n_distinct_rows"),
            F.count_distinct(lenient_int("final_status")).alias("n_status_values"),
            F.min(lenient_int("state_changed_at")).alias("min_state_changed_at"),
            F.max(lenient_int("state_changed_at")).alias("max_state_changed_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


# Columns checked before a raw row may serve training.
QUARANTINE_COLUMNS = sorted(INT_COLUMNS)


def quarantine_reasons(raw: DataFrame) -> Column:
    """Sorted names of the checked columns that fail validation."""
    checks = []
    for c in QUARANTINE_COLUMNS:
        cast = lenient_int(F.col(c))
        bad = cast.isNull()
        if c == "final_status":
            bad = bad | ~cast.isin(0, 1)
        checks.append(F.when(bad, F.lit(c)))
    return F.array_compact(F.array(*checks))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with bad_columns); each row lands in one."""
    tagged = raw.withColumn("bad_columns", quarantine_reasons(raw))
    accepted = tagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    quarantined = tagged.where(F.size("bad_columns") > 0)
    return accepted, quarantined


def campaign_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cannot serve training, with the failing column names."""
    _, quarantined = split_quarantine(raw_campaigns(spark, root))
    return quarantined.select("project_id", "bad_columns")


def write_quarantine(spark: SparkSession, raw_path: str, accepted_path: str, quarantine_path: str) -> None:
    """Validate a raw export and write accepted and quarantined rows apart."""
    raw = spark.read.parquet(raw_path)
    accepted, quarantined = split_quarantine(raw)
    write_parquet(accepted, accepted_path)
    write_parquet(quarantined, quarantine_path)


# ------------------------------------------------ reference SQL (DuckDB)


def _sql_int(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS INTEGER) END)")


_CLEAN_SELECT = ", ".join(
    [
        "project_id", "name", "\"desc\"", f"{_sql_int('goal')} AS goal", "keywords",
        *[f"{_sql_int(c)} AS {c}" for c in ["deadline", "state_changed_at", "created_at", "launched_at",
                                           "backers_count", "final_status"]],
        f"(CASE WHEN country = '{SHIFTED_MARKER}' THEN currency ELSE country END) AS country2",
        f"(CASE WHEN currency IS NULL OR length(currency) = {CURRENCY_LENGTH} THEN currency END) AS currency2",
    ]
)

CLEAN_CAMPAIGNS_SQL = f"SELECT {_CLEAN_SELECT} FROM campaigns"

_CURRENT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id
    ORDER BY state_changed_at DESC NULLS LAST, backers_count DESC NULLS LAST,
             name DESC NULLS LAST, "desc" DESC NULLS LAST, goal DESC NULLS LAST, keywords DESC NULLS LAST,
             deadline DESC NULLS LAST, created_at DESC NULLS LAST, launched_at DESC NULLS LAST,
             final_status DESC NULLS LAST, country2 DESC NULLS LAST, currency2 DESC NULLS LAST) AS rn
  FROM ({CLEAN_CAMPAIGNS_SQL})) WHERE rn = 1
"""

LATEST_CAMPAIGN_STATE_SQL = _CURRENT_SQL

PREPARE_TRAINING_SET_SQL = f"""
SELECT project_id,
  array_to_string(list_filter([trim(name), trim("desc"), trim(keywords)], lambda p: p IS NOT NULL AND p <> ''), ' ') AS text,
  (floor(deadline / 86400) - floor(launched_at / 86400))::INTEGER AS days_campaign,
  (sign(launched_at::BIGINT - created_at::BIGINT) * ((abs(launched_at::BIGINT - created_at::BIGINT) * 10 + 18) // 36))::DOUBLE / 1000.0 AS hours_prepa,
  goal, country2, currency2, final_status
FROM ({_CURRENT_SQL}) WHERE final_status IN (0, 1)
"""

TABLE_SHAPE_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name, 'string' AS data_type,
       (SELECT count(*) FROM campaigns)::BIGINT AS n_rows
FROM information_schema.columns WHERE table_name = 'campaigns'
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH c AS ({CLEAN_CAMPAIGNS_SQL}),
long AS (SELECT 'goal' AS column_name, goal AS v FROM c UNION ALL
         SELECT 'backers_count', backers_count FROM c UNION ALL
         SELECT 'final_status', final_status FROM c)
SELECT column_name, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v)::BIGINT AS min, max(v)::BIGINT AS max
FROM long GROUP BY column_name
"""

HEAD_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY created_at ASC NULLS LAST, project_id, state_changed_at ASC NULLS FIRST))::INTEGER AS rank,
       project_id, created_at, state_changed_at
FROM (SELECT project_id, {_sql_int('created_at')} AS created_at, {_sql_int('state_changed_at')} AS state_changed_at FROM campaigns)
ORDER BY rank LIMIT {HEAD_ROWS}
"""

TOKEN_LENGTHS_SQL = """
SELECT project_id, list_transform(string_split(keywords, '-'), lambda p: length(p)::INTEGER) AS lengths FROM campaigns
"""

DIGIT_PROFILE_SQL = f"""
SELECT (pos - 1)::INTEGER AS position, d::INTEGER AS digit, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_extract_all(b::VARCHAR, '[0-9]')) AS d, generate_subscripts(regexp_extract_all(b::VARCHAR, '[0-9]'), 1) AS pos
  FROM (SELECT {_sql_int('backers_count')} AS b FROM campaigns) WHERE b >= 0)
GROUP BY position, digit
"""

CAMPAIGN_GOAL_BY_CURRENCY_SQL = f"""
SELECT currency2, count(*)::BIGINT AS n, count(goal)::BIGINT AS n_goal,
       quantile_cont(goal, 0.25) AS goal_q25, quantile_cont(goal, 0.5) AS goal_q50, quantile_cont(goal, 0.75) AS goal_q75,
       (count(*) FILTER (WHERE final_status = 1))::DOUBLE / count(*) AS funded_rate
FROM ({_CURRENT_SQL}) WHERE final_status IN (0, 1) GROUP BY currency2
"""

CAMPAIGN_SUCCESS_BY_COUNTRY_SQL = f"""
SELECT country2, count(*)::BIGINT AS n, count(*) FILTER (WHERE final_status = 1)::BIGINT AS funded,
       (count(*) FILTER (WHERE final_status = 1))::DOUBLE / count(*) AS funded_rate
FROM ({_CURRENT_SQL}) WHERE final_status IN (0, 1) GROUP BY country2
"""

FUNDED_RATE_BY_LAUNCH_MONTH_SQL = f"""
SELECT strftime(make_timestamp(launched_at::BIGINT * 1000000), '%Y-%m') AS month, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE final_status = 1)::BIGINT AS funded,
       (count(*) FILTER (WHERE final_status = 1))::DOUBLE / count(*) AS funded_rate
FROM ({_CURRENT_SQL}) WHERE final_status IN (0, 1) GROUP BY month
"""

DUPLICATE_CAMPAIGN_AUDIT_SQL = f"""
SELECT project_id, count(*)::BIGINT AS n_rows,
  count(DISTINCT row(project_id, name, "desc", goal, keywords, disable_communication, country, currency, deadline,
                     state_changed_at, created_at, launched_at, backers_count, final_status))::BIGINT AS n_distinct_rows,
  count(DISTINCT {_sql_int('final_status')})::BIGINT AS n_status_values,
  min({_sql_int('state_changed_at')}) AS min_state_changed_at,
  max({_sql_int('state_changed_at')}) AS max_state_changed_at
FROM campaigns GROUP BY project_id HAVING count(*) >= 2
"""

_BAD = " , ".join(
    f"CASE WHEN {_sql_int(c)} IS NULL" + (f" OR {_sql_int(c)} NOT IN (0, 1)" if c == "final_status" else "")
    + f" THEN '{c}' END"
    for c in QUARANTINE_COLUMNS
)

CAMPAIGN_QUARANTINE_SQL = f"""
SELECT project_id, bad_columns FROM (
  SELECT project_id, list_filter([{_BAD}], lambda x: x IS NOT NULL) AS bad_columns FROM campaigns)
WHERE len(bad_columns) > 0
"""
