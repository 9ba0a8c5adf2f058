import pytest
from pyspark.sql import functions as F

from quarry.functions.casts import lenient_int, plain_decimal
from quarry.plans import campaigns as cp
from quarry.session import fresh_path
from quarry.sources.files import CSV_NULL, write_csv
from tests.helpers import assert_matches_sql, rows_of

CASES = [
    (cp.clean_campaigns, cp.CLEAN_CAMPAIGNS_SQL),
    (cp.latest_campaign_state, cp.LATEST_CAMPAIGN_STATE_SQL),
    (cp.prepare_training_set, cp.PREPARE_TRAINING_SET_SQL),
    (cp.table_shape, cp.TABLE_SHAPE_SQL),
    (cp.describe_numeric, cp.DESCRIBE_NUMERIC_SQL),
    (cp.head_rows, cp.HEAD_ROWS_SQL),
    (cp.token_lengths, cp.TOKEN_LENGTHS_SQL),
    (cp.digit_profile, cp.DIGIT_PROFILE_SQL),
    (cp.campaign_success_by_country, cp.CAMPAIGN_SUCCESS_BY_COUNTRY_SQL),
    (cp.funded_rate_by_launch_month, cp.FUNDED_RATE_BY_LAUNCH_MONTH_SQL),
    (cp.duplicate_campaign_audit, cp.DUPLICATE_CAMPAIGN_AUDIT_SQL),
    (cp.campaign_quarantine, cp.CAMPAIGN_QUARANTINE_SQL),
    (cp.campaign_goal_by_currency, cp.CAMPAIGN_GOAL_BY_CURRENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_matches_sql(job(spark, root), root, sql)


def test_lenient_int_literals(spark):
    vals = ["12.7", "-12.7", " 5000", "abc", "3000000000", "1e4", "$2500", "", None, "N/A", "+7", "12.", "-0.5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [12, -12, 5000, None, None, None, None, None, None, None, 7, None, 0]


def test_plain_decimal_literals(spark):
    vals = [" 12.5 ", "nc", "1 234", "", None, "-3", "1e3", "NaN"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(plain_decimal("v")).collect()] == [12.5, None, None, None, None, -3.0, None, None]


def test_country_and_currency_repair(spark):
    df = spark.createDataFrame([("US", "USD"), ("False", "GB"), (None, "EURO"), ("False", None)], "country string, currency string")
    out = df.select(cp.repair_country(F.col("country"), F.col("currency")), cp.null_unless_length(F.col("currency"))).collect()
    assert [tuple(r) for r in out] == [("US", "USD"), ("GB", None), (None, None), (None, None)]


def test_keyed_merge_is_order_independent_and_idempotent(spark, sf001):
    cleaned = cp.clean_campaigns(spark, sf001)
    expected = rows_of(cp.current_state(cleaned).toPandas())
    parts = cleaned.randomSplit([0.3, 0.3, 0.4], seed=7)
    for order in ([0, 1, 2], [2, 0, 1]):
        target = cp.campaign_table(spark, fresh_path(spark, "test-keyed"))
        for i in order:
            target.merge(parts[i])
        target.merge(parts[order[0]])  # a replayed batch changes nothing
        assert rows_of(target.read().select(*cp.CLEAN_COLUMNS).toPandas()) == expected


def test_csv_round_trip_cleans_like_parquet(spark, sf0001, tmp_path):
    raw = cp.raw_campaigns(spark, sf0001)
    csv_dir, out_dir = str(tmp_path / "csv"), str(tmp_path / "clean")
    write_csv(raw, csv_dir, null_value=CSV_NULL)
    cp.clean_campaign_export(spark, csv_dir, out_dir, null_value=CSV_NULL)
    got = rows_of(spark.read.parquet(out_dir).toPandas())
    assert got == rows_of(cp.clean(raw).toPandas())
