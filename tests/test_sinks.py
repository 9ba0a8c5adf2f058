from pyspark.sql import functions as F

from quarry.plans import api, campaigns
from tests.helpers import rows_of


def test_quarantine_split_is_a_partition(spark, sf001, tmp_path):
    raw = f"{sf001}/campaigns.parquet"
    accepted, quarantined = str(tmp_path / "ok"), str(tmp_path / "bad")
    campaigns.write_quarantine(spark, raw, accepted, quarantined)
    a, q = spark.read.parquet(accepted), spark.read.parquet(quarantined)
    total = spark.read.parquet(raw).count()
    assert a.count() + q.count() == total and q.count() > 0 and a.count() > 0
    assert q.where(F.size("bad_columns") == 0).count() == 0
    assert rows_of(q.select("project_id", "bad_columns").toPandas()) == rows_of(
        campaigns.campaign_quarantine(spark, sf001).toPandas())


def test_failed_responses_table(spark, sf001, tmp_path):
    out = str(tmp_path / "failed")
    api.write_failed_responses(spark, sf001, out)
    written = spark.read.parquet(out)
    assert "body" in written.columns and "reason" in written.columns
    assert written.count() == api.failed_api_responses(spark, sf001).count()
