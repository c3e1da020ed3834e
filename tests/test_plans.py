"""Physical plans: pruning, pushdown, broadcast and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import tempfile

from bytetally.plans import hourly, publishing, reports
from bytetally.schemas import PARTITION_COLUMNS
from bytetally.sources.archive import read_archive_hour

from tests import fixtures
from tests.conftest import data_dir


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_hour_scan_pushes_partition_values_to_the_scan(spark):
    plan = _plan(publishing.archive_hour_scan(spark, data_dir("sf0.01")))
    for pushed in ("EqualTo(year,2026)", "EqualTo(month,2)", "EqualTo(day,4)", "EqualTo(hour,12)"):
        assert pushed in plan


def test_hour_scan_prunes_partition_directories(spark):
    path = tempfile.mkdtemp(prefix="run-archive-") + "/data"
    fixtures.archive(spark).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    df = read_archive_hour(spark, path, "2024-01-01T11:20:00+01:00")
    plan = _plan(df)
    line = next(x for x in plan.splitlines() if x.startswith("PartitionFilters"))
    assert "(hour#" in line and "= 10)" in line and "(year#" in line
    assert df.count() == 10


def test_hourly_metrics_broadcast_users_and_prune_columns(spark):
    plan = _plan(hourly.hourly_all_metrics(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<id:string,email:string>" in plan
    assert "ReadSchema: struct<timestamp:timestamp,id:string,antenna_id:string,bytes:bigint,app:string>" in plan
    assert plan.count("Exchange (") + plan.count("Exchange\n") >= 1
    assert "partial_sum" in plan


def test_no_python_evaluation_in_jobs(spark):
    folder = data_dir("sf0.01")
    for job in (hourly.hourly_all_metrics, hourly.users_over_quota, reports.event_lag_quantiles,
                reports.unknown_user_events, hourly.five_minute_bytes):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
