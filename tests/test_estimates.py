"""Approximate jobs stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from bytetally.plans import hourly, inputs, reports

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from bytetally.plans.decoding import decode_events_sql


def test_active_users_within_five_percent(spark):
    folder = data_dir("sf0.01")
    estimates = {(r["timestamp"], r["antenna_id"]): r["users"]
                 for r in hourly.active_users_per_antenna_hour(spark, folder).collect()}
    enriched = inputs.enriched_archive(spark, folder).where(F.col("timestamp").isNotNull())
    exact = (enriched.groupBy(F.window("timestamp", "1 hour").start.alias("timestamp"), "antenna_id")
             .agg(F.count_distinct("id").alias("n")).collect())
    assert len(exact) == len(estimates)
    for row in exact:
        est = estimates[(row["timestamp"], row["antenna_id"])]
        assert abs(est - row["n"]) <= 0.05 * row["n"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_lag_quantiles_within_rank_band(spark, scale):
    folder = data_dir(scale)
    got = {r["timestamp"].replace(tzinfo=None): r for r in reports.event_lag_quantiles(spark, folder).collect()}
    sql = f"""
    SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour,
           list(epoch(record_ts) - epoch("timestamp") ORDER BY epoch(record_ts) - epoch("timestamp")) AS lags
    FROM ({decode_events_sql({"record_ts": '"timestamp"'})}) d
    WHERE "timestamp" IS NOT NULL GROUP BY 1
    """
    _, rows = duckdb_rows(folder, sql)
    assert len(rows) == len(got)
    for hour, lags in rows:
        row = got[hour.replace(tzinfo=None)]
        n = len(lags)
        assert row["records"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = lags[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = lags[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo - 1e-6 <= row[name] <= hi + 1e-6
