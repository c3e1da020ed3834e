"""Hourly totals and quota checks on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bytetally.functions.decode import decode_payload, payload_columns
from bytetally.functions.time import utc_calendar_fields
from bytetally.operators.enrich import enrich
from bytetally.operators.quota import users_over_quota
from bytetally.operators.totals import HOURLY_METRICS, SPEED_METRICS, all_metric_totals
from bytetally.schemas import ANTENNA_TOTAL_BYTES, APP_TOTAL_BYTES, USER_TOTAL_BYTES
from bytetally.sinks.historical import write_historical
from bytetally.sources.archive import select_hours

from tests import fixtures

TEN = dt.datetime(2024, 1, 1, 10, 0)


def _totals(spark, users=None):
    enriched = enrich(fixtures.events(spark), users if users is not None else fixtures.users(spark))
    rows = all_metric_totals(enriched, HOURLY_METRICS, "1 hour").where(F.col("timestamp") == TEN)
    return {(r["type"], r["id"]): r["value"] for r in rows.collect()}


def test_hourly_totals_of_hour_ten(spark):
    got = _totals(spark)
    assert {k[1]: v for k, v in got.items() if k[0] == ANTENNA_TOTAL_BYTES} == {
        "a1": 750, "a2": 131, "a3": None, None: 5}
    assert {k[1]: v for k, v in got.items() if k[0] == USER_TOTAL_BYTES} == {
        "a@example.com": 201, "b@example.com": 100, "shared@example.com": 85, "e@example.com": 500}
    assert {k[1]: v for k, v in got.items() if k[0] == APP_TOTAL_BYTES} == {
        "chat": 236, "video": 650, "mail": None}


def test_window_boundaries_and_null_time(spark):
    enriched = enrich(fixtures.events(spark), fixtures.users(spark))
    hours = sorted(r["timestamp"] for r in all_metric_totals(
        enriched, (HOURLY_METRICS[0],), "1 hour").select("timestamp").distinct().collect())
    assert hours == [TEN, dt.datetime(2024, 1, 1, 11, 0)]
    five = all_metric_totals(enriched, (SPEED_METRICS[1],), "5 minutes")
    got = {(r["timestamp"].minute, r["id"]): r["value"] for r in five.collect()
           if r["timestamp"].hour == 10}
    assert got[(0, "u1")] == 150 and got[(5, "u1")] == 51


def test_metric_types_agree_per_window(spark):
    enriched = enrich(fixtures.events(spark), fixtures.users(spark))
    sums = (all_metric_totals(enriched, HOURLY_METRICS, "1 hour")
            .groupBy("timestamp", "type").agg(F.sum(F.coalesce("value", F.lit(0))).alias("s"))
            .groupBy("timestamp").agg(F.count_distinct("s").alias("n")).collect())
    assert all(r["n"] == 1 for r in sums)


def test_quota_is_strict_and_per_user(spark):
    enriched = enrich(fixtures.events(spark), fixtures.users(spark))
    rows = [tuple(r) for r in users_over_quota(enriched).collect()]
    assert rows == [("a@example.com", 201, 200, TEN)]


def test_duplicated_user_rows_multiply_usage(spark):
    doubled = fixtures.users(spark).unionAll(fixtures.users(spark))
    enriched = enrich(fixtures.events(spark), doubled)
    rows = sorted(tuple(r)[:3] for r in users_over_quota(enriched).collect())
    assert rows == [("a@example.com", 402, 200), ("b@example.com", 200, 100),
                    ("shared@example.com", 80, 50), ("shared@example.com", 90, 50)]


def test_unknown_users_count_nowhere(spark):
    got = _totals(spark)
    assert 999 not in got.values()


def test_join_keeps_event_columns_first(spark):
    enriched = enrich(fixtures.archive(spark), fixtures.users(spark))
    assert enriched.columns == ["timestamp", "id", "antenna_id", "bytes", "app", "year", "month",
                                "day", "hour", "name", "email", "quota"]
    assert enriched.count() == 11


def test_large_dimension_is_joined_without_broadcast(spark):
    events = fixtures.events(spark)
    plan = enrich(events, fixtures.users(spark), broadcast_limit_bytes=1)._jdf.queryExecution()
    assert "BroadcastHint" not in plan.analyzed().toString()
    assert enrich(events, fixtures.users(spark), broadcast_limit_bytes=1).count() == 11


def test_overflow_fails_instead_of_wrapping(spark):
    big = [(fixtures.at(10, m), "u1", "a1", 2**62, "chat") for m in range(4)]
    enriched = enrich(fixtures.events(spark, big), fixtures.users(spark))
    try:
        all_metric_totals(enriched, HOURLY_METRICS).collect()
    except Exception as err:
        assert "64-bit" in str(err)
    else:
        raise AssertionError("overflow was not reported")


@pytest.mark.parametrize("values", [(2**63 - 1, 5, -10), (-2**63, -1, 1), (2**63 - 1,), (None, None), (-1, None, -(2**32))])
def test_sums_inside_the_range_may_pass_through_larger_ones(spark, values):
    rows = [(fixtures.at(10, m), "u1", "a1", value, "chat") for m, value in enumerate(values)]
    known = [value for value in values if value is not None]
    totals = all_metric_totals(enrich(fixtures.events(spark, rows), fixtures.users(spark)), HOURLY_METRICS).collect()
    assert {r["value"] for r in totals} == {sum(known) if known else None} and len(totals) == 3


def test_quota_usage_contains_the_breaches(spark):
    from bytetally.operators.quota import quota_usage

    enriched = enrich(fixtures.events(spark), fixtures.users(spark))
    usage = quota_usage(enriched)
    breaches = usage.where(F.col("usage") > F.col("quota")).select("email", "usage", "quota", "timestamp")
    assert sorted(tuple(r) for r in breaches.collect()) == sorted(
        tuple(r) for r in users_over_quota(enriched).collect())
    shares = {(r["id"], r["timestamp"].hour): r["share"] for r in usage.collect()}
    assert shares[("u2", 10)] == 1.0 and shares[("u5", 10)] is None


def test_folded_join_gives_the_same_totals(spark):
    from bytetally.operators.enrich import enrich_for_totals
    from bytetally.operators.quota import quota_usage

    doubled = fixtures.users(spark).unionAll(fixtures.users(spark).where("id = 'u1'"))
    events = fixtures.events(spark)
    for duration, metrics in (("1 hour", HOURLY_METRICS), ("5 minutes", SPEED_METRICS)):
        wide = enrich_for_totals(events, doubled, duration)
        folded = enrich_for_totals(events, doubled, duration, broadcast_limit_bytes=1)
        for frame in (lambda e: all_metric_totals(e, metrics, duration),
                      lambda e: quota_usage(e, duration)):
            a, b = frame(wide), frame(folded)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_join_with_many_users_sorts_no_events(spark):
    from bytetally.operators.enrich import enrich_for_totals

    folded = enrich_for_totals(fixtures.events(spark), fixtures.users(spark), "1 hour", broadcast_limit_bytes=1)
    plan = folded._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_windows_ignore_a_half_hour_session_zone(spark):
    enriched = enrich(fixtures.events(spark), fixtures.users(spark))
    utc = sorted(repr(tuple(r)) for r in all_metric_totals(enriched, HOURLY_METRICS).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(repr(tuple(r)) for r in all_metric_totals(enriched, HOURLY_METRICS).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_overflow_fails_with_ansi_off(spark):
    big = [(fixtures.at(10, m), "u1", "a1", 2**62, "chat") for m in range(4)]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        enriched = enrich(fixtures.events(spark, big), fixtures.users(spark))
        all_metric_totals(enriched, HOURLY_METRICS).collect()
    except Exception as err:
        assert "64-bit" in str(err)
    else:
        raise AssertionError("overflow was not reported")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_utc_fields_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(3).select(F.timestamp_seconds(1793511000 + F.col("id") * 3600).alias("t"))
        fields = utc_calendar_fields(F.col("t"))
        rows = times.orderBy("t").select(fields["day"], fields["hour"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [(1, 5), (1, 6), (1, 7)]


def test_hour_range_with_a_far_future_partition(spark):
    rows = spark.createDataFrame([(58000, 1, 1, 0), (2026, 2, 1, 5)], "year int, month int, day int, hour int")
    assert select_hours(rows, "2026-02-01T00:00:00Z", "2026-02-02T00:00:00Z").count() == 1


@pytest.mark.parametrize("stamp", ["12:30", "2026"])
def test_partial_timestamps_do_not_decode(spark, stamp):
    payload = '{"timestamp": "%s", "id": "u", "antenna_id": "a", "bytes": 1, "app": "x"}' % stamp
    rows = spark.createDataFrame([(payload,), (payload.replace('"', "'"),)], "value string")
    decoded = rows.select(payload_columns(F.col("value"))).select(*decode_payload())
    assert all(value is None for row in decoded.collect() for value in row)


@pytest.mark.parametrize("after, decodes", [("", True), ("  \n", True), (" rest", False), ("{}", False), (", {}", False)])
def test_text_after_the_object_does_not_decode(spark, after, decodes):
    payload = '{"timestamp": 1770000000, "id": "u", "antenna_id": "a", "bytes": 1, "app": "x"}' + after
    rows = spark.createDataFrame([(payload,)], "value string")
    row = rows.select(payload_columns(F.col("value"))).select(*decode_payload()).first()
    assert all((value is not None) == decodes for value in row)


def test_historical_copy_writes_one_file_for_a_small_hour(spark, tmp_path):
    columns = [F.timestamp_seconds(F.lit(1770000000)).alias("timestamp"), F.col("id").cast("string").alias("id"),
               F.lit("a").alias("antenna_id"), F.lit(1).cast("long").alias("bytes"), F.lit("x").alias("app"),
               *[F.lit(v).alias(n) for n, v in (("year", 2026), ("month", 2), ("day", 2), ("hour", 2))]]
    write_historical(spark.range(0, 90, 1, 30).select(*columns), str(tmp_path / "copy"))
    assert len(list((tmp_path / "copy").rglob("part-*.parquet"))) == 1
