"""Properties of the totals over generated events."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bytetally.operators.enrich import enrich
from bytetally.operators.totals import HOURLY_METRICS, SPEED_METRICS, all_metric_totals
from bytetally.schemas import EVENT_SCHEMA, USER_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up users and events for the test.
USERS = [("u1", "one", "a@example.com", 100), ("u2", "two", "a@example.com", 50),
         ("u3", "three", None, None)]

events = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 3 * 3600 - 1)),
    st.sampled_from(["u1", "u2", "u3", "u9", None]),
    st.sampled_from(["a1", "a2", None]),
    st.one_of(st.none(), st.integers(-1000, 10**6)),
    st.sampled_from(["chat", "Chat", " chat", None]),
), max_size=40)

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(None if s is None else T0 + dt.timedelta(seconds=s), u, a, b, app)
            for s, u, a, b, app in rows]
    return enrich(spark.createDataFrame(data, EVENT_SCHEMA), spark.createDataFrame(USERS, USER_SCHEMA))


@SETTINGS
@given(rows=events)
def test_metric_types_agree_and_five_minutes_add_up(spark, rows):
    enriched = _frame(spark, rows)
    hourly = all_metric_totals(enriched, HOURLY_METRICS, "1 hour")
    per_type = {(r["timestamp"], r["type"]): r["s"] for r in hourly.groupBy("timestamp", "type")
                .agg(F.sum(F.coalesce("value", F.lit(0))).alias("s")).collect()}
    hours = {t for t, _ in per_type}
    for hour in hours:
        assert len({per_type.get((hour, tag), 0) for _, tag in HOURLY_METRICS}) == 1
    five = all_metric_totals(enriched, SPEED_METRICS, "5 minutes")
    rolled = (five.select(F.window("timestamp", "1 hour").start.alias("timestamp"), "id", "type", "value")
              .groupBy("timestamp", "id", "type").agg(F.sum("value").alias("value"))
              .select("timestamp", "id", "value", "type"))
    speed_hourly = all_metric_totals(enriched, SPEED_METRICS, "1 hour")
    assert rolled.exceptAll(speed_hourly).count() == 0
    assert speed_hourly.exceptAll(rolled).count() == 0


@SETTINGS
@given(rows=events)
def test_row_order_is_irrelevant(spark, rows):
    forward = all_metric_totals(_frame(spark, rows), HOURLY_METRICS)
    backward = all_metric_totals(_frame(spark, list(reversed(rows))), HOURLY_METRICS)
    assert forward.exceptAll(backward).count() == 0 and backward.exceptAll(forward).count() == 0


@SETTINGS
@given(rows=events)
def test_folded_join_matches_broadcast_join(spark, rows):
    from bytetally.operators.enrich import enrich_for_totals
    from bytetally.operators.quota import quota_usage

    data = [(None if s is None else T0 + dt.timedelta(seconds=s), u, a, b, app)
            for s, u, a, b, app in rows]
    ev = spark.createDataFrame(data, EVENT_SCHEMA)
    users = spark.createDataFrame(USERS + USERS[:1], USER_SCHEMA)
    wide = enrich_for_totals(ev, users, "1 hour")
    folded = enrich_for_totals(ev, users, "1 hour", broadcast_limit_bytes=1)
    for frame in (lambda e: all_metric_totals(e, HOURLY_METRICS), quota_usage):
        a, b = frame(wide), frame(folded)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
