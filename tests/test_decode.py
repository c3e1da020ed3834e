"""Decoding of message payloads, one case per payload rule."""

from __future__ import annotations

import datetime as dt

import pytest

from bytetally.operators.calendar import with_calendar
from bytetally.operators.decode import decode_events, decode_with_status, split_valid
from bytetally.schemas import MESSAGE_SCHEMA

BASE = '{"timestamp":1704103200,"id":"u1","antenna_id":"a1","bytes":10,"app":"x"}'
TEN = dt.datetime(2024, 1, 1, 10, 0)
DECODED = (TEN, "u1", "a1", 10, "x")
NULLS = (None, None, None, None, None)

# Made-up payloads for the test, one per decoding rule.
CASES = [
    (BASE, DECODED),
    ('{"timestamp":"2024-01-01T11:00:00+01:00","id":"u1","antenna_id":"a1","bytes":10,"app":"x"}', DECODED),
    ('{"timestamp":"2024-01-01T10:00:00Z","id":"u1","antenna_id":"a1","bytes":10,"app":"x"}', DECODED),
    ('{"timestamp":"2024-01-01 10:00:00","id":"u1","antenna_id":"a1","bytes":10,"app":"x"}', DECODED),
    ('{"timestamp":"2024-01-01T10:00:00.123456Z","id":"u1","antenna_id":"a1","bytes":10,"app":"x"}',
     (TEN.replace(microsecond=123456), "u1", "a1", 10, "x")),
    ('{"timestamp":1704103200,"id":"u1","antenna_id":"a1","bytes":10,"app":"x","sdk":"1"}', DECODED),
    ('{"timestamp":1704103200,"id":7,"antenna_id":"a1","bytes":10,"app":"x"}', (TEN, "7", "a1", 10, "x")),
    ('{"id":"u1"}', (None, "u1", None, None, None)),
    ('{"timestamp":1704103200,"id":"u1","antenna_id":null,"bytes":-5,"app":" Video"}',
     (TEN, "u1", None, -5, " Video")),
    ('{"timestamp":1704103200,"id":"u1","antenna_id":"a1","bytes":"10","app":"x"}', NULLS),
    ('{"timestamp":1704103200,"id":"u1","antenna_id":"a1","bytes":1.5,"app":"x"}', NULLS),
    ('{"timestamp":"nope","id":"u1","antenna_id":"a1","bytes":10,"app":"x"}', NULLS),
    ('not json', NULLS),
    ('{"timestamp":17041', NULLS),
    ('', NULLS),
    (None, NULLS),
    ('[1, 2]', NULLS),
]


def _messages(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "usage-events", 0, i,
             dt.datetime(2024, 1, 1, 10, 0, 5), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.mark.parametrize("payload,expected", CASES)
def test_decode_rule(spark, payload, expected):
    got = decode_events(_messages(spark, [payload])).collect()
    assert [tuple(r) for r in got] == [expected]


def test_decode_keeps_one_row_per_message(spark):
    payloads = [p for p, _ in CASES] + [BASE]
    out = decode_events(_messages(spark, payloads))
    assert out.columns == ["timestamp", "id", "antenna_id", "bytes", "app"]
    assert out.count() == len(payloads)


def test_binary_junk_is_invalid(spark):
    # Made-up undecodable bytes for the test.
    rows = [(None, b"\xff\xfe\x00junk", "usage-events", 0, 0, dt.datetime(2024, 1, 1), 0)]
    status = decode_with_status(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert status[0]["valid"] is False
    assert status[0]["timestamp"] is None


def test_status_and_quarantine_split(spark):
    payloads = [BASE, "not json", None, '{"id":"u1"}']
    status = decode_with_status(_messages(spark, payloads))
    assert status.columns == ["partition", "offset", "valid", "raw", "timestamp", "id",
                              "antenna_id", "bytes", "app"]
    flags = {r["offset"]: (r["valid"], r["raw"]) for r in status.collect()}
    assert flags == {0: (True, BASE), 1: (False, "not json"), 2: (False, None),
                     3: (True, '{"id":"u1"}')}
    valid, invalid = split_valid(status)
    assert valid.count() == 2
    assert sorted(r["offset"] for r in invalid.collect()) == [1, 2]


def test_calendar_fields_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        payloads = ['{"timestamp":1704151800,"id":"u1"}', '{"id":"u2"}']
        rows = with_calendar(decode_events(_messages(spark, payloads))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    fields = sorted((r["id"], r["year"], r["month"], r["day"], r["hour"]) for r in rows)
    # 1704151800 is 2024-01-01 23:30 UTC, already 2 January in Kolkata.
    assert fields == [("u1", 2024, 1, 1, 23), ("u2", None, None, None, None)]


def test_times_out_of_range_and_without_seconds(spark):
    """Seconds that don't fit into a timestamp null the message instead of wrapping around."""
    # Made-up payloads.
    texts = {'{"timestamp": 99999999999999999, "id": "u"}': None, '{"id": "u", "timestamp": -9999999999999}': None,
             '{"timestamp": 9223372036854, "id": "u"}': "u", '{"timestamp": 1, "id": "u", "x": {"timestamp": 99999999999999}}': "u",
             '{"timestamp": "2026-02-08T03:00Z", "id": "u"}': "u", '{"timestamp": "2026-02-08", "id": "u"}': None}
    rows = spark.createDataFrame([(text.encode(),) for text in texts], "value binary")
    assert [r.id for r in decode_events(rows).select("id").collect()] == list(texts.values())
