"""Quota alerts of a stream that is cut anywhere and restarted after every part."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from bytetally.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA, USER_SCHEMA
from bytetally.sinks.store import ParquetStore
from bytetally.sinks.versions import VersionedStore
from bytetally.sources.messages import read_message_files
from bytetally.streaming.alerts import USER_SHARES, start_alerts
from bytetally.streaming.runs import await_all

T0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
# Made-up users: one loaded twice, one with two quotas, one without a quota.
USERS = [("u1", "one", "a@example.com", 900), ("u2", "two", None, 700), ("u2", "two", None, 700), ("u3", "three", "c@example.com", 500),
         ("u3", "three", "c@example.com", 1200), ("u4", "four", "d@example.com", None)]


def _messages():
    """Made-up usage over two hours, with records of equal time, late ones, and one a day late."""
    rng, rows = random.Random(4), []
    for offset in range(240):
        recorded = T0 + dt.timedelta(seconds=30 * (offset // 3))
        event = recorded - dt.timedelta(minutes=rng.choice([0, 0, 0, 5, 50]))
        payload = {"timestamp": int(event.timestamp()), "id": rng.choice(["u1", "u2", "u3", "u4", "u9"]), "antenna_id": "a",
                   "bytes": rng.choice([30, 60, None, -20, 90]), "app": "chat"}
        rows.append((None, json.dumps(payload).encode(), "usage-events", offset % 3, offset, recorded, 0))
    late = {"timestamp": int(T0.timestamp()), "id": "u1", "antenna_id": "a", "bytes": 10**9, "app": "chat"}
    rows.append((None, json.dumps(late).encode(), "usage-events", 0, 240, T0 + dt.timedelta(hours=25), 0))
    return sorted(rows, key=lambda r: (r[5], r[3], r[4]))


def _expected(messages):
    usage, alerts = {}, {}
    for row in messages:
        event = json.loads(row[1])
        hour = dt.datetime.fromtimestamp(event["timestamp"] // 3600 * 3600, dt.timezone.utc)
        if row[5] >= hour + dt.timedelta(hours=25):
            continue
        for user in {u for u in USERS if u[0] == event["id"] and u[3] is not None}:
            key = (user[0], user[2], user[3], hour)
            usage[key] = usage.get(key, 0) + (event["bytes"] or 0) * USERS.count(user)
            if usage[key] > user[3]:
                alerts.setdefault(key, (usage[key], row[5]))
    return sorted((*key, *value) for key, value in alerts.items())


@pytest.mark.parametrize("cuts, kind", [([], ParquetStore), ([100], VersionedStore), ([1, 62, 150, 240], ParquetStore)])
def test_alerts_do_not_depend_on_micro_batches(spark, tmp_path, cuts, kind):
    messages, store = _messages(), kind(str(tmp_path / "tables"))
    users = spark.createDataFrame(USERS, USER_SCHEMA)
    for start, end in zip([0, *cuts], [*cuts, len(messages)]):
        part = spark.createDataFrame(messages[start:end], MESSAGE_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
        stream = read_message_files(spark, str(tmp_path / "source"))
        await_all([start_alerts(stream, users, store, str(tmp_path / "checkpoint"), "alerts", partitions=2)])
    utc = lambda value: value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value
    found = sorted((tuple(map(utc, row)) for row in store.read(spark, "alerts", ALERT_SCHEMA).collect()), key=str)
    expected = _expected(messages)
    assert found == sorted(expected, key=str) and len(expected) == 5


def test_users_of_an_hour_share_groups(spark, tmp_path):
    """Python is called for at most ``USER_SHARES`` groups an hour, however many users send messages."""
    names = [f"u{number}" for number in range(3 * USER_SHARES)]        # made-up users, every other one over quota
    users = spark.createDataFrame([(name, name, None, 50 + 100 * (place % 2)) for place, name in enumerate(names)], USER_SCHEMA)
    rows = [(None, json.dumps({"timestamp": int(T0.timestamp()), "id": name, "antenna_id": "a", "bytes": 60, "app": "chat"}).encode(),
             "usage-events", 0, offset, T0, 0) for offset, name in enumerate(names)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "source"))
    store = ParquetStore(str(tmp_path / "tables"))
    query = start_alerts(read_message_files(spark, str(tmp_path / "source")), users, store, str(tmp_path / "checkpoint"), "alerts", partitions=2)
    await_all([query])
    assert sorted(row.id for row in store.read(spark, "alerts", ALERT_SCHEMA).collect()) == sorted(names[::2])
    assert 0 < max(step["stateOperators"][0]["numRowsTotal"] for step in query.recentProgress) <= USER_SHARES
