"""Watermark, late rows, restart and replay of the streaming metrics, step by step."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

from bytetally.operators.decode import decode_events
from bytetally.operators.totals import SPEED_METRICS
from bytetally.plans.speed_layer import SpeedLayerPaths, run_speed_layer, start_metrics
from bytetally.schemas import MESSAGE_SCHEMA, METRIC_SCHEMA, USER_SCHEMA
from bytetally.sinks.store import ParquetStore
from bytetally.sources.messages import read_message_files
from bytetally.streaming.runs import await_all
from bytetally.streaming.sinks import BatchIdWriter

T0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)


def _at(minute, second=0):
    return T0 + dt.timedelta(minutes=minute, seconds=second)


def _append_messages(spark, source, events, first_offset):
    # Made-up usage messages for the test.
    rows = []
    for i, (when, user, size) in enumerate(events):
        payload = json.dumps({"timestamp": int(when.timestamp()), "id": user, "antenna_id": "a1",
                              "bytes": size, "app": "chat"})
        rows.append((user.encode(), payload.encode(), "usage-events", 0, first_offset + i, when, 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_watermark_steps_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    source = os.path.join(root, "source")
    store = ParquetStore(os.path.join(root, "tables"))
    users = spark.createDataFrame([("u1", "one", "a@example.com", 100)], USER_SCHEMA)
    steps = [
        ([(_at(0), "u1", 100), (_at(4, 59), "u1", 50), (_at(5, 30), "u1", 7)], []),
        ([(_at(3), "u1", 1), (_at(30), "u9", 999)], []),
        ([(_at(6), "u1", 3)], [(_at(0), "u1", 151)]),
        ([(_at(2), "u1", 1000), (_at(5, 10), "u1", 20)], [(_at(0), "u1", 151)]),
        ([(_at(11), "u1", 5)], [(_at(0), "u1", 151), (_at(5), "u1", 30)]),
    ]
    offset = 0
    for events, expected in steps:
        _append_messages(spark, source, events, offset)
        offset += len(events)
        query = start_metrics(decode_events(read_message_files(spark, source)), users, store,
                              os.path.join(root, "checkpoint"), "bytes", SPEED_METRICS[1:2])
        await_all([query])
        got = sorted((r["timestamp"].replace(tzinfo=dt.timezone.utc), r["id"], r["value"])
                     for r in store.read(spark, "bytes", METRIC_SCHEMA).collect())
        assert got == expected


def test_replayed_batch_is_written_once(spark):
    root = tempfile.mkdtemp(prefix="run-sink-")
    store = ParquetStore(root)
    writer = BatchIdWriter(store, "bytes")
    rows = spark.createDataFrame([(T0, "a1", 5, "antenna_total_bytes"),
                                  (T0, "a1", 5, "antenna_total_bytes")], METRIC_SCHEMA)
    writer(rows, 0)
    writer(rows, 0)
    writer(rows, 1)
    assert store.read(spark, "bytes", METRIC_SCHEMA).count() == 4


def test_speed_layer_archives_everything_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-speed-")
    source = os.path.join(root, "source")
    store = ParquetStore(os.path.join(root, "tables"))
    paths = SpeedLayerPaths(os.path.join(root, "storage"), os.path.join(root, "checkpoints"))
    users = spark.createDataFrame([("u1", "one", "a@example.com", 100)], USER_SCHEMA)
    _append_messages(spark, source, [(_at(0), "u1", 1), (_at(1), "u9", 2)], 0)
    run_speed_layer(spark, read_message_files(spark, source), users, store, paths)
    _append_messages(spark, source, [(_at(7), "u1", 3), (_at(7), "u1", 3)], 2)
    run_speed_layer(spark, read_message_files(spark, source), users, store, paths)
    archived = spark.read.parquet(os.path.join(root, "storage", "data"))
    assert archived.count() == 4
    assert sorted(r["hour"] for r in archived.collect()) == [10, 10, 10, 10]
    got = [(r["timestamp"].minute, r["id"], r["value"], r["type"])
           for r in store.read(spark, "bytes", METRIC_SCHEMA).collect()]
    assert sorted(got) == [(0, "a1", 1, "antenna_total_bytes"), (0, "chat", 1, "app_total_bytes"),
                           (0, "u1", 1, "user_total_bytes")]


def test_speed_layer_quarantines_undecodable_records(spark):
    root = tempfile.mkdtemp(prefix="run-quarantine-")
    source = os.path.join(root, "source")
    store = ParquetStore(os.path.join(root, "tables"))
    paths = SpeedLayerPaths(os.path.join(root, "storage"), os.path.join(root, "checkpoints"))
    users = spark.createDataFrame([("u1", "one", "a@example.com", 100)], USER_SCHEMA)
    _append_messages(spark, source, [(_at(0), "u1", 1)], 0)
    # Made-up undecodable records for the test.
    bad = [(None, b"not json", "usage-events", 0, 1, _at(0), 0),
           (None, None, "usage-events", 0, 2, _at(0), 0)]
    spark.createDataFrame(bad, MESSAGE_SCHEMA).write.mode("append").parquet(source)
    run_speed_layer(spark, read_message_files(spark, source), users, store, paths, quarantine=True)
    assert spark.read.parquet(os.path.join(root, "storage", "data")).count() == 1
    quarantined = spark.read.parquet(paths.quarantine).collect()
    assert sorted((r["offset"], r["raw"]) for r in quarantined) == [(1, "not json"), (2, None)]


def test_failed_query_stops_the_others(spark):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="run-fail-")
    healthy = (spark.readStream.format("rate").option("rowsPerSecond", 5).load()
               .writeStream.format("noop").option("checkpointLocation", f"{root}/a").start())
    failing = (spark.readStream.format("rate").option("rowsPerSecond", 5).load()
               .select(F.when(F.col("value") > 3, F.raise_error(F.lit("made-up failure")))
                       .otherwise(F.col("value")).alias("v"))
               .writeStream.format("noop").option("checkpointLocation", f"{root}/b").start())
    try:
        await_all([healthy, failing], timeout_seconds=120)
    except Exception as err:
        assert "made-up failure" in str(err)
    else:
        raise AssertionError("the failure was not raised")
    assert not healthy.isActive


def test_archive_readers_ignore_uncommitted_files(spark):
    root = tempfile.mkdtemp(prefix="run-uncommitted-")
    source = os.path.join(root, "source")
    _append_messages(spark, source, [(_at(0), "u1", 1), (_at(1), "u2", 2)], 0)
    from bytetally.streaming.archive import start_archive

    await_all([start_archive(decode_events(read_message_files(spark, source)), f"{root}/archive")])
    data = f"{root}/archive/data"
    # Made-up leftover of an interrupted batch: a file the sink never committed.
    leftover = spark.read.parquet(data).limit(1)
    leftover.write.mode("overwrite").parquet(f"{root}/leftover")
    stray = [f for f in os.listdir(f"{root}/leftover") if f.endswith(".parquet")][0]
    shutil.copyfile(f"{root}/leftover/{stray}", f"{data}/year=2024/month=1/day=1/hour=10/{stray}")
    assert spark.read.parquet(data).count() == 2
    _append_messages(spark, source, [(_at(2), "u1", 3)], 2)
    await_all([start_archive(decode_events(read_message_files(spark, source)), f"{root}/archive")])
    assert spark.read.parquet(data).count() == 3


def test_archive_writes_few_files_per_hour(spark):
    from bytetally.streaming.archive import start_archive

    root = tempfile.mkdtemp(prefix="run-few-files-")
    source = os.path.join(root, "source")
    for part in range(6):
        _append_messages(spark, source, [(_at(part), f"u{part}-{i}", i) for i in range(20)], part * 20)
    await_all([start_archive(decode_events(read_message_files(spark, source)), f"{root}/archive", files_per_hour=2)])
    hours = {}
    for folder, _, files in os.walk(f"{root}/archive/data"):
        hours[folder] = sum(name.endswith(".parquet") for name in files)
    assert spark.read.parquet(f"{root}/archive/data").count() == 120
    assert max(hours.values()) <= 2


def test_batch_replayed_after_a_crash_is_not_written_twice(spark):
    root = tempfile.mkdtemp(prefix="run-replay-")
    source = os.path.join(root, "source")
    checkpoint = os.path.join(root, "checkpoint")
    store = ParquetStore(os.path.join(root, "tables"))
    users = spark.createDataFrame([("u1", "one", "a@example.com", 100)], USER_SCHEMA)
    _append_messages(spark, source, [(_at(0), "u1", 1), (_at(9), "u1", 2)], 0)

    def run():
        await_all([start_metrics(decode_events(read_message_files(spark, source)), users, store,
                                 checkpoint, "bytes", SPEED_METRICS)])
        return sorted(tuple(r) for r in store.read(spark, "bytes", METRIC_SCHEMA).collect())

    first = run()
    assert len(first) == 3
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Simulate a crash after the sink wrote batch `last` but before Spark recorded it:
    # neither the commit marker nor its checksum exists yet.
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    assert run() == first


def test_second_checkpoint_on_a_table_adds_its_rows(spark):
    root = tempfile.mkdtemp(prefix="run-second-")
    source = os.path.join(root, "source")
    store = ParquetStore(os.path.join(root, "tables"))
    users = spark.createDataFrame([("u1", "one", "a@example.com", 100)], USER_SCHEMA)
    _append_messages(spark, source, [(_at(0), "u1", 1), (_at(9), "u1", 2)], 0)
    counts = []
    for checkpoint in ("first", "second", "second"):
        await_all([start_metrics(decode_events(read_message_files(spark, source)), users, store,
                                 os.path.join(root, checkpoint), "bytes", SPEED_METRICS)])
        counts.append(store.read(spark, "bytes", METRIC_SCHEMA).count())
    assert counts == [3, 6, 6]


def test_enriched_stream_without_known_users_is_empty(spark, small, monkeypatch):
    from bytetally.plans import inputs, streams

    monkeypatch.setattr(inputs, "users", lambda spark, folder: spark.createDataFrame([], USER_SCHEMA))
    assert streams.enrich_events_stream(spark, small).count() == 0


def test_metric_query_reads_the_topic_once_for_all_metrics(spark):
    root = tempfile.mkdtemp(prefix="run-once-")
    source = os.path.join(root, "source")
    store = ParquetStore(os.path.join(root, "tables"))
    users = spark.createDataFrame([("u1", "one", "a@example.com", 100)], USER_SCHEMA)
    _append_messages(spark, source, [(_at(0), "u1", 1), (_at(9), "u1", 2)], 0)
    query = start_metrics(decode_events(read_message_files(spark, source)), users, store,
                          os.path.join(root, "checkpoint"), "bytes", SPEED_METRICS)
    await_all([query])
    assert all(len(p["sources"]) == 1 for p in query.recentProgress)
    types = {r["type"] for r in store.read(spark, "bytes", METRIC_SCHEMA).collect()}
    assert types == {"antenna_total_bytes", "user_total_bytes", "app_total_bytes"}
    assert os.listdir(os.path.join(root, "checkpoint", "state"))
