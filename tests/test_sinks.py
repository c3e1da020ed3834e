"""Round trips of the writers: historical copy, appends, upsert and provisioning."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from bytetally.schemas import ARCHIVE_SCHEMA, METRIC_SCHEMA, USER_SCHEMA
from bytetally.sinks.appends import append_missing, replace_hours
from bytetally.sinks.dimension import REJECT_CONFLICT, REJECT_NULL_ID, TableNames, load_users
from bytetally.sinks.historical import write_historical
from bytetally.sinks.store import ParquetStore
from bytetally.sources.archive import read_archive, partition_hour_filter

from tests import fixtures

UTC = dt.timezone.utc
H10 = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
H11 = dt.datetime(2024, 1, 1, 11, tzinfo=UTC)


def _fresh_dir(label):
    return tempfile.mkdtemp(prefix=f"run-{label}-")


def test_historical_copy_keeps_other_hours(spark):
    path = _fresh_dir("hist") + "/historical"
    archive = fixtures.archive(spark)
    write_historical(archive.where(partition_hour_filter(H10)), path)
    write_historical(archive.where(partition_hour_filter(H11)), path)
    write_historical(archive.where(partition_hour_filter("2024-01-01T12:00:00Z")), path)
    write_historical(archive.where(partition_hour_filter(H10)), path)
    rows = read_archive(spark, path)
    assert rows.count() == 11
    assert sorted(r["hour"] for r in rows.select("hour").distinct().collect()) == [10, 11]


def _metric(ts, key, value, kind="antenna_total_bytes"):
    return (ts, key, value, kind)


def test_replay_safe_append_counts_repeats(spark):
    store = ParquetStore(_fresh_dir("append"))
    existing = [_metric(H10, "a1", 5), _metric(H10, "a1", 5), _metric(H10, None, None)]
    new = [_metric(H10, "a1", 5), _metric(H10, "a1", 5), _metric(H10, "a1", 5),
           _metric(H10, None, None), _metric(H11, "a2", 7)]
    store.append(spark.createDataFrame(existing, METRIC_SCHEMA), "bytes_hourly")
    rows = spark.createDataFrame(new, METRIC_SCHEMA)
    added = append_missing(spark, store, "bytes_hourly", rows)
    assert added == 2
    append_missing(spark, store, "bytes_hourly", rows)
    got = store.read(spark, "bytes_hourly", METRIC_SCHEMA)
    assert got.count() == 5
    assert got.where("id = 'a1'").count() == 3


def test_upsert_replaces_whole_hours_once(spark):
    store = ParquetStore(_fresh_dir("upsert"))
    existing = [_metric(H10, "a1", 5), _metric(H10, "old", 1, "app_total_bytes"),
                _metric(H10, "a1", 5), _metric(H11, "a9", 9), _metric(None, "x", 1)]
    store.append(spark.createDataFrame(existing, METRIC_SCHEMA), "bytes_hourly")
    fresh = spark.createDataFrame([_metric(H10, "a1", 6), _metric(H10, "a2", 2)], METRIC_SCHEMA)
    replace_hours(spark, store, "bytes_hourly", fresh)
    replace_hours(spark, store, "bytes_hourly", fresh)
    got = sorted((str(r["timestamp"]), r["id"], r["value"])
                 for r in store.read(spark, "bytes_hourly", METRIC_SCHEMA).collect())
    assert got == [("2024-01-01 10:00:00", "a1", 6), ("2024-01-01 10:00:00", "a2", 2),
                   ("2024-01-01 11:00:00", "a9", 9), ("None", "x", 1)]


def test_provisioning_checks_and_is_idempotent(spark):
    store = ParquetStore(_fresh_dir("provision"))
    names = TableNames()
    store.append(spark.createDataFrame([("u1", "one", "a@example.com", 10)], USER_SCHEMA), names.users)
    # Made-up users for the test.
    batch = spark.createDataFrame([
        ("u1", "other", "z@example.com", 99),
        ("u2", "two", "b@example.com", 20), ("u2", "two", "b@example.com", 20),
        ("u3", "three", "c@example.com", 30), ("u3", "three", "c@example.com", 31),
        (None, "nobody", None, 1),
        ("U2", "two again", "b@example.com", 20),
    ], USER_SCHEMA)
    load_users(spark, store, batch, "rejects", names)
    load_users(spark, store, batch, "rejects", names)
    users = sorted(tuple(r) for r in store.read(spark, names.users, USER_SCHEMA).collect())
    assert users == [("U2", "two again", "b@example.com", 20), ("u1", "one", "a@example.com", 10),
                     ("u2", "two", "b@example.com", 20)]
    rejects = Counter((r["id"], r["reason"]) for r in store.read(spark, "rejects").collect())
    assert rejects == {(None, REJECT_NULL_ID): 2, ("u3", REJECT_CONFLICT): 4}
    for table in (names.bytes, names.bytes_hourly, names.quota):
        assert store.exists(spark, table)


def test_archive_schema_read_back(spark):
    path = _fresh_dir("arch") + "/data"
    fixtures.archive(spark).write.partitionBy("year", "month", "day", "hour").parquet(path)
    df = read_archive(spark, path)
    assert df.schema == ARCHIVE_SCHEMA
    assert df.where("year IS NULL").count() == 1


def test_archive_range_uses_partition_values_only(spark):
    from bytetally.sources.archive import select_hours

    rows = fixtures.archive(spark).collect()
    # Made-up misfiled row for the test: its time is in hour 11 but it is filed under hour 10.
    misfiled = [(rows[0]["timestamp"].replace(hour=11), "u1", "a1", 1, "chat", 2024, 1, 1, 10)]
    archive = fixtures.archive(spark).unionByName(spark.createDataFrame(misfiled, ARCHIVE_SCHEMA))
    assert select_hours(archive, "2024-01-01T10:00:00Z", "2024-01-01T10:59:00Z").count() == 11
    assert select_hours(archive, "2024-01-01T11:00:00Z").count() == 1
    assert select_hours(archive, None, "2024-01-01T10:00:00+00:00").count() == 11
    assert select_hours(archive).count() == 13


def test_staging_area_removes_only_its_own_folder(spark):
    import os

    from bytetally.sinks.store import StagingArea, stage

    keep = _fresh_dir("keep")
    with StagingArea(spark) as area:
        staged = stage(spark.createDataFrame([_metric(H10, "a1", 5)], METRIC_SCHEMA), area)
        assert staged.count() == 1
        root = area.root
        assert os.path.exists(root)
    assert not os.path.exists(root)
    assert os.path.exists(keep)


def test_provisioned_stream_table_takes_batches(spark):
    from bytetally.sinks.dimension import create_tables
    from bytetally.streaming.sinks import BatchIdWriter

    store = ParquetStore(_fresh_dir("stream-table"))
    create_tables(spark, store)
    rows = spark.createDataFrame([_metric(H10, "a1", 5)], METRIC_SCHEMA)
    BatchIdWriter(store, "bytes")(rows, 0)
    BatchIdWriter(store, "bytes")(rows, 0)
    got = store.read(spark, "bytes", METRIC_SCHEMA)
    assert got.columns == ["timestamp", "id", "value", "type"] and got.count() == 1
