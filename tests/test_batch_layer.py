"""The batch layer on hand-built rows: every output of a run, and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

from bytetally.operators.audits import archive_partition_mismatch
from bytetally.operators.multiset import rows_to_add
from bytetally.plans import hourly, inputs
from bytetally.plans.batch_layer import backfill, run_hour
from bytetally.schemas import METRIC_SCHEMA, PARTITION_COLUMNS, QUOTA_SCHEMA
from bytetally.sinks.dimension import TableNames
from bytetally.sinks.historical import write_repaired
from bytetally.sinks.store import ParquetStore
from bytetally.sources.archive import read_archive

from tests import fixtures

TEN = dt.datetime(2024, 1, 1, 10, 0)


def _setup(spark):
    root = tempfile.mkdtemp(prefix="run-batch-")
    archive = f"{root}/data"
    fixtures.archive(spark).write.partitionBy(*PARTITION_COLUMNS).parquet(archive)
    store = ParquetStore(f"{root}/tables")
    store.append(fixtures.users(spark), TableNames().users)
    return root, archive, store


def test_one_hour_run_writes_all_outputs(spark):
    root, archive, store = _setup(spark)
    run_hour(spark, "2024-01-01T11:30:00+01:00", archive, f"{root}/historical", store)
    totals = store.read(spark, "bytes_hourly", METRIC_SCHEMA).collect()
    assert {r["timestamp"] for r in totals} == {TEN}
    assert len(totals) == 4 + 4 + 3
    quota = [tuple(r) for r in store.read(spark, "user_quota_limit", QUOTA_SCHEMA).collect()]
    assert quota == [("a@example.com", 201, 200, TEN)]
    assert read_archive(spark, f"{root}/historical").count() == 10


def test_replay_safe_rerun_adds_nothing(spark):
    root, archive, store = _setup(spark)
    for _ in range(3):
        run_hour(spark, "2024-01-01T10:00:00Z", archive, f"{root}/historical", store,
                 replay_safe=True)
    assert store.read(spark, "bytes_hourly", METRIC_SCHEMA).count() == 11
    assert store.read(spark, "user_quota_limit", QUOTA_SCHEMA).count() == 1
    assert read_archive(spark, f"{root}/historical").count() == 10


def test_backfill_equals_hourly_runs(spark):
    root, archive, store = _setup(spark)
    backfill(spark, archive, f"{root}/historical", store)
    one_by_one = ParquetStore(f"{root}/hourly")
    one_by_one.append(fixtures.users(spark), TableNames().users)
    for hour in ("2024-01-01T10:00:00Z", "2024-01-01T11:00:00Z"):
        run_hour(spark, hour, archive, f"{root}/historical2", one_by_one)
    for table, schema in (("bytes_hourly", METRIC_SCHEMA), ("user_quota_limit", QUOTA_SCHEMA)):
        a = store.read(spark, table, schema)
        b = one_by_one.read(spark, table, schema)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert read_archive(spark, f"{root}/historical").count() == 11


def test_repaired_archive_gives_whole_totals(spark, odd, tmp_path):
    """After a repair no row is misfiled, no total is split between runs, and a second repair changes nothing."""
    path, again = str(tmp_path / "repaired"), str(tmp_path / "again")
    write_repaired(inputs.archive(spark, odd), path)
    repaired = read_archive(spark, path)
    assert archive_partition_mismatch(inputs.archive(spark, odd)).count() > 0 and archive_partition_mismatch(repaired).count() == 0
    write_repaired(repaired, again)
    assert rows_to_add(read_archive(spark, again), repaired).count() == rows_to_add(repaired, read_archive(spark, again)).count() == 0
    store = ParquetStore(str(tmp_path / "store"))
    backfill(spark, path, str(tmp_path / "historical"), store, users=inputs.users(spark, odd))
    totals, whole = store.read(spark, "bytes_hourly", METRIC_SCHEMA), hourly.hourly_all_metrics(spark, odd)
    assert rows_to_add(totals, whole).count() == rows_to_add(whole, totals).count() == 0 and whole.count() > 0
