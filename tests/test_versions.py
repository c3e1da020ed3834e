"""Tables whose readers see a change as a whole or not at all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bytetally.plans.restatement import apply_user_changes, restate_quota
from bytetally.schemas import METRIC_SCHEMA, QUOTA_SCHEMA, USER_SCHEMA
from bytetally.sinks.versions import VersionedStore

from tests import fixtures


def _at(day, hour):
    return dt.datetime(2024, 1, day, hour)


def _rows(spark, *rows):
    return spark.createDataFrame([(when, name, value, "t") for when, name, value in rows], METRIC_SCHEMA)


def _values(df):
    return sorted(r.value for r in df.collect())


@pytest.fixture
def store(spark, tmp_path):
    store = VersionedStore(str(tmp_path))
    store.append(_rows(spark, (_at(1, 0), "a", 1), (_at(1, 1), "a", 2), (_at(1, 1), "b", 2), (_at(2, 0), "a", 3), (None, "a", 4)), "t")
    return store


def test_readers_see_the_old_hours_or_the_new(spark, store):
    before = store.read(spark, "t")
    store.replace_times(spark, "t", _rows(spark, (_at(1, 1), "a", 20), (_at(3, 0), "a", 30)))
    assert _values(before) == [1, 2, 2, 3, 4]
    assert _values(store.read(spark, "t")) == [1, 3, 4, 20, 30]
    store.replace_times(spark, "t", _rows(spark), _rows(spark, (_at(1, 0), "", 0), (_at(1, 1), "", 0)))
    assert _values(store.read(spark, "t")) == [3, 4, 30]


def test_a_write_that_fails_changes_nothing(spark, store):
    broken = _rows(spark, (_at(1, 0), "a", 9), (_at(2, 0), "a", 0)).withColumn(
        "value", F.when(F.col("value") == 0, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("value")))
    for write in (lambda: store.append(broken, "t"), lambda: store.replace_all(spark, "t", broken)):
        with pytest.raises(Exception, match="stopped"):
            write()
        assert _values(store.read(spark, "t")) == [1, 2, 2, 3, 4]


def test_a_table_replaced_by_rows_of_its_own(spark, store):
    store.replace_all(spark, "t", store.read(spark, "t").where("value > 2"))
    assert _values(store.read(spark, "t")) == [3, 4]


def test_a_batch_is_written_once(spark, store):
    batch = _rows(spark, (_at(5, 0), "a", 50))
    assert store.write_batch(spark, "t", batch, 0) and not store.write_batch(spark, "t", batch, 0)
    assert _values(store.read(spark, "t")) == [1, 2, 2, 3, 4, 50]


def test_empty_and_missing_tables(spark, tmp_path):
    store = VersionedStore(str(tmp_path))
    assert not store.exists(spark, "t")
    store.create(spark, "t", METRIC_SCHEMA)
    store.create(spark, "t", QUOTA_SCHEMA)
    assert store.read(spark, "t").columns == METRIC_SCHEMA.fieldNames() and _values(store.read(spark, "t")) == []


def test_restating_quotas_twice_changes_nothing(spark, tmp_path):
    """u1 is over 200 bytes at 10:00 only, and at 11:00 too once the quota is 5; the earlier report stays."""
    store = VersionedStore(str(tmp_path))
    store.append(fixtures.users(spark), "user_metadata")
    old = [("a@example.com", 201, 200, _at(1, 10)), ("gone@example.com", 9, 1, _at(1, 11)), ("x@example.com", 1, 0, None)]
    store.append(spark.createDataFrame(old, QUOTA_SCHEMA), "user_quota_limit")
    changes = spark.createDataFrame([("u1", "one", "a@example.com", 5), ("u7", "x", "g@example.com", 1), (None, "n", "n", 1),
                                     ("u2", "two", "b@example.com", 1), ("u2", "two", "b@example.com", 2)], USER_SCHEMA)
    for _ in range(2):
        apply_user_changes(spark, store, changes)
        restate_quota(spark, store, fixtures.archive(spark), "2024-01-01T10:30:00Z")
        report = {(r.email, r.usage, r.quota) for r in store.read(spark, "user_quota_limit").collect()}
        assert report == {("a@example.com", 201, 200), ("a@example.com", 7, 5), ("x@example.com", 1, 0)}
        assert {(r.id, r.quota) for r in store.read(spark, "user_metadata").collect()} == {
            ("u1", 5), ("u2", 100), ("u3", 50), ("u4", 50), ("u5", None), ("u6", 10), ("u7", 1)}
    assert store.read(spark, "user_rejects").count() == 6
