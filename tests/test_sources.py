"""Source options and time parameters."""

from __future__ import annotations

import datetime as dt

import pytest

from bytetally.functions.time import to_utc_hour
from bytetally.sources.jdbc import JdbcConnection, JdbcPartitioning, KeyHashPartitioning, jdbc_read_options
from bytetally.sources.messages import kafka_options

UTC = dt.timezone.utc


@pytest.mark.parametrize("instant,expected", [
    ("2024-01-01T11:45:10+01:00", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
    ("2024-01-01T10:59:59Z", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
    ("2024-01-01T00:30:00-05:30", dt.datetime(2024, 1, 1, 6, tzinfo=UTC)),
    (dt.datetime(2024, 1, 1, 10, 30), dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
])
def test_hour_parameter_is_converted_to_utc(instant, expected):
    assert to_utc_hour(instant) == expected


def test_kafka_options_subscribe_and_skip_lost_offsets():
    opts = kafka_options("broker-1:9092,broker-2:9092", "usage-events", "earliest")
    assert opts == {"kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
                    "subscribe": "usage-events", "startingOffsets": "earliest",
                    "failOnDataLoss": "false"}


def test_jdbc_options_split_reads_and_hide_secrets():
    # Made-up credentials for the test.
    conn = JdbcConnection("jdbc:postgresql://db.example:5432/usage",
                          {"user": "reader", "password": "not-a-real-secret"})
    opts = jdbc_read_options(conn, "user_metadata",
                             JdbcPartitioning("quota", "0", "1000000", 16))
    assert opts["dbtable"] == "user_metadata"
    assert opts["numPartitions"] == "16" and opts["partitionColumn"] == "quota"
    assert "not-a-real-secret" not in repr(conn)
    assert "postgresql" not in repr(conn)


def test_kafka_options_split_micro_batches():
    opts = kafka_options("broker-1:9092", "usage-events", min_partitions=4000,
                         max_offsets_per_trigger=10_000_000)
    assert opts["minPartitions"] == "4000" and opts["maxOffsetsPerTrigger"] == "10000000"


def test_jdbc_upsert_statements_delete_then_insert():
    from bytetally.sinks.store import replace_statements

    delete, insert = replace_statements("bytes_hourly", "bytes_hourly_staging",
                                        ["timestamp", "id", "value", "type"])
    assert delete == ('DELETE FROM bytes_hourly WHERE "timestamp" IN '
                      '(SELECT "timestamp" FROM bytes_hourly_staging)')
    assert insert == ('INSERT INTO bytes_hourly ("timestamp", "id", "value", "type") '
                      'SELECT "timestamp", "id", "value", "type" FROM bytes_hourly_staging')


def test_jdbc_micro_batch_statements_name_query_and_batch():
    from bytetally.sinks.store import batch_probe, insert_statement

    assert batch_probe("bytes", "q-1", 7) == (
        'SELECT 1 AS present FROM bytes WHERE "query_id" = \'q-1\' AND "batch_id" = 7')
    assert insert_statement("bytes", "bytes_stage", ["id", "batch_id"]) == (
        'INSERT INTO bytes ("id", "batch_id") SELECT "id", "batch_id" FROM bytes_stage')


def test_key_hash_predicates_cover_every_row_once():
    """Counted in an in-process database, whose hash function takes the place of the real one."""
    import duckdb

    split = KeyHashPartitioning("id", 7, "hash")
    duckdb.sql("CREATE TEMP TABLE users AS SELECT CASE WHEN i % 50 > 0 THEN 'user-' || (i % 900) END AS id FROM range(2000) t(i)")
    parts = [duckdb.sql(f"SELECT count(*) FROM users WHERE {where}").fetchall()[0][0] for where in split.predicates()]
    assert sum(parts) == 2000 and parts[-1] == 40 and min(parts) > 0
