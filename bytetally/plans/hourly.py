"""Hourly and 5-minute byte totals and quota reports over the whole archive.

Each job joins the archive to the users once and aggregates; the SQL
constants state the same results for DuckDB over tables registered under
their names, and the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytetally.operators.enrich import enrich_for_totals
from bytetally.operators.profiles import active_users_per_antenna, busiest_hours
from bytetally.operators.quota import quota_usage
from bytetally.operators.quota import users_over_quota as over_quota
from bytetally.operators.totals import HOURLY_METRICS, SPEED_METRICS, all_metric_totals
from bytetally.plans import inputs
from bytetally.schemas import ANTENNA_TOTAL_BYTES, APP_TOTAL_BYTES, USER_TOTAL_BYTES

ENRICHED_ARCHIVE_SQL = """
SELECT a."timestamp", a.id, a.antenna_id, a.bytes, a.app,
       a."year", a."month", a."day", a."hour", u.name, u.email, u.quota
FROM usage_archive a JOIN user_metadata u ON a.id = u.id
"""


def _bucket(seconds: int) -> str:
    return f'to_timestamp(floor(epoch("timestamp") / {seconds}) * {seconds})'


def _totals_sql(key: str, tag: str, seconds: int) -> str:
    return f"""
SELECT {_bucket(seconds)} AS "timestamp", CAST({key} AS VARCHAR) AS id,
       CAST(sum(bytes) AS BIGINT) AS value, '{tag}' AS type
FROM ({ENRICHED_ARCHIVE_SQL}) enriched
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


HOURLY_ANTENNA_BYTES_SQL = _totals_sql("antenna_id", ANTENNA_TOTAL_BYTES, 3600)
HOURLY_USER_BYTES_SQL = _totals_sql("email", USER_TOTAL_BYTES, 3600)
HOURLY_APP_BYTES_SQL = _totals_sql("app", APP_TOTAL_BYTES, 3600)
HOURLY_ALL_METRICS_SQL = "\nUNION ALL\n".join(
    [HOURLY_ANTENNA_BYTES_SQL, HOURLY_USER_BYTES_SQL, HOURLY_APP_BYTES_SQL])
FIVE_MINUTE_BYTES_SQL = "\nUNION ALL\n".join(
    _totals_sql(key, tag, 300) for key, tag in SPEED_METRICS)

USERS_OVER_QUOTA_SQL = f"""
SELECT email, CAST(sum(bytes) AS BIGINT) AS usage, quota, hour_start AS "timestamp"
FROM (SELECT *, {_bucket(3600)} AS hour_start FROM ({ENRICHED_ARCHIVE_SQL}) e
      WHERE "timestamp" IS NOT NULL) enriched
GROUP BY id, email, quota, hour_start
HAVING sum(bytes) > quota
"""

ENRICH_EVENTS_BATCH_SQL = ENRICHED_ARCHIVE_SQL

HOURLY_QUOTA_USAGE_SQL = f"""
SELECT hour_start AS "timestamp", id, email, CAST(sum(bytes) AS BIGINT) AS usage, quota,
       CASE WHEN quota <> 0 THEN CAST(sum(bytes) AS DOUBLE) / quota END AS share
FROM (SELECT *, {_bucket(3600)} AS hour_start FROM ({ENRICHED_ARCHIVE_SQL}) e
      WHERE "timestamp" IS NOT NULL) enriched
GROUP BY id, email, quota, hour_start
"""

ACTIVE_USERS_PER_ANTENNA_HOUR_SQL = f"""
SELECT {_bucket(3600)} AS "timestamp", antenna_id, CAST(count(DISTINCT id) AS DOUBLE) AS users
FROM ({ENRICHED_ARCHIVE_SQL}) enriched
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


ANTENNA_BUSY_HOURS_SQL = f"""
WITH hours AS (
  SELECT antenna_id, {_bucket(3600)} AS hour_start, CAST(sum(bytes) AS BIGINT) AS hour_bytes
  FROM usage_archive WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND bytes IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(timezone('UTC', hour_start) AS DATE) AS "day", antenna_id,
       arg_min(hour_start, (-hour_bytes, hour_start)) AS busy_hour,
       max(hour_bytes) AS busy_bytes, CAST(sum(hour_bytes) AS BIGINT) AS day_bytes
FROM hours GROUP BY 1, 2
"""


def antenna_busy_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each antenna's busiest hour of every day."""
    return busiest_hours(inputs.archive(spark, folder))


def enrich_events_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Archived events joined to their user rows (nine event columns, then name, email, quota)."""
    return inputs.enriched_archive(spark, folder)


def _for_totals(spark: SparkSession, folder: str, duration: str = "1 hour",
                keys: tuple[str, ...] = ("antenna_id", "app")) -> DataFrame:
    """Enriched events; ``keys`` are the event columns, besides the user, that a job groups by."""
    return enrich_for_totals(inputs.archive(spark, folder), inputs.users(spark, folder), duration, keys)


def hourly_antenna_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per antenna and UTC hour over the whole archive, known users only."""
    return all_metric_totals(_for_totals(spark, folder, keys=("antenna_id",)), (HOURLY_METRICS[0],), "1 hour")


def hourly_user_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per user email and UTC hour; users sharing an email merge."""
    return all_metric_totals(_for_totals(spark, folder, keys=()), (HOURLY_METRICS[1],), "1 hour")


def hourly_app_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per application and UTC hour, known users only."""
    return all_metric_totals(_for_totals(spark, folder, keys=("app",)), (HOURLY_METRICS[2],), "1 hour")


def hourly_all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All three hourly metrics in one long table, from one join and one shuffle."""
    return all_metric_totals(_for_totals(spark, folder), HOURLY_METRICS, "1 hour")


def five_minute_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The speed layer's 5-minute totals recomputed from the archive, without a watermark.

    Used to repair published streaming totals: every archived row counts, late
    or not. The user metric is keyed by user id, as in the speed layer.
    """
    return all_metric_totals(_for_totals(spark, folder, "5 minutes"), SPEED_METRICS, "5 minutes")


def users_over_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose bytes in an hour exceed their hourly quota, over the whole archive."""
    return over_quota(_for_totals(spark, folder, keys=()))


def active_users_per_antenna_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known users per antenna and UTC hour."""
    return active_users_per_antenna(_for_totals(spark, folder, keys=("antenna_id",)))


def hourly_quota_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC hour with traffic: usage, quota and the share of the quota used."""
    return quota_usage(_for_totals(spark, folder, keys=()))
