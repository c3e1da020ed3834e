"""Audits and profiles of the archive, the messages, the users and the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytetally.operators import audits, profiles
from bytetally.plans import inputs

UNKNOWN_USER_EVENTS_SQL = """
SELECT a.id, count(*) AS events, CAST(sum(a.bytes) AS BIGINT) AS bytes,
       min(a."timestamp") AS first_seen, max(a."timestamp") AS last_seen
FROM usage_archive a
WHERE NOT EXISTS (SELECT 1 FROM user_metadata u WHERE u.id = a.id)
GROUP BY a.id
"""

DUPLICATE_USER_IDS_SQL = """
WITH variants AS (
  SELECT id, name, email, quota, count(*) AS n
  FROM user_metadata WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT quota) AS quotas,
       count(*) = 1 AS identical
FROM variants GROUP BY id HAVING sum(n) >= 2
"""

SHARED_EMAIL_USERS_SQL = """
SELECT email, count(DISTINCT id) AS users
FROM user_metadata WHERE email IS NOT NULL AND id IS NOT NULL
GROUP BY email HAVING count(DISTINCT id) >= 2
"""

REDELIVERED_MESSAGES_SQL = """
SELECT value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM usage_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

ARCHIVE_PARTITION_MISMATCH_SQL = """
SELECT *, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS expected_hour
FROM usage_archive
WHERE NOT ("year" IS NOT DISTINCT FROM year(timezone('UTC', "timestamp"))
       AND "month" IS NOT DISTINCT FROM month(timezone('UTC', "timestamp"))
       AND "day" IS NOT DISTINCT FROM day(timezone('UTC', "timestamp"))
       AND "hour" IS NOT DISTINCT FROM hour(timezone('UTC', "timestamp")))
"""

PUBLISHED_DUPLICATE_ROWS_SQL = """
SELECT "timestamp", id, value, type, count(*) AS copies
FROM published_hourly GROUP BY ALL HAVING count(*) >= 2
"""


def unknown_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archived events per user id that has no user row; counted in no metric."""
    return audits.unknown_user_events(inputs.archive(spark, folder), inputs.users(spark, folder))


def duplicate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """User ids held by several rows, which multiply usage and can raise false breaches."""
    return audits.duplicate_user_ids(inputs.users(spark, folder))


def shared_email_users(spark: SparkSession, folder: str) -> DataFrame:
    """Emails shared by several user ids: merged in user totals, checked apart for quota."""
    return audits.shared_email_users(inputs.users(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once on the topic (each delivery is counted)."""
    return audits.redelivered_messages(inputs.messages(spark, folder))


def archive_partition_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows filed under partition values other than the UTC fields of their time."""
    return audits.archive_partition_mismatch(inputs.archive(spark, folder))


def published_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeated in the published hourly table by replayed appends."""
    return audits.repeated_metric_rows(inputs.published_hourly(spark, folder))


def event_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour, the 50th, 95th and 99th percentile of arrival lag in seconds."""
    return profiles.event_lag_quantiles(inputs.messages(spark, folder))
