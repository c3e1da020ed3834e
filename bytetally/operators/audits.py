"""Data-quality reports over the archive, the messages, the users and the metric tables.

Each report is one grouping or anti-join, so it partitions by its key and
aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.functions.time import utc_calendar_fields, utc_hour_start
from bytetally.operators.enrich import DEFAULT_BROADCAST_LIMIT_BYTES, broadcast_if_small
from bytetally.operators.totals import checked_sum
from bytetally.schemas import ARCHIVE_SCHEMA, METRIC_SCHEMA


def unknown_user_events(events: DataFrame, users: DataFrame,
                        broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Per id without a user row: ``id, events, bytes, first_seen, last_seen``.

    These events are archived but counted in no metric. Null ids are unknown
    and form one row with a null id. Events are summed per id before the users
    are looked up, so the join sees a row per id.
    """
    per_id = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("events"),
        checked_sum("bytes").alias("bytes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    known = broadcast_if_small(users.select("id").where(F.col("id").isNotNull()),
                               broadcast_limit_bytes)
    return per_id.join(known, on="id", how="left_anti")


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """Ids held by several user rows: ``id, rows, quotas, identical``.

    ``quotas`` counts the distinct non-null quotas; ``identical`` is true when
    all rows of the id are equal, nulls equal to nulls.
    """
    grouped = users.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("quota").alias("quotas"),
        F.count_distinct(F.struct("name", "email", "quota")).alias("_variants"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "id", "rows", "quotas", (F.col("_variants") == 1).alias("identical"))


def shared_email_users(users: DataFrame) -> DataFrame:
    """Emails (exact text) held by two or more distinct non-null ids: ``email, users``."""
    pairs = users.where(F.col("email").isNotNull() & F.col("id").isNotNull())
    counted = pairs.groupBy("email").agg(F.count_distinct("id").alias("users"))
    return counted.where(F.col("users") >= 2)


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once, grouped by exact value bytes.

    Columns: ``value, copies, first_offset, last_offset, first_seen,
    last_seen``. Null values are left out; empty values form one group.

    One grouping by the exact bytes reads and shuffles the topic once; a payload
    that is repeated very often is folded before the shuffle.
    """
    grouped = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return grouped.where(F.col("copies") >= 2)


def archive_partition_mismatch(archive: DataFrame) -> DataFrame:
    """Archive rows whose partition values differ from the UTC fields of their time.

    Nulls compare as values: a null time with all-null partition values
    matches, a null on one side only does not. Adds ``expected_hour``, the time
    truncated to its UTC hour.
    """
    expected = utc_calendar_fields(F.col("timestamp"))
    agree = None
    for name, expr in expected.items():
        same = F.col(name).eqNullSafe(expr)
        agree = same if agree is None else agree & same
    return archive.where(~agree).select(
        *ARCHIVE_SCHEMA.fieldNames(), utc_hour_start(F.col("timestamp")).alias("expected_hour"))


def repeated_metric_rows(metrics: DataFrame) -> DataFrame:
    """Metric rows present two or more times, with ``copies``; nulls equal nulls."""
    cols = METRIC_SCHEMA.fieldNames()
    grouped = metrics.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select(*cols, "copies")
