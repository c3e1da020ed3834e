"""The standard inputs of the jobs, read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytetally.operators.decode import decode_events
from bytetally.operators.enrich import enrich
from bytetally.schemas import ARCHIVE_SCHEMA, MESSAGE_SCHEMA, METRIC_SCHEMA, QUOTA_SCHEMA, USER_SCHEMA
from bytetally.sources.tables import read_table, table_path

ARCHIVE = "usage_archive"
MESSAGES = "usage_messages"
USERS = "user_metadata"
NEW_USERS = "new_users"
PUBLISHED_HOURLY = "published_hourly"
PUBLISHED_QUOTA = "published_quota"


def archive(spark: SparkSession, folder: str) -> DataFrame:
    """The event archive with its partition values."""
    return read_table(spark, folder, ARCHIVE, ARCHIVE_SCHEMA)


def archive_path(folder: str) -> str:
    return table_path(folder, ARCHIVE)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records with the seven message columns."""
    return read_table(spark, folder, MESSAGES, MESSAGE_SCHEMA)


def users(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension."""
    return read_table(spark, folder, USERS, USER_SCHEMA)


def new_users(spark: SparkSession, folder: str) -> DataFrame:
    """A batch of users waiting to be loaded."""
    return read_table(spark, folder, NEW_USERS, USER_SCHEMA)


def published_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals written by earlier runs."""
    return read_table(spark, folder, PUBLISHED_HOURLY, METRIC_SCHEMA)


def published_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Over-quota rows written by earlier runs."""
    return read_table(spark, folder, PUBLISHED_QUOTA, QUOTA_SCHEMA)


def enriched_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The whole archive joined to the users."""
    return enrich(archive(spark, folder), users(spark, folder))


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages decoded as usage events, in batch."""
    return decode_events(messages(spark, folder))


def enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages decoded in batch and joined to the users."""
    return enrich(decoded_messages(spark, folder), users(spark, folder))
