"""Provisioning: creating the tables and loading new users into the dimension.

A batch of users is checked before loading: a row without an id is rejected;
exact repeated rows count once; an id whose rows still differ is rejected with
all its rows. Accepted ids already in the dimension are skipped, so existing
rows are never changed and loading the same batch twice adds nothing. Rejected
rows go to a quarantine table with their reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.operators.enrich import broadcast_if_small
from bytetally.schemas import METRIC_SCHEMA, QUOTA_SCHEMA, STREAM_METRIC_SCHEMA, USER_SCHEMA
from bytetally.sinks.store import StagingArea, stage

REJECT_NULL_ID = "null id"
REJECT_CONFLICT = "id with differing rows"


@dataclass(frozen=True)
class TableNames:
    """Names of the four tables the jobs use."""

    users: str = "user_metadata"
    bytes: str = "bytes"
    bytes_hourly: str = "bytes_hourly"
    quota: str = "user_quota_limit"


def create_tables(spark: SparkSession, store, names: TableNames = TableNames()) -> None:
    """Create the user, 5-minute, hourly and quota tables where absent.

    The 5-minute table carries the ``query_id`` and ``batch_id`` of the micro-batch
    that wrote each row, which the streaming sink uses to skip replayed batches.
    """
    store.create(spark, names.users, USER_SCHEMA)
    store.create(spark, names.bytes, STREAM_METRIC_SCHEMA)
    store.create(spark, names.bytes_hourly, METRIC_SCHEMA)
    store.create(spark, names.quota, QUOTA_SCHEMA)


def check_new_users(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: one row per accepted id; rejected rows with ``reason``."""
    batch = batch.select(*USER_SCHEMA.fieldNames())
    null_ids = batch.where(F.col("id").isNull()).withColumn("reason", F.lit(REJECT_NULL_ID))
    variants = batch.where(F.col("id").isNotNull()).distinct()
    per_id = variants.groupBy("id").agg(F.count(F.lit(1)).alias("_variants"))
    conflicting = per_id.where(F.col("_variants") > 1).select("id")
    conflicts = batch.join(conflicting, on="id", how="left_semi").withColumn(
        "reason", F.lit(REJECT_CONFLICT))
    accepted = variants.join(per_id.where(F.col("_variants") == 1).select("id"),
                             on="id", how="left_semi")
    rejected = null_ids.unionByName(conflicts.select(*USER_SCHEMA.fieldNames(), "reason"))
    return accepted.select(*USER_SCHEMA.fieldNames()), rejected


def load_users(spark: SparkSession, store, batch: DataFrame, quarantine_table: str = "user_rejects",
               names: TableNames = TableNames()) -> int:
    """Create the tables if absent and load the accepted new ids of ``batch``.

    Returns the number of rows added to the user table.
    """
    create_tables(spark, store, names)
    accepted, rejected = check_new_users(batch)
    existing = store.read(spark, names.users, USER_SCHEMA).select("id").where(F.col("id").isNotNull())
    with StagingArea(spark, "provision") as area:
        fresh = stage(accepted.join(broadcast_if_small(existing), on="id", how="left_anti"), area)
        store.append(fresh, names.users)
        store.append(rejected, quarantine_table)
        return fresh.count()
