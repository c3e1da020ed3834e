"""Corrections of published hours: changed users and quotas, and totals computed anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.functions.time import to_utc
from bytetally.operators.enrich import broadcast_if_small, enrich_for_totals
from bytetally.operators.quota import users_over_quota
from bytetally.schemas import QUOTA_SCHEMA, USER_SCHEMA
from bytetally.sinks.dimension import TableNames, check_new_users
from bytetally.sinks.store import StagingArea, stage


def apply_user_changes(spark: SparkSession, store, changes: DataFrame, rejects: str = "user_rejects",
                       names: TableNames = TableNames()) -> None:
    """Replace the rows of each accepted id of ``changes`` by its new one, and add new ids.

    Rejected rows go to the table ``rejects`` with their reason. Other users keep their
    rows, repeated ones included. Applying the same changes again alters nothing in the
    user table.
    """
    with StagingArea(spark) as area:
        accepted, rejected = check_new_users(changes)
        accepted = stage(accepted, area)
        ids = broadcast_if_small(accepted.select("id"))
        others = store.read(spark, names.users, USER_SCHEMA).join(ids, "id", "left_anti")
        store.replace_all(spark, names.users, others.select(*USER_SCHEMA.fieldNames()).unionByName(accepted))
        store.append(rejected, rejects)


def restate_quota(spark: SparkSession, store, archive: DataFrame, since: dt.datetime | str,
                  names: TableNames = TableNames()) -> None:
    """Report users over quota anew for every archived hour that starts at ``since`` or later.

    The rows of those hours are replaced in one commit, also where no user is over
    quota any more. Earlier hours keep the quotas then in force.
    """
    since = F.lit(to_utc(since))
    later = archive.where(F.col("timestamp") >= since).select("timestamp", "id", "bytes")
    hour = F.window("timestamp", "1 hour").start
    later = later.where(hour >= since)
    users = store.read(spark, names.users, USER_SCHEMA)
    over = users_over_quota(enrich_for_totals(later, users, "1 hour", keys=()))
    store.replace_times(spark, names.quota, over.select(*QUOTA_SCHEMA.fieldNames()), later.select(hour.alias("timestamp")))
