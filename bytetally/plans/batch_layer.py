"""The hourly batch layer.

One run reads the archive rows filed under an hour, joins them to the users
once, appends the hourly totals per antenna, email and app to the hourly
table and the over-quota rows to the quota table, and copies the hour's
un-joined rows to the historical table.

Totals and quota usage come from one aggregation over the joined rows (see
:func:`~bytetally.operators.totals.report_rows`). Its result, bounded by the
number of output groups rather than by the events, is written once to the
shared folder and both appends read it, so no event-sized data is cached and
a lost executor costs a re-read, not a recomputation. The staged files are
removed when the run's appends are done.

Several hours run as one distributed pass: the partition hour each row was
read from is part of every grouping key, so the output is exactly the union
of separate one-hour runs (a row filed under the wrong hour still counts in
the run of its partition), without one Spark job per hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.operators.enrich import enrich_for_totals
from bytetally.operators.totals import HOURLY_METRICS, report_rows, split_report
from bytetally.schemas import PARTITION_COLUMNS, USER_SCHEMA
from bytetally.sinks.appends import append_missing
from bytetally.sinks.dimension import TableNames
from bytetally.sinks.historical import write_historical
from bytetally.sinks.store import StagingArea, stage
from bytetally.sources.archive import partition_hour_filter, read_archive

_RUN = list(PARTITION_COLUMNS)


def run_hours(spark: SparkSession, rows: DataFrame, users: DataFrame, store,
              historical_path: str, names: TableNames = TableNames(),
              replay_safe: bool = False) -> None:
    """Run the batch layer over archive ``rows`` (one or several partition hours)."""
    filed = rows.where(partition_hour_key_present())
    narrowed = filed.select("timestamp", "id", "antenna_id", "bytes", "app", *_RUN)
    enriched = enrich_for_totals(narrowed, users, "1 hour", by=tuple(_RUN))
    with StagingArea(spark, "batch-layer") as area:
        report = stage(report_rows(enriched, HOURLY_METRICS, "1 hour", by=_RUN), area)
        totals, over = split_report(report)
        if replay_safe:
            append_missing(spark, store, names.bytes_hourly, totals, staged=True)
            append_missing(spark, store, names.quota, over, staged=True)
        else:
            store.append(totals, names.bytes_hourly)
            store.append(over, names.quota)
    write_historical(filed, historical_path)


def partition_hour_key_present():
    """All four partition values are present: the row was filed under an hour."""
    cond = None
    for name in _RUN:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def run_hour(spark: SparkSession, hour: dt.datetime | str, archive_path: str,
             historical_path: str, store, names: TableNames = TableNames(),
             users: DataFrame | None = None, replay_safe: bool = False) -> None:
    """Run the batch layer for the UTC hour holding ``hour`` (any offset accepted).

    ``archive_path`` is the event archive, ``historical_path`` the historical
    table; totals and quota rows go to the tables ``names`` of ``store``. The
    users come from ``store`` unless given.
    """
    if users is None:
        users = store.read(spark, names.users, USER_SCHEMA)
    rows = read_archive(spark, archive_path).where(partition_hour_filter(hour))
    run_hours(spark, rows, users, store, historical_path, names, replay_safe)


def backfill(spark: SparkSession, archive_path: str, historical_path: str, store,
             names: TableNames = TableNames(), users: DataFrame | None = None) -> None:
    """Run the batch layer for every archived hour (rows of the null partition are not read)."""
    if users is None:
        users = store.read(spark, names.users, USER_SCHEMA)
    run_hours(spark, read_archive(spark, archive_path), users, store, historical_path, names)


def storage_paths(storage_root: str) -> tuple[str, str]:
    """``(archive, historical)`` folders kept under one storage root."""
    root = storage_root.rstrip("/")
    return f"{root}/data", f"{root}/historical"


def run_hour_in(spark: SparkSession, hour: dt.datetime | str, storage_root: str, store,
                names: TableNames = TableNames(), users: DataFrame | None = None,
                replay_safe: bool = False) -> None:
    """Run one hour with the archive in ``<storage_root>/data`` and the copy in ``/historical``."""
    archive, historical = storage_paths(storage_root)
    run_hour(spark, hour, archive, historical, store, names, users, replay_safe)
