"""Jobs that write: the batch layer, appends and upserts of published tables,
the historical copy, dimension provisioning and archive scans.

Each job writes into a fresh folder under the session's checkpoint folder
(a :class:`~bytetally.sinks.store.ParquetStore`), seeded with the published
tables where the job updates them, and returns a DataFrame over the result.
With a :class:`~bytetally.sinks.store.JdbcStore` the same calls write to a
database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.operators.totals import HOURLY_METRICS
from bytetally.plans import batch_layer, hourly, inputs
from bytetally.plans.restatement import apply_user_changes, restate_quota
from bytetally.plans.hourly import HOURLY_ALL_METRICS_SQL, USERS_OVER_QUOTA_SQL
from bytetally.schemas import ARCHIVE_SCHEMA, METRIC_SCHEMA, QUOTA_SCHEMA, USER_SCHEMA
from bytetally.session import run_dir
from bytetally.sinks.appends import append_missing, replace_hours
from bytetally.sinks.dimension import TableNames, load_users
from bytetally.sinks.historical import write_historical, write_repaired
from bytetally.sinks.store import ParquetStore
from bytetally.sinks.versions import VersionedStore
from bytetally.sources.archive import partition_hour_filter, read_archive, select_hours

# The hour the single-hour jobs run for, given with an offset on purpose:
# it is 12:00 UTC on 2026-02-04.
BATCH_HOUR = "2026-02-04T13:30:00+01:00"
# An hour inside both the archive and the published tables: 10:00 UTC on 2026-02-02.
RERUN_HOUR = "2026-02-02T11:15:00+01:00"

NAMES = TableNames()


def _hour_where(year: int, month: int, day: int, hour: int, prefix: str = "") -> str:
    return (f'{prefix}"year" = {year} AND {prefix}"month" = {month} '
            f'AND {prefix}"day" = {day} AND {prefix}"hour" = {hour}')


def _filed_where(prefix: str = "") -> str:
    return " AND ".join(f'{prefix}"{c}" IS NOT NULL' for c in ("year", "month", "day", "hour"))


_BATCH_HOUR_WHERE = _hour_where(2026, 2, 4, 12)

ARCHIVE_SCAN_ALL_SQL = "SELECT * FROM usage_archive"
ARCHIVE_HOUR_SCAN_SQL = f"SELECT * FROM usage_archive WHERE {_BATCH_HOUR_WHERE}"


def _run_totals_sql(where: str) -> str:
    parts = []
    for key, tag in HOURLY_METRICS:
        parts.append(f"""
SELECT to_timestamp(floor(epoch(a."timestamp") / 3600) * 3600) AS "timestamp",
       CAST({'u.' if key == 'email' else 'a.'}{key} AS VARCHAR) AS id,
       CAST(sum(a.bytes) AS BIGINT) AS value, '{tag}' AS type
FROM usage_archive a JOIN user_metadata u ON a.id = u.id
WHERE a."timestamp" IS NOT NULL AND {where}
GROUP BY a."year", a."month", a."day", a."hour", 1, 2""")
    return "\nUNION ALL\n".join(parts)


def _run_quota_sql(where: str) -> str:
    return f"""
SELECT u.email, CAST(sum(a.bytes) AS BIGINT) AS usage, u.quota,
       to_timestamp(floor(epoch(a."timestamp") / 3600) * 3600) AS "timestamp"
FROM usage_archive a JOIN user_metadata u ON a.id = u.id
WHERE a."timestamp" IS NOT NULL AND {where}
GROUP BY a."year", a."month", a."day", a."hour", u.id, u.email, u.quota, 4
HAVING sum(a.bytes) > u.quota"""


BATCH_LAYER_HOUR_SQL = _run_totals_sql(_hour_where(2026, 2, 4, 12, "a."))
BATCH_LAYER_BACKFILL_SQL = _run_totals_sql(_filed_where("a."))
BATCH_LAYER_RERUN_SQL = f"""
SELECT * FROM published_hourly
UNION ALL
(({_run_totals_sql(_hour_where(2026, 2, 2, 10, "a."))})
 EXCEPT ALL SELECT * FROM published_hourly)
"""
HISTORICAL_COPY_SQL = f"SELECT * FROM usage_archive WHERE {_filed_where()}"
ARCHIVE_REPAIR_SQL = """
SELECT "timestamp", id, antenna_id, bytes, app,
       year(timezone('UTC', "timestamp")) AS "year", month(timezone('UTC', "timestamp")) AS "month",
       day(timezone('UTC', "timestamp")) AS "day", hour(timezone('UTC', "timestamp")) AS "hour"
FROM usage_archive
"""
METRICS_TABLE_APPEND_SQL = f"SELECT * FROM published_hourly UNION ALL ({HOURLY_ALL_METRICS_SQL})"
HOURLY_REPLAY_SAFE_APPEND_SQL = f"""
SELECT * FROM published_hourly
UNION ALL
(({HOURLY_ALL_METRICS_SQL}) EXCEPT ALL SELECT * FROM published_hourly)
"""
QUOTA_REPLAY_SAFE_APPEND_SQL = f"""
SELECT * FROM published_quota
UNION ALL
(({USERS_OVER_QUOTA_SQL}) EXCEPT ALL SELECT * FROM published_quota)
"""
HOURLY_TOTALS_UPSERT_SQL = f"""
WITH fresh AS ({HOURLY_ALL_METRICS_SQL})
SELECT * FROM published_hourly p
WHERE p."timestamp" IS NULL OR p."timestamp" NOT IN (SELECT "timestamp" FROM fresh)
UNION ALL
SELECT * FROM fresh
"""
# The instant from which a batch of changed users counts.
CHANGE_TIME = "2026-02-01T12:00:00Z"

QUOTA_CHANGE_RESTATEMENT_SQL = f"""
WITH variants AS (SELECT DISTINCT id, name, email, quota FROM new_users WHERE id IS NOT NULL),
accepted AS (SELECT * FROM variants WHERE id IN (SELECT id FROM variants GROUP BY id HAVING count(*) = 1)),
changed AS (
  SELECT id, name, email, quota FROM user_metadata WHERE id IS NULL OR id NOT IN (SELECT id FROM accepted)
  UNION ALL SELECT * FROM accepted
), later AS (
  SELECT * FROM (SELECT *, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start FROM usage_archive)
  WHERE hour_start >= TIMESTAMPTZ '{CHANGE_TIME}'
)
SELECT email, usage, quota, "timestamp" FROM published_quota
WHERE "timestamp" IS NULL OR "timestamp" NOT IN (SELECT hour_start FROM later)
UNION ALL
SELECT u.email, CAST(sum(a.bytes) AS BIGINT), u.quota, a.hour_start FROM later a JOIN changed u ON a.id = u.id
GROUP BY u.id, u.email, u.quota, a.hour_start HAVING sum(a.bytes) > u.quota
"""
PROVISION_USER_DIMENSION_SQL = """
WITH variants AS (SELECT DISTINCT id, name, email, quota FROM new_users WHERE id IS NOT NULL),
single AS (SELECT id FROM variants GROUP BY id HAVING count(*) = 1)
SELECT id, name, email, quota FROM user_metadata
UNION ALL
SELECT v.id, v.name, v.email, v.quota FROM variants v
WHERE v.id IN (SELECT id FROM single)
  AND NOT EXISTS (SELECT 1 FROM user_metadata u WHERE u.id = v.id)
"""


def _store(spark: SparkSession, label: str) -> ParquetStore:
    return ParquetStore(run_dir(spark, label))


def archive_scan_all(spark: SparkSession, folder: str, first_hour=None, last_hour=None) -> DataFrame:
    """The whole archive with partition values as stored, optionally a range of partition hours."""
    return select_hours(inputs.archive(spark, folder), first_hour, last_hour)


def archive_hour_scan(spark: SparkSession, folder: str, hour=BATCH_HOUR) -> DataFrame:
    """The archive rows filed under one UTC hour, selected by partition values only."""
    return read_archive(spark, inputs.archive_path(folder)).where(partition_hour_filter(hour))


def batch_layer_hour(spark: SparkSession, folder: str, hour=BATCH_HOUR) -> DataFrame:
    """Run the hourly batch job for one hour; returns the hourly totals it published."""
    store = _store(spark, "batch-hour")
    batch_layer.run_hour(spark, hour, inputs.archive_path(folder), store.path("historical"),
                         store, NAMES, users=inputs.users(spark, folder))
    return store.read(spark, NAMES.bytes_hourly, METRIC_SCHEMA)


def batch_layer_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly batch job for every archived hour; returns all totals published."""
    store = _store(spark, "backfill")
    batch_layer.backfill(spark, inputs.archive_path(folder), store.path("historical"), store,
                         NAMES, users=inputs.users(spark, folder))
    return store.read(spark, NAMES.bytes_hourly, METRIC_SCHEMA)


def _seeded(spark: SparkSession, folder: str, label: str, kind=ParquetStore):
    store = kind(run_dir(spark, label))
    store.append(inputs.published_hourly(spark, folder), NAMES.bytes_hourly)
    store.append(inputs.published_quota(spark, folder), NAMES.quota)
    return store


def batch_layer_rerun(spark: SparkSession, folder: str, hour=RERUN_HOUR) -> DataFrame:
    """Rerun the batch job for a published hour without repeating published rows."""
    store = _seeded(spark, folder, "rerun")
    batch_layer.run_hour(spark, hour, inputs.archive_path(folder), store.path("historical"),
                         store, NAMES, users=inputs.users(spark, folder), replay_safe=True)
    return store.read(spark, NAMES.bytes_hourly, METRIC_SCHEMA)


def historical_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every archived hour, then the first again, into an empty historical table."""
    path = run_dir(spark, "historical")
    archive = inputs.archive(spark, folder)
    write_historical(archive, path)
    first = (archive.where(F.col("year").isNotNull()).select("year", "month", "day", "hour")
             .orderBy("year", "month", "day", "hour").first())
    if first is not None:
        write_historical(archive.where(
            (F.col("year") == first["year"]) & (F.col("month") == first["month"])
            & (F.col("day") == first["day"]) & (F.col("hour") == first["hour"])), path)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with every row under its own UTC hour, written beside the old one."""
    path = run_dir(spark, "repaired")
    write_repaired(inputs.archive(spark, folder), path)
    return read_archive(spark, path)


def metrics_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Plain append of the hourly totals to the published hourly table."""
    store = _seeded(spark, folder, "append")
    store.append(hourly.hourly_all_metrics(spark, folder), NAMES.bytes_hourly)
    return store.read(spark, NAMES.bytes_hourly, METRIC_SCHEMA)


def hourly_replay_safe_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the hourly totals, adding only rows the published table does not hold."""
    store = _seeded(spark, folder, "safe-append")
    append_missing(spark, store, NAMES.bytes_hourly, hourly.hourly_all_metrics(spark, folder))
    return store.read(spark, NAMES.bytes_hourly, METRIC_SCHEMA)


def quota_replay_safe_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the over-quota rows, adding only rows the published quota table does not hold."""
    store = _seeded(spark, folder, "safe-quota")
    append_missing(spark, store, NAMES.quota, hourly.users_over_quota(spark, folder))
    return store.read(spark, NAMES.quota, QUOTA_SCHEMA).select(*QUOTA_SCHEMA.fieldNames())


def hourly_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every published row of the recomputed hours with fresh totals, in one commit."""
    store = _seeded(spark, folder, "upsert", VersionedStore)
    replace_hours(spark, store, NAMES.bytes_hourly, hourly.hourly_all_metrics(spark, folder))
    return store.read(spark, NAMES.bytes_hourly, METRIC_SCHEMA)


def quota_change_restatement(spark: SparkSession, folder: str, since=CHANGE_TIME) -> DataFrame:
    """Apply changed users and restate the over-quota report from ``since`` on; returns the report."""
    store = _seeded(spark, folder, "restatement", VersionedStore)
    store.append(inputs.users(spark, folder), NAMES.users)
    apply_user_changes(spark, store, inputs.new_users(spark, folder), names=NAMES)
    restate_quota(spark, store, inputs.archive(spark, folder), since, NAMES)
    return store.read(spark, NAMES.quota, QUOTA_SCHEMA)


def provision_user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables and load the new users batch; returns the user table afterwards."""
    store = _store(spark, "provision")
    store.append(inputs.users(spark, folder), NAMES.users)
    load_users(spark, store, inputs.new_users(spark, folder), names=NAMES)
    return store.read(spark, NAMES.users, USER_SCHEMA)


def user_metadata_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole user dimension, rows unchanged."""
    return inputs.users(spark, folder)


USER_METADATA_SCAN_SQL = "SELECT * FROM user_metadata"
