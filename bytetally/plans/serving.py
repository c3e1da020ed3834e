"""Jobs that span both layers: the whole system in one run, and one table that serves their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.operators.decode import decode_events
from bytetally.operators.enrich import broadcast_if_small
from bytetally.operators.totals import HOURLY_METRICS, checked_sum
from bytetally.plans import batch_layer, hourly, inputs
from bytetally.plans.decoding import DECODE_EVENTS_SQL
from bytetally.plans.hourly import HOURLY_ALL_METRICS_SQL
from bytetally.plans.publishing import PROVISION_USER_DIMENSION_SQL
from bytetally.plans.speed_layer import SpeedLayerPaths, run_speed_layer, start_metrics
from bytetally.plans.streams import closed_windows_sql, message_stream
from bytetally.schemas import METRIC_SCHEMA, USER_SCHEMA
from bytetally.session import run_dir
from bytetally.sinks.dimension import TableNames, load_users
from bytetally.sinks.store import ParquetStore
from bytetally.streaming.runs import STATE_PARTITIONS, await_all

METERING_END_TO_END_SQL = f"""
WITH joined AS (
  SELECT d.antenna_id, d.app, d.bytes, u.email, to_timestamp(floor(epoch(d."timestamp") / 3600) * 3600) AS hour_start
  FROM ({DECODE_EVENTS_SQL}) d JOIN ({PROVISION_USER_DIMENSION_SQL}) u ON d.id = u.id WHERE d."timestamp" IS NOT NULL
)
{" UNION ALL ".join(f'''
SELECT hour_start AS "timestamp", {key} AS id, CAST(sum(bytes) AS BIGINT) AS value, '{tag}' AS type
FROM joined GROUP BY 1, 2''' for key, tag in HOURLY_METRICS)}
"""

SERVING_HOURLY_TOTALS_SQL = f"""
WITH batch AS ({HOURLY_ALL_METRICS_SQL}),
speed AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS "timestamp", id, CAST(sum(value) AS BIGINT) AS value, type
  FROM ({closed_windows_sql(HOURLY_METRICS)}) w GROUP BY 1, 2, 4
)
SELECT *, 'batch' AS layer FROM batch
UNION ALL
SELECT *, 'speed' AS layer FROM speed WHERE "timestamp" NOT IN (SELECT "timestamp" FROM batch)
"""


def run_system(spark: SparkSession, messages: DataFrame, new_users: DataFrame, store, root: str,
               names: TableNames = TableNames()) -> None:
    """Load users, stream all messages, then run the batch layer on the archive they gave.

    The archive and the historical copy are kept under ``<root>/storage``, the
    checkpoints under ``<root>/checkpoints`` and all tables in ``store``.
    """
    load_users(spark, store, new_users, names=names)
    users = store.read(spark, names.users, USER_SCHEMA)
    paths = SpeedLayerPaths(f"{root}/storage", f"{root}/checkpoints")
    run_speed_layer(spark, messages, users, store, paths, names)
    archive, historical = batch_layer.storage_paths(paths.storage_root)
    batch_layer.backfill(spark, archive, historical, store, names, users)


def metering_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole system over the message table; returns the hourly totals."""
    root = run_dir(spark, "system")
    store, names = ParquetStore(f"{root}/tables"), TableNames()
    store.append(inputs.users(spark, folder), names.users)
    run_system(spark, message_stream(spark, folder), inputs.new_users(spark, folder), store, root, names)
    return store.read(spark, names.bytes_hourly, METRIC_SCHEMA)


def serve_hours(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Hourly totals with their ``layer``: those of ``batch``, and of ``speed`` for hours without any.

    ``speed`` holds totals of shorter windows, each once.
    """
    hours = speed.withColumn("timestamp", F.window("timestamp", "1 hour").start)
    hours = hours.groupBy("timestamp", "id", "type").agg(checked_sum("value").alias("value"))
    covered = broadcast_if_small(batch.select("timestamp").distinct())
    rest = hours.join(covered, "timestamp", "left_anti").select(*batch.columns)
    return batch.withColumn("layer", F.lit("batch")).unionByName(rest.withColumn("layer", F.lit("speed")))


def serving_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One table of hourly totals from the batch layer and, for newer hours, the speed layer.

    The streamed windows are keyed by email here, as the batch totals are.
    """
    root = run_dir(spark, "serving")
    store = ParquetStore(f"{root}/tables")
    await_all([start_metrics(decode_events(message_stream(spark, folder)), inputs.users(spark, folder), store,
                             f"{root}/checkpoint", "windows", HOURLY_METRICS, partitions=STATE_PARTITIONS)])
    store.append(hourly.hourly_all_metrics(spark, folder), "hours")
    return serve_hours(store.read(spark, "hours", METRIC_SCHEMA), store.read(spark, "windows", METRIC_SCHEMA))
