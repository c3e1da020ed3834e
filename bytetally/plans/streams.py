"""Streaming jobs over the message table, each drained to completion.

The message table, a file or a folder of files, is read as a file stream, which
delivers it as one micro-batch; then the query idles and stops. Results land in
a fresh run folder and are read back in batch. The SQL constants state the
closed-window results for DuckDB: with one micro-batch, W is the latest event
time among joined rows minus one minute and a window is closed when its end is
at most W.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.operators.decode import decode_events
from bytetally.operators.totals import SPEED_METRICS, all_metric_totals
from bytetally.plans import inputs
from bytetally.plans.decoding import CALENDAR_COLUMNS_SQL, DECODE_EVENTS_SQL, decode_events_sql
from bytetally.plans.speed_layer import SpeedLayerPaths, run_speed_layer, start_metrics
from bytetally.schemas import ALERT_SCHEMA, ARCHIVE_SCHEMA, ENRICHED_SCHEMA, MESSAGE_SCHEMA, METRIC_SCHEMA
from bytetally.session import run_dir
from bytetally.sinks.dimension import TableNames
from bytetally.sinks.store import ParquetStore
from bytetally.sources.messages import read_message_files
from bytetally.sources.tables import table_path
from bytetally.streaming.alerts import start_alerts
from bytetally.streaming.archive import archive_paths, start_archive
from bytetally.streaming.runs import STATE_PARTITIONS, await_all, start_file_sink
from bytetally.streaming.sinks import EnrichingWriter

NAMES = TableNames()

_JOINED_MESSAGES_SQL = f"""
SELECT d.*, u.name, u.email, u.quota
FROM ({DECODE_EVENTS_SQL}) d JOIN user_metadata u ON d.id = u.id
"""


def closed_windows_sql(metrics) -> str:
    """The 5-minute totals of ``metrics`` that one micro-batch with all messages closes."""
    parts = [f"""
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS "timestamp",
       CAST({key} AS VARCHAR) AS id, CAST(sum(bytes) AS BIGINT) AS value, '{tag}' AS type
FROM joined WHERE "timestamp" IS NOT NULL GROUP BY 1, 2""" for key, tag in metrics]
    return f"""
WITH joined AS ({_JOINED_MESSAGES_SQL}),
mark AS (SELECT max("timestamp") - INTERVAL 1 MINUTE AS w FROM joined)
SELECT * FROM ({" UNION ALL ".join(parts)}) totals
WHERE "timestamp" + INTERVAL 5 MINUTE <= (SELECT w FROM mark)
"""


STREAM_ANTENNA_BYTES_SQL = closed_windows_sql(SPEED_METRICS[:1])
STREAM_USER_BYTES_SQL = closed_windows_sql(SPEED_METRICS[1:2])
STREAM_APP_BYTES_SQL = closed_windows_sql(SPEED_METRICS[2:])
STREAM_ALL_METRICS_SQL = closed_windows_sql(SPEED_METRICS)
SPEED_LAYER_SQL = STREAM_ALL_METRICS_SQL
STREAM_METRICS_SINK_SQL = STREAM_ALL_METRICS_SQL
STREAM_ARCHIVE_SINK_SQL = CALENDAR_COLUMNS_SQL
STREAM_QUOTA_ALERTS_SQL = f"""
WITH joined AS (
  SELECT d.*, u.email, u.quota, to_timestamp(floor(epoch(d."timestamp") / 3600) * 3600) AS hour_start
  FROM ({decode_events_sql({"recorded_at": '"timestamp"', "topic": "topic", "partition": '"partition"', "offset": '"offset"'})}) d
  JOIN user_metadata u ON d.id = u.id WHERE d."timestamp" IS NOT NULL
), running AS (
  SELECT *, sum(bytes) OVER (PARTITION BY id, email, quota, hour_start
                             ORDER BY recorded_at, topic, "partition", "offset") AS usage
  FROM joined WHERE recorded_at < hour_start + INTERVAL 25 HOURS
)
SELECT id, email, quota, hour_start AS "timestamp", CAST(usage AS BIGINT) AS usage, recorded_at AS alerted_at
FROM running WHERE usage > quota
QUALIFY row_number() OVER (PARTITION BY id, email, quota, hour_start
                           ORDER BY recorded_at, topic, "partition", "offset") = 1
"""
MESSAGE_FILE_STREAM_SOURCE_SQL = "SELECT * FROM usage_messages"
ENRICH_EVENTS_STREAM_SQL = _JOINED_MESSAGES_SQL

SPEED_BATCH_RECONCILE_SQL = f"""
WITH joined AS ({_JOINED_MESSAGES_SQL}),
batch AS (
  {" UNION ALL ".join(f'''
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS "timestamp",
         CAST({key} AS VARCHAR) AS id, '{tag}' AS type, CAST(sum(bytes) AS BIGINT) AS batch_value
  FROM joined WHERE "timestamp" IS NOT NULL GROUP BY 1, 2''' for key, tag in SPEED_METRICS)}
),
stream AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS "timestamp", id, type,
         CAST(sum(value) AS BIGINT) AS stream_value
  FROM ({STREAM_ALL_METRICS_SQL}) s GROUP BY 1, 2, 3
)
SELECT b."timestamp", b.id, b.type, b.batch_value, s.stream_value,
       CAST(coalesce(b.batch_value, 0) - coalesce(s.stream_value, 0) AS BIGINT) AS missing
FROM batch b LEFT JOIN stream s
  ON b."timestamp" = s."timestamp" AND b.type = s.type AND b.id IS NOT DISTINCT FROM s.id
"""


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message table of ``folder`` as a file stream.

    File streams take a single file only from a pattern, so the name is written as one.
    """
    return read_message_files(spark, table_path(folder, f"{{{inputs.MESSAGES}}}"))


def message_file_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the message files, read as a stream with the declared schema."""
    out = run_dir(spark, "messages")
    await_all([start_file_sink(message_stream(spark, folder), f"{out}/data", f"{out}/checkpoint")])
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/data")


def stream_archive_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The archive after the stream drained: every decoded message, filed by UTC hour."""
    root = run_dir(spark, "archive")
    await_all([start_archive(decode_events(message_stream(spark, folder)), root)])
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_paths(root)[0])


def _stream_metrics(spark: SparkSession, folder: str, metrics) -> DataFrame:
    root = run_dir(spark, "metrics")
    store = ParquetStore(f"{root}/tables")
    query = start_metrics(decode_events(message_stream(spark, folder)), inputs.users(spark, folder),
                          store, f"{root}/checkpoint", NAMES.bytes, metrics,
                          partitions=STATE_PARTITIONS)
    await_all([query])
    return store.read(spark, NAMES.bytes, METRIC_SCHEMA)


def stream_antenna_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Closed 5-minute windows of bytes per antenna, known users only."""
    return _stream_metrics(spark, folder, SPEED_METRICS[:1])


def stream_user_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Closed 5-minute windows of bytes per user id."""
    return _stream_metrics(spark, folder, SPEED_METRICS[1:2])


def stream_app_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Closed 5-minute windows of bytes per application, known users only."""
    return _stream_metrics(spark, folder, SPEED_METRICS[2:])


def stream_all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All three 5-minute metrics from one query: one read, join, watermark and checkpoint."""
    return _stream_metrics(spark, folder, SPEED_METRICS)


def stream_metrics_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes table after the metric query drained, each micro-batch written once."""
    return _stream_metrics(spark, folder, SPEED_METRICS)


def speed_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Run the speed layer over the message table; returns the published 5-minute totals."""
    root = run_dir(spark, "speed")
    store = ParquetStore(f"{root}/tables")
    paths = SpeedLayerPaths(f"{root}/storage", f"{root}/checkpoints")
    run_speed_layer(spark, message_stream(spark, folder), inputs.users(spark, folder), store, paths,
                    NAMES)
    return store.read(spark, NAMES.bytes, METRIC_SCHEMA)


def stream_quota_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per user and hour, at the message that takes the user over quota."""
    root = run_dir(spark, "alerts")
    store = ParquetStore(f"{root}/tables")
    await_all([start_alerts(message_stream(spark, folder), inputs.users(spark, folder), store, f"{root}/checkpoint",
                            "quota_alerts", partitions=STATE_PARTITIONS)])
    return store.read(spark, "quota_alerts", ALERT_SCHEMA)


def enrich_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed events joined to users read afresh for every micro-batch."""
    root = run_dir(spark, "enriched")
    store = ParquetStore(f"{root}/tables")
    writer = EnrichingWriter(lambda: inputs.users(spark, folder), store, "enriched")
    query = (decode_events(message_stream(spark, folder)).writeStream.foreachBatch(writer)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    await_all([query])
    return store.read(spark, "enriched", ENRICHED_SCHEMA)


def speed_batch_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and metric, batch totals of the messages beside what the stream published.

    ``missing`` is what the speed layer withheld (open windows and late rows).
    """
    stream = stream_all_metrics(spark, folder)
    batch_side = all_metric_totals(
        inputs.enriched_messages(spark, folder), SPEED_METRICS, "1 hour").withColumnRenamed(
        "value", "batch_value")
    stream_side = (stream.select(F.window("timestamp", "1 hour").start.alias("timestamp"),
                                 "id", "type", "value")
                   .groupBy("timestamp", "id", "type").agg(F.sum("value").alias("stream_value")))
    cond = ((batch_side["timestamp"] == stream_side["timestamp"])
            & (batch_side["type"] == stream_side["type"])
            & batch_side["id"].eqNullSafe(stream_side["id"]))
    joined = batch_side.join(stream_side, cond, "left")
    return joined.select(
        batch_side["timestamp"], batch_side["id"], batch_side["type"], "batch_value",
        "stream_value",
        (F.coalesce("batch_value", F.lit(0)) - F.coalesce("stream_value", F.lit(0))).alias("missing"))

