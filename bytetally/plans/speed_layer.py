"""The speed layer: decode the usage topic, archive it, publish 5-minute totals.

Two streaming queries read the topic: the archive query appends every decoded
message to the hour-partitioned archive, and the metric query joins decoded
events to the users and publishes closed 5-minute totals per antenna, user id
and app to the ``bytes`` table through a batch-id-checked sink. Both keep a
checkpoint, so a stopped layer resumes without loss or duplicates, and open
window state survives a restart.

The user dimension is joined as a static table: a JDBC dimension is queried
again for every micro-batch, so users added while the stream runs are
matched from the next batch on. A Parquet dimension's file list is fixed
when the query starts; to follow a growing Parquet dimension without a
restart, enrich in ``foreachBatch`` with
:class:`~bytetally.streaming.sinks.EnrichingWriter`, which reads it afresh.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bytetally.operators.decode import decode_events, decode_with_status, split_valid
from bytetally.operators.enrich import enrich
from bytetally.operators.totals import SPEED_METRICS
from bytetally.sinks.dimension import TableNames
from bytetally.streaming.archive import start_archive
from bytetally.streaming.metrics import stream_totals
from bytetally.streaming.runs import STATE_PARTITIONS, await_all, start_file_sink, state_partitions, trigger_options
from bytetally.streaming.sinks import BatchIdWriter


@dataclass(frozen=True)
class SpeedLayerPaths:
    """Storage of the speed layer: the archive root and the checkpoint root."""

    storage_root: str
    checkpoint_root: str

    @property
    def metrics_checkpoint(self) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/metrics"

    @property
    def quarantine(self) -> str:
        return f"{self.storage_root.rstrip('/')}/quarantine"


def start_metrics(decoded: DataFrame, users: DataFrame, store, checkpoint: str,
                  table: str = TableNames().bytes, metrics=SPEED_METRICS,
                  trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start the metric query: join, watermark, 5-minute totals, batch-id-checked sink.

    ``partitions`` sets the number of state partitions on the query's first
    start (see :func:`~bytetally.streaming.runs.state_partitions`).
    """
    totals = stream_totals(enrich(decoded, users), metrics)
    writer = (totals.writeStream.outputMode("append")
              .foreachBatch(BatchIdWriter(store, table))
              .option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(trigger)))
    with state_partitions(decoded.sparkSession, partitions):
        return writer.start()


def start_speed_layer(spark: SparkSession, messages: DataFrame, users: DataFrame, store,
                      paths: SpeedLayerPaths, names: TableNames = TableNames(),
                      trigger: dict | None = None, quarantine: bool = False,
                      partitions: int | None = None) -> list[StreamingQuery]:
    """Start the archive and metric queries over the message stream ``messages``.

    ``messages`` comes from :func:`bytetally.sources.messages.read_kafka_messages`
    or :func:`~bytetally.sources.messages.read_message_files`. With
    ``quarantine``, records that do not decode go with their partition, offset
    and raw text to ``<storage_root>/quarantine`` instead of the archive; they
    never reach the metrics either way.
    """
    queries = []
    if quarantine:
        valid, invalid = split_valid(decode_with_status(messages))
        queries.append(start_file_sink(invalid, paths.quarantine,
                                       f"{paths.checkpoint_root.rstrip('/')}/quarantine",
                                       trigger=trigger))
        archived = valid
    else:
        archived = decode_events(messages)
    queries.append(start_archive(archived, paths.storage_root, trigger))
    queries.append(start_metrics(decode_events(messages), users, store, paths.metrics_checkpoint,
                                 names.bytes, SPEED_METRICS, trigger, partitions))
    return queries


def run_speed_layer(spark: SparkSession, messages: DataFrame, users: DataFrame, store,
                    paths: SpeedLayerPaths, names: TableNames = TableNames(),
                    quarantine: bool = False, partitions: int = STATE_PARTITIONS) -> None:
    """Drain the available messages through the speed layer, then stop."""
    await_all(start_speed_layer(spark, messages, users, store, paths, names, None, quarantine,
                                partitions))
