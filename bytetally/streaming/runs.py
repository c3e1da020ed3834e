"""Starting and draining streaming queries."""

from __future__ import annotations

import contextlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


#: State partitions of a new stateful query unless the caller sets another number.
STATE_PARTITIONS = 32


def trigger_options(trigger: dict | None) -> dict:
    """Trigger keyword arguments; ``None`` drains what is available, then stops."""
    return trigger if trigger is not None else {"availableNow": True}


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: tuple[str, ...] = (), trigger: dict | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Append ``df`` to a file sink; readers of ``path`` see committed files only."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(trigger)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def await_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait until every query has stopped; the first failure stops the others.

    Waits on whichever query ends first (the session's query manager), so a
    failed metric query is noticed while the archive query is still running.
    With ``timeout_seconds`` the wait gives up after that long and leaves the
    queries running.
    """
    if not queries:
        return
    manager = SparkSession.active().streams
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    while True:
        failed = [q for q in queries if q.exception() is not None]
        if failed:
            for q in queries:
                if q.isActive:
                    q.stop()
            raise failed[0].exception()
        if not any(q.isActive for q in queries):
            return
        if deadline is not None and time.monotonic() >= deadline:
            return
        manager.resetTerminated()
        if any(not q.isActive for q in queries):
            wait = 1.0
        else:
            wait = 10.0 if deadline is None else max(0.1, min(10.0, deadline - time.monotonic()))
        try:
            manager.awaitAnyTermination(wait)
        except Exception:
            pass


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start stateful queries inside this block with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions (the shuffle
    partitions) in its checkpoint when it first starts; restarts keep it.
    Choose it for the state that the query will hold at its largest, not for the
    cluster of the day; a number below the session's batch setting keeps small
    micro-batches from touching hundreds of near-empty state stores. The session setting is restored on exit; ``None`` leaves it alone.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, old)
