"""Watermarked 5-minute byte totals over a stream of enriched events.

The watermark is set after the join to the users, so only joined rows move it:
W is the latest event time among them minus the delay. A window is emitted
once, in append mode, when W reaches its end; rows arriving for a window that
has already closed are dropped. All metrics of a query share one watermark, so
each closed window has rows of every metric or none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.operators.totals import SPEED_METRICS, metric_keys

WINDOW = "5 minutes"
WATERMARK_DELAY = "1 minute"


def stream_totals(enriched: DataFrame, metrics: Sequence[tuple[str, str]] = SPEED_METRICS,
                  duration: str = WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming totals ``timestamp, id, value, type`` of ``metrics``, one stateful aggregation."""
    rows = (enriched.withWatermark("timestamp", delay)
            .where(F.col("timestamp").isNotNull())
            .select(F.window("timestamp", duration).alias("window"), "bytes", *metric_keys(metrics)))
    return (rows.groupBy("window", "type", "id")
            .agg(F.sum("bytes").alias("value"))
            .select(F.col("window.start").alias("timestamp"), "id", "value", "type"))
