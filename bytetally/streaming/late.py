"""Side output of the rows a watermarked window aggregation drops as late.

Spark drops a row from an append-mode window aggregation when its window
closed in an earlier micro-batch. Batch k evicts the windows whose end is at
most its watermark W(k), the latest event time of batches before k minus the
delay, after adding batch k's rows; rows of batch k are dropped when their
window end is at most W(k - 1), the watermark the previous batch evicted
with. This sink records the latest event time of every micro-batch beside
the late rows, keyed by batch id, so a replayed batch sees the same
watermark and writes nothing new.

Run it on the same enriched stream, with the same trigger, as the metric
query. With a file source at a fixed number of files per trigger both queries
see the same data micro-batches, and the late rows are exactly those the
metrics left out. (A metric query that also runs a no-data batch between two
data batches evicts with a newer watermark there; then this side output is a
lower bound.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bytetally.sinks.store import streaming_query_id
from bytetally.streaming.metrics import WATERMARK_DELAY, WINDOW

_MARK_SCHEMA = T.StructType([T.StructField("max_event_time", T.TimestampType())])


class LateRowsWriter:
    """``foreachBatch`` callable appending each micro-batch's late rows to ``table``.

    ``store`` is a :class:`~bytetally.sinks.store.ParquetStore`; the marks
    table is read from its folder.
    """

    def __init__(self, store, table: str, marks_table: str, duration: str = WINDOW,
                 delay: str = WATERMARK_DELAY):
        self.store = store
        self.table = table
        self.marks_table = marks_table
        self.duration = duration
        self.delay = delay

    def late_mark(self, spark, batch_id: int):
        """Latest event time of the batches before ``batch_id - 1``; late rows are behind it."""
        if not self.store.exists(spark, self.marks_table):
            return None
        marks = spark.read.parquet(self.store.path(self.marks_table))
        row = (marks.where((F.col("query_id") == streaming_query_id(spark)) & (F.col("batch_id") < batch_id - 1))
               .agg(F.max("max_event_time").alias("m")).first())
        return None if row is None else row["m"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = self.late_mark(spark, batch_id)
        if latest is not None:
            watermark = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {self.delay}")
            late = batch.where(F.col("timestamp").isNotNull()
                               & (F.window("timestamp", self.duration).end <= watermark))
        else:
            late = batch.where(F.lit(False))
        self.store.write_batch(spark, self.table, late, batch_id)
        mark = batch.agg(F.max("timestamp").alias("max_event_time"))
        self.store.write_batch(spark, self.marks_table, mark, batch_id)
