"""Micro-batch sinks that a replayed batch cannot write twice.

``foreachBatch`` is at-least-once: after a failure Spark delivers the last
uncommitted micro-batch again with the same batch id. The store records the
query and batch id with the rows and skips a batch that is already committed; a
write that failed half-way left nothing committed and is simply done again.

A skipped batch is still run to the end through the no-op sink: a stateful
query commits its state stores while its batch is computed, and fails when
``foreachBatch`` returns without computing every partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class BatchIdWriter:
    """``foreachBatch`` callable appending each micro-batch to ``table`` of ``store`` once."""

    def __init__(self, store, table: str):
        self.store = store
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store.write_batch(batch.sparkSession, self.table, batch, batch_id):
            batch.write.format("noop").mode("overwrite").save()


class EnrichingWriter:
    """``foreachBatch`` callable joining each micro-batch to freshly read users.

    ``load_users`` is called for every micro-batch, so users added while the
    stream runs are matched from the next batch on; earlier unmatched events
    are not revisited.
    """

    def __init__(self, load_users: Callable[[], DataFrame], store, table: str,
                 broadcast_limit_bytes: int | None = None):
        self.load_users = load_users
        self.writer = BatchIdWriter(store, table)
        self.broadcast_limit_bytes = broadcast_limit_bytes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from bytetally.operators.enrich import DEFAULT_BROADCAST_LIMIT_BYTES, enrich

        limit = self.broadcast_limit_bytes or DEFAULT_BROADCAST_LIMIT_BYTES
        self.writer(enrich(batch, self.load_users(), limit), batch_id)
