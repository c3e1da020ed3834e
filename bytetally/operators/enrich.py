"""Joining usage events to the user dimension.

The dimension is broadcast only after its size has been measured: the sum of
its column widths, computed by one small aggregation, must be below
``broadcast_limit_bytes``. A larger dimension is joined by a shuffle on ``id``;
adaptive execution then splits the partitions of very heavy users (one user
can hold a tenth of all events) instead of sending them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bytetally.schemas import ENRICHED_COLUMNS

DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Per-row overhead assumed for hashed broadcast rows (row header, fixed-width
# slots, hash-table entry), on top of the data.
_ROW_OVERHEAD_BYTES = 64


def measured_bytes(df: DataFrame) -> int:
    """Upper estimate of the in-memory size of ``df``: data widths plus row overhead."""
    widths = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    total = sum(widths[1:], widths[0]) + F.lit(_ROW_OVERHEAD_BYTES)
    row = df.select(F.sum(total.cast("long")).alias("bytes")).first()
    return int(row["bytes"] or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its measured size is at most ``limit_bytes``."""
    if limit_bytes > 0 and measured_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


def enrich(events: DataFrame, users: DataFrame,
           broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Inner join of ``events`` to ``users`` on exact ``id`` equality.

    An event whose id has two user rows gives two rows; events of unknown users
    and null ids give none. The result has the event columns in their order,
    then ``name, email, quota``. Works for batch and streaming events; on a
    stream the dimension is read again for every micro-batch.
    """
    dim = users.select("id", *ENRICHED_COLUMNS).where(F.col("id").isNotNull())
    dim = broadcast_if_small(dim, broadcast_limit_bytes)
    joined = events.join(dim, on="id", how="inner")
    return joined.select(*events.columns, *ENRICHED_COLUMNS)


def enrich_for_totals(events: DataFrame, users: DataFrame, duration: str,
                      keys: tuple[str, ...] = ("antenna_id", "app"), by: tuple[str, ...] = (),
                      broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Enriched events for windowed totals, folded before the join when it must shuffle.

    With a dimension under the broadcast limit this is :func:`enrich` (a
    map-side join). A larger dimension is joined by a shuffle on ``id``; the
    events are then first summed per ``(by, window start, id, keys)`` (with
    partial sums before that exchange too), so the join shuffles one row per
    group instead of one per event. Each task looks its groups up in a hash table of
    its few users, as sorting the groups would take far more memory. Totals
    computed from either form are equal:
    sums compose, null sums stay null, a repeated user row repeats the folded
    sum, and the window of a window start is that window. Rows with a null time
    are dropped, as every windowed total drops them.
    """
    from bytetally.operators.totals import checked_sum

    dim = users.select("id", *ENRICHED_COLUMNS).where(F.col("id").isNotNull())
    timed = events.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull())
    if broadcast_limit_bytes > 0 and measured_bytes(dim) <= broadcast_limit_bytes:
        joined = timed.join(F.broadcast(dim), on="id", how="inner")
        return joined.select(*events.columns, *ENRICHED_COLUMNS)
    folded = (timed.groupBy(*by, F.window("timestamp", duration).start.alias("timestamp"), "id", *keys)
              .agg(checked_sum("bytes").alias("bytes")))
    joined = folded.join(dim.hint("shuffle_hash"), on="id", how="inner")
    return joined.select(*by, "timestamp", "id", *keys, "bytes", *ENRICHED_COLUMNS)
