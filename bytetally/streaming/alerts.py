"""Alerts on users the moment their usage within an hour passes their quota.

Spark keeps a running sum for every user and UTC hour in the query's checkpoint, so a
restart neither loses nor repeats an alert. Within a micro-batch the messages of a
user are added up in the order of their records; as the source delivers earlier
records first, the alerts don't depend on where it cuts its micro-batches.

Most users send few messages an hour, and Spark calls Python once for every group with
new messages. So a group holds a share of an hour's users, not a single one.

An hour is forgotten by a timer once no message can count for it any more: a message
recorded 24 hours or more after the end of its hour is ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bytetally.functions.decode import decode_payload, payload_columns
from bytetally.operators.enrich import broadcast_if_small
from bytetally.streaming.runs import state_partitions, trigger_options
from bytetally.streaming.sinks import BatchIdWriter

ACCEPTED_HOURS = 24         # after the end of an hour, by the time of the record
DISORDER = "1 hour"         # records may come so much later than newer ones
USER_SHARES = 128           # groups that the users of an hour are dealt to; a checkpoint keeps its number
_USER = ["id", "email", "quota"]
_SUMS = "users array<struct<id: string, email: string, quota: long, usage: long>>"    # no usage: has alerted
_HOUR = 3600
_ORDER = ["recorded_at", "topic", "partition", "offset"]


def _forgotten_after() -> int:
    """Seconds from the start of an hour until no record can count for it."""
    return (1 + ACCEPTED_HOURS) * _HOUR


def metered_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages that can count towards an alert, with their user, record and hour (epoch seconds of its start).

    Repeated user rows repeat a message's bytes, so they are folded into one row with
    the number of repeats before the join.
    """
    record = [F.col("timestamp").alias("recorded_at"), "topic", "partition", "offset"]
    events = messages.select(*record, payload_columns(F.col("value"))).select(*_ORDER, *decode_payload())
    start = F.floor(F.unix_seconds("timestamp") / _HOUR) * _HOUR
    counted = (events.where("timestamp is not null and bytes is not null").withColumn("hour", start)
               .where(F.col("recorded_at") < F.timestamp_seconds(F.col("hour") + _forgotten_after())))
    limits = (users.where("id is not null and quota is not null").groupBy(*_USER)
              .agg(F.count("*").alias("repeats")))
    return (counted.join(broadcast_if_small(limits), "id")
            .select(*_USER, "hour", *_ORDER, (F.col("bytes") * F.col("repeats")).alias("bytes")))


def _first_breaches(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new messages to the sums of their users; give a row for each that first passes its quota."""
    if state.hasTimedOut:
        state.remove()
        return
    hour = int(key[0])
    sums = {tuple(user): usage for *user, usage in state.get[0]} if state.exists else {}
    rows = pd.concat(list(batches)).sort_values(_ORDER)
    records: dict[tuple, int] = {}
    for *record, size in zip(*[rows[name].tolist() for name in [*_USER, *_ORDER, "bytes"]]):
        records[tuple(record)] = records.get(tuple(record), 0) + size    # copies of a record count at once
    alerts = []
    for (*user, recorded_at, _, _, _), size in records.items():
        usage = sums.get(tuple(user), 0)
        if usage is None:
            continue
        usage += size
        if usage > user[2]:
            alerts.append((*user, hour, usage, recorded_at))
            usage = None
        sums[tuple(user)] = usage
    if alerts:
        yield pd.DataFrame(alerts, columns=[*_USER, "hour", "usage", "alerted_at"])
    state.update(([(*user, usage) for user, usage in sums.items()],))
    state.setTimeoutTimestamp((hour + _forgotten_after()) * 1000)


def quota_alerts(messages: DataFrame, users: DataFrame, disorder: str = DISORDER, shares: int = USER_SHARES) -> DataFrame:
    """``id, email, quota, timestamp, usage, alerted_at``: one row per user and hour over quota.

    ``timestamp`` is the start of the hour, ``usage`` the sum that passed the quota and
    ``alerted_at`` the time of the record that did it. Users are told apart by id, email
    and quota; those without a quota never alert. Negative bytes count, but an alert is
    neither repeated nor withdrawn. ``messages`` is a stream; a record that comes more
    than ``disorder`` later than newer ones is left out. The state of an hour is kept in
    ``shares`` parts; take more for millions of users an hour.
    """
    metered = metered_messages(messages, users).withColumn("share", F.pmod(F.xxhash64(*_USER), F.lit(shares)))
    found = (metered.withWatermark("recorded_at", disorder).groupBy("hour", "share")
             .applyInPandasWithState(
                 _first_breaches, "id string, email string, quota long, hour long, usage long, alerted_at timestamp",
                 _SUMS, "append", GroupStateTimeout.EventTimeTimeout))
    return found.select("id", "email", "quota", F.timestamp_seconds("hour").alias("timestamp"), "usage", "alerted_at")


def start_alerts(messages: DataFrame, users: DataFrame, store, checkpoint: str, table: str,
                 trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Append the alerts to ``table`` of ``store``, each micro-batch once."""
    writer = (quota_alerts(messages, users).writeStream.outputMode("append").foreachBatch(BatchIdWriter(store, table))
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    with state_partitions(messages.sparkSession, partitions):
        return writer.start()
