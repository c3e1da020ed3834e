"""Distribution profiles: arrival lag per hour, and active users and busiest hours per antenna."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.functions.decode import decode_payload, payload_columns
from bytetally.functions.time import utc_date, utc_hour_start
from bytetally.operators.totals import checked_sum

# Size parameter of the KLL quantile sketches: the rank error is about 0.3%
# at k = 2000, well inside one percentile.
LAG_SKETCH_K = 2000

# Sketches per hour before the final merge. Each hour is split into this many
# groups by a hash of the record identity, so no single task merges the
# partial sketches of a whole hour.
LAG_SALT_BUCKETS = 64


def event_lag_quantiles(messages: DataFrame, quantiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """Per UTC hour of event time: ``timestamp, records, p50, p95, p99`` of arrival lag.

    Lag is the record timestamp minus the decoded event time, in seconds with
    fractions; negative lags are kept and every delivery counts. Quantiles
    come from KLL sketches built per (hour, bucket) and merged per hour.
    """
    parsed = messages.select("partition", "offset", F.col("timestamp").alias("_record_time"),
                             payload_columns(F.col("value")))
    decoded = parsed.select("partition", "offset", "_record_time",
                            decode_payload()[0].alias("_event_time"))
    lags = decoded.where(F.col("_event_time").isNotNull()).select(
        utc_hour_start(F.col("_event_time")).alias("timestamp"),
        F.pmod(F.xxhash64("partition", "offset"), F.lit(LAG_SALT_BUCKETS)).alias("_bucket"),
        ((F.unix_micros("_record_time") - F.unix_micros("_event_time")) / 1e6).alias("lag"),
    )
    buckets = lags.groupBy("timestamp", "_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("lag", LAG_SKETCH_K).alias("sketch"))
    hours = buckets.groupBy("timestamp").agg(
        F.sum("n").alias("records"), F.kll_merge_agg_double("sketch", LAG_SKETCH_K).alias("sketch"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return hours.select("timestamp", "records", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n)
        for q, n in zip(quantiles, names)])


def active_users_per_antenna(enriched: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Distinct user ids per window and antenna: ``timestamp, antenna_id, users``.

    The count is exact. Register sketches (HyperLogLog++ and the DataSketches
    HLL) were off by one user in groups of 14 to 18 users, more than 5%, so the
    job counts distinct ids instead: Spark first deduplicates
    ``(window, antenna, id)`` with a partial aggregation, shuffles those
    triples by all three columns (a hot antenna spreads over many tasks), then
    counts per group.
    """
    grouped = (enriched.where(F.col("timestamp").isNotNull())
               .groupBy(F.window("timestamp", duration).start.alias("timestamp"), "antenna_id")
               .agg(F.count_distinct("id").alias("users")))
    return grouped.select("timestamp", "antenna_id", F.col("users").cast("double").alias("users"))


def busiest_hours(events: DataFrame) -> DataFrame:
    """``day, antenna_id, busy_hour, busy_bytes, day_bytes`` per antenna and UTC day with traffic.

    Events of unknown users load an antenna as well, so ``events`` are not joined.
    Of hours with equal sums the earliest counts. Events are summed per hour first;
    only those sums are compared.
    """
    whole = events.where("timestamp is not null and antenna_id is not null and bytes is not null")
    hours = (whole.groupBy("antenna_id", F.window("timestamp", "1 hour").start.alias("hour"))
             .agg(checked_sum("bytes").alias("bytes")))
    rank = F.struct("bytes", (-F.unix_seconds("hour")).alias("earliest"))
    days = (hours.groupBy(utc_date(F.col("hour")).alias("day"), "antenna_id")
            .agg(F.max(rank).alias("busiest"), checked_sum("bytes").alias("day_bytes")))
    return days.select("day", "antenna_id", F.timestamp_seconds(-F.col("busiest.earliest")).alias("busy_hour"),
                       F.col("busiest.bytes").alias("busy_bytes"), "day_bytes")
