"""Windowed byte totals in the long metric layout ``timestamp, id, value, type``.

Windows are tumbling, aligned to the Unix epoch, half-open and labelled by
their start; rows with a null time are in no window and empty windows give no
row. A null key is its own group. ``value`` sums the non-null bytes (null when
there are none); a sum outside the 64-bit range fails the job.

Several metrics are computed in one pass: each event is expanded into one
``(id, type)`` row per metric and grouped once by ``(window, type, id)``. The
partial aggregation before the shuffle folds each task's rows per group, so a
hot antenna or app costs one row per task rather than one per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytetally.schemas import ANTENNA_TOTAL_BYTES, APP_TOTAL_BYTES, USER_TOTAL_BYTES

# Metrics of the hourly batch layer: the user metric is keyed by email.
HOURLY_METRICS: tuple[tuple[str, str], ...] = (
    ("antenna_id", ANTENNA_TOTAL_BYTES),
    ("email", USER_TOTAL_BYTES),
    ("app", APP_TOTAL_BYTES),
)

# Metrics of the speed layer: the user metric is keyed by user id.
SPEED_METRICS: tuple[tuple[str, str], ...] = (
    ("antenna_id", ANTENNA_TOTAL_BYTES),
    ("id", USER_TOTAL_BYTES),
    ("app", APP_TOTAL_BYTES),
)

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def checked_sum(column: str) -> Column:
    """Sum of a BIGINT column that fails if it is outside the 64-bit range.

    The upper and lower halves of the numbers are summed apart, so a sum that only
    passes through larger values is right in any order of the rows, for up to 2^31
    rows in a group.
    """
    upper = F.sum(F.shiftright(column, 32)).cast("decimal(20,0)")
    lower = F.sum(F.col(column).bitwiseAND(F.lit(0xFFFFFFFF))).cast("decimal(20,0)")
    total = upper * F.lit(1 << 32).cast("decimal(10,0)") + lower
    return F.when(total.isNull() | total.between(_LONG_MIN, _LONG_MAX), total.cast("long")).otherwise(
        F.raise_error(F.lit("byte total outside the 64-bit range")).cast("long"))


def windowed_totals(events: DataFrame, key: str, metric_type: str,
                    duration: str = "1 hour") -> DataFrame:
    """Sum of ``bytes`` per ``duration`` window and ``key``, tagged ``metric_type``."""
    return all_metric_totals(events, ((key, metric_type),), duration)


def metric_keys(metrics: Sequence[tuple[str, str]]) -> list[Column]:
    """``id, type`` columns for ``metrics``: a projection for one metric, a generator for several."""
    if len(metrics) == 1:
        key, tag = metrics[0]
        return [F.col(key).cast("string").alias("id"), F.lit(tag).alias("type")]
    return [F.inline(F.array(*[
        F.struct(F.col(key).cast("string").alias("id"), F.lit(tag).alias("type"))
        for key, tag in metrics
    ]))]


def metric_rows(events: DataFrame, metrics: Sequence[tuple[str, str]],
                duration: str, by: Sequence[str] = ()) -> DataFrame:
    """One ``window start, bytes, id, type`` row (plus ``by``) per event and metric."""
    return (events.where(F.col("timestamp").isNotNull())
            .select(*by, F.window("timestamp", duration).start.alias("timestamp"), "bytes",
                    *metric_keys(metrics)))


def all_metric_totals(events: DataFrame, metrics: Sequence[tuple[str, str]] = HOURLY_METRICS,
                      duration: str = "1 hour", by: Sequence[str] = ()) -> DataFrame:
    """Totals of every metric in ``metrics`` from one scan and one shuffle.

    ``by`` adds grouping columns that are not output, such as the archive hour
    a batch run read, so one pass gives the rows of several separate runs.
    """
    rows = metric_rows(events, metrics, duration, by)
    return (rows.groupBy(*by, "timestamp", "type", "id")
            .agg(checked_sum("bytes").alias("value"))
            .select("timestamp", "id", "value", "type"))


# Kind of the per-user usage rows that :func:`report_rows` adds beside the metrics.
USAGE_KIND = "user_usage"


def report_rows(events: DataFrame, metrics: Sequence[tuple[str, str]] = HOURLY_METRICS,
                duration: str = "1 hour", by: Sequence[str] = ()) -> DataFrame:
    """Metric totals and per-user usage of enriched ``events`` from one aggregation.

    Each event is expanded into one row per metric, keyed ``(k1)`` by the
    metric's key, plus one usage row keyed ``(k1, k2, k3) = (id, email,
    quota)``; a single grouping by ``(by, window, kind, k1, k2, k3)`` then
    yields every output of an hourly run, so the join and the shuffle happen
    once. Split the result with :func:`split_report`.
    """
    kinds = [F.struct(F.col(key).cast("string").alias("k1"), F.lit(None).cast("string").alias("k2"),
                      F.lit(None).cast("long").alias("k3"), F.lit(tag).alias("kind"))
             for key, tag in metrics]
    kinds.append(F.struct(F.col("id").cast("string").alias("k1"), F.col("email").alias("k2"),
                          F.col("quota").cast("long").alias("k3"), F.lit(USAGE_KIND).alias("kind")))
    rows = (events.where(F.col("timestamp").isNotNull())
            .select(*by, F.window("timestamp", duration).start.alias("timestamp"), "bytes",
                    F.inline(F.array(*kinds))))
    return (rows.groupBy(*by, "timestamp", "kind", "k1", "k2", "k3")
            .agg(checked_sum("bytes").alias("value")))


def split_report(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(metric totals, users over quota)`` of :func:`report_rows` output.

    Over-quota rows are the usage groups whose sum is strictly above the quota.
    """
    totals = report.where(F.col("kind") != USAGE_KIND).select(
        "timestamp", F.col("k1").alias("id"), "value", F.col("kind").alias("type"))
    over = report.where((F.col("kind") == USAGE_KIND) & (F.col("value") > F.col("k3"))).select(
        F.col("k2").alias("email"), F.col("value").alias("usage"), F.col("k3").alias("quota"),
        "timestamp")
    return totals, over
