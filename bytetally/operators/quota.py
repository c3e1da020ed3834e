"""Per-hour quota checks of enriched usage events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.operators.totals import checked_sum


def users_over_quota(enriched: DataFrame, duration: str = "1 hour",
                     by: Sequence[str] = ()) -> DataFrame:
    """``email, usage, quota, timestamp`` for each user and window above quota.

    Groups are ``(id, email, quota, window)``: users sharing an email are
    checked separately, and an id with user rows of two quotas forms two groups.
    The test is strict and per window, never cumulative; a null quota or usage
    is never reported. ``by`` adds grouping columns that are not output.
    """
    grouped = (enriched.where(F.col("timestamp").isNotNull())
               .groupBy(*by, "id", "email", "quota", F.window("timestamp", duration).alias("w"))
               .agg(checked_sum("bytes").alias("usage")))
    return (grouped.where(F.col("usage") > F.col("quota"))
            .select("email", "usage", "quota", F.col("w.start").alias("timestamp")))


def quota_usage(enriched: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Usage against quota for every user and window with traffic.

    Columns: ``timestamp, id, email, usage, quota, share`` where ``share`` is
    usage divided by quota (null for a null or zero quota or a null usage).
    Groups are those of :func:`users_over_quota`, so the rows with
    ``usage > quota`` are exactly its report.
    """
    grouped = (enriched.where(F.col("timestamp").isNotNull())
               .groupBy("id", "email", "quota", F.window("timestamp", duration).alias("w"))
               .agg(checked_sum("bytes").alias("usage")))
    share = F.when(F.col("quota") != 0, F.col("usage") / F.col("quota"))
    return grouped.select(F.col("w.start").alias("timestamp"), "id", "email", "usage", "quota",
                          share.cast("double").alias("share"))
