"""Reading the hour-partitioned event archive.

The archive holds decoded events with ``year``, ``month``, ``day`` and
``hour`` partition values. Hour selection uses the partition values only, so
Spark prunes directories (``PartitionFilters`` in the plan) and a row filed
under an hour is read with that hour even where its timestamp disagrees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.functions.time import to_utc_hour
from bytetally.schemas import ARCHIVE_SCHEMA


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive at ``path``, partition columns as integers.

    The declared schema avoids inference; the null partition reads as null in
    all four columns. An archive written by a streaming query is read through
    that query's commit log, so uncommitted files are ignored.
    """
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def hour_key(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Partition values folded into one sortable integer ``yyyymmddhh``.

    It is a BIGINT, as a device with a wrong clock can file rows in any year.
    """
    return ((year.cast("bigint") * 100 + month) * 100 + day) * 100 + hour


def partition_hour_filter(hour: dt.datetime | str) -> Column:
    """Equality of the four partition columns with the UTC fields of ``hour``."""
    utc = to_utc_hour(hour)
    return (
        (F.col("year") == utc.year)
        & (F.col("month") == utc.month)
        & (F.col("day") == utc.day)
        & (F.col("hour") == utc.hour)
    )


def read_archive_hour(spark: SparkSession, path: str, hour: dt.datetime | str) -> DataFrame:
    """The rows filed under the UTC hour of ``hour``, all nine columns, repeats kept."""
    return read_archive(spark, path).where(partition_hour_filter(hour))


def select_hours(archive: DataFrame, first: dt.datetime | str | None = None,
                 last: dt.datetime | str | None = None) -> DataFrame:
    """Rows whose partition hour lies in ``[first, last]``; either end may be open.

    Rows of the null partition are outside every bounded range.
    """
    key = hour_key(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    cond = F.lit(True)
    for bound, op in ((first, "ge"), (last, "le")):
        if bound is None:
            continue
        utc = to_utc_hour(bound)
        value = ((utc.year * 100 + utc.month) * 100 + utc.day) * 100 + utc.hour
        cond = cond & (key >= value if op == "ge" else key <= value)
    return archive.where(cond)

