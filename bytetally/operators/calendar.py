"""UTC calendar columns used to partition the archive by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.functions.time import utc_calendar_fields


def with_calendar(events: DataFrame, time_column: str = "timestamp") -> DataFrame:
    """``events`` plus ``year, month, day, hour`` of ``time_column`` in UTC.

    The fields do not depend on the session time zone; all four are null when
    the time is null, so such rows land in the null partition.
    """
    fields = utc_calendar_fields(F.col(time_column))
    return events.select(*events.columns, *[expr.alias(name) for name, expr in fields.items()])
