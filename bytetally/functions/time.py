"""Time helpers that give the same answer whatever the session time zone.

Spark's ``year``/``hour``/``date_trunc`` work in the session time zone, while
usage data is partitioned and reported in UTC. These expressions go through
epoch microseconds instead, so a job run from a
session in another zone (even a half-hour-offset one) gets UTC results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC date of ``ts``; null for null."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(24 * _MICROS_PER_HOUR)).cast("int"))


def utc_calendar_fields(ts: Column) -> dict[str, Column]:
    """UTC year, month, day of month and hour (0-23) of ``ts``; null for null.

    They come from the epoch: local wall-clock time is ambiguous when clocks go back.
    """
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    date = utc_date(ts)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.pmod(hours, F.lit(24)).cast("int"),
    }


def utc_hour_start(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour, as a TIMESTAMP."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def window_start(ts: Column, duration: str) -> Column:
    """Start of the epoch-aligned tumbling window of ``duration`` holding ``ts``.

    Windows are half-open, ``[start, start + duration)``; a null ``ts`` is in
    no window.
    """
    return F.window(ts, duration).start


def to_utc(instant: dt.datetime | str) -> dt.datetime:
    """``instant``, an aware datetime or ISO-8601 text, in UTC.

    Naive values and text without an offset are taken as UTC.
    """
    if isinstance(instant, str):
        text = instant.strip()
        if text.endswith(("Z", "z")):
            text = text[:-1] + "+00:00"
        instant = dt.datetime.fromisoformat(text)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def to_utc_hour(instant: dt.datetime | str) -> dt.datetime:
    """The UTC hour holding ``instant`` (see :func:`to_utc`)."""
    return to_utc(instant).replace(minute=0, second=0, microsecond=0)
