"""Small hand-built users and events covering the metering rules.

All names, addresses and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from bytetally.operators.calendar import with_calendar
from bytetally.schemas import EVENT_SCHEMA, USER_SCHEMA

USERS = [
    ("u1", "one", "a@example.com", 200),
    ("u2", "two", "b@example.com", 100),
    ("u3", "three", "shared@example.com", 50),
    ("u4", "four", "shared@example.com", 50),
    ("u5", "five", "e@example.com", None),
    ("u6", "six", "f@example.com", 10),
]


def at(hour, minute, second=0):
    return dt.datetime(2024, 1, 1, hour, minute, second, tzinfo=dt.timezone.utc)


EVENTS = [
    (at(10, 0), "u1", "a1", 100, "chat"),
    (at(10, 4, 59), "u1", "a1", 50, "video"),
    (at(10, 5), "u1", "a2", 51, "chat"),
    (at(10, 10), "u2", "a1", 100, "video"),
    (at(10, 20), "u3", "a2", 40, "chat"),
    (at(10, 20, 30), "u4", "a2", 40, "chat"),
    (at(10, 30), "u9", "a1", 999, "chat"),
    (at(10, 40), "u2", "a3", None, "mail"),
    (at(10, 45), "u3", None, 5, "chat"),
    (at(10, 59, 59), "u5", "a1", 500, "video"),
    (at(11, 0), "u1", "a1", 7, "chat"),
    (None, "u1", "a1", 1000, "chat"),
]


def users(spark, rows=USERS):
    return spark.createDataFrame(rows, USER_SCHEMA)


def events(spark, rows=EVENTS):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def archive(spark, rows=EVENTS):
    return with_calendar(events(spark, rows))
