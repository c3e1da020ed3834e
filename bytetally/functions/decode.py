"""Decoding of the JSON usage payload carried in a message ``value``.

The payload is an object with ``timestamp``, ``id``, ``antenna_id``, ``bytes``
and ``app``. ``timestamp`` may be integer epoch seconds, ISO-8601 text with
``Z`` or an offset, or ``yyyy-MM-dd HH:mm:ss`` text meaning UTC. A payload
decodes only as a whole: if ``bytes`` is quoted or fractional, or
``timestamp`` is not a date, every field is null, as it is for text that is
not a JSON object. Missing fields are null and extra fields are ignored.

The JSON reader keeps converting the other fields when one field has the
wrong type, so the corrupt-record column is requested alongside the fields
and any row that sets it is nulled as a whole.

The parse runs inside a one-element ``inline`` generator. Filters on the
decoded fields (such as the ``id IS NOT NULL`` a join infers) then stay above
the generator instead of being pushed below it with the parse copied into
them, so each payload is parsed once.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bytetally.schemas import CORRUPT_COLUMN, EVENT_FIELDS, PAYLOAD_SCHEMA

# Reader options: text without an offset is UTC, only whole dates with a time
# count as timestamps, and a field that does not convert records the raw text in
# the corrupt-record column.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd['T'][ ]HH:mm[:ss][.SSSSSSSSS][XXX][XX]",
    "enableDateTimeParsingFallback": "false",
    "allowSingleQuotes": "false",
}


# Epoch seconds that fit into a timestamp of microseconds, and the payloads that may
# hold others, which the JSON reader would wrap around to a false date.
LAST_SECOND = (2**63 - 1) // 1_000_000
_LONG_TIME = r'"timestamp"\s*:\s*-?\d{13,}'


def _time_fits(text: Column) -> Column:
    seconds = F.get_json_object(text, "$.timestamp").try_cast("decimal(38,0)")
    return ~F.coalesce(text.rlike(_LONG_TIME), F.lit(False)) | F.coalesce(
        seconds.between(-LAST_SECOND, LAST_SECOND), F.lit(False))


def parse_payload(value: Column) -> Column:
    """The payload struct of a binary or text ``value``, corrupt column included.

    The JSON reader stops after the first object. Text after it would go
    unnoticed, so the value must also be the only element of an array; if it is
    not, the struct is null. It is null as well if the time is out of range.
    """
    text = value.cast("string")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone & _time_fits(text), F.from_json(text, PAYLOAD_SCHEMA, JSON_OPTIONS))


def payload_columns(value: Column) -> Column:
    """Generator of the payload fields of ``value`` as columns, corrupt column included.

    A null or empty value gives a row of nulls.
    """
    return F.inline(F.array(parse_payload(value)))


def decode_payload() -> list[Column]:
    """The five event columns from :func:`payload_columns`, all null unless fully decoded."""
    decoded = F.col(CORRUPT_COLUMN).isNull()
    return [F.when(decoded, F.col(name)).alias(name) for name in EVENT_FIELDS]


def payload_is_valid(columns=EVENT_FIELDS) -> Column:
    """True when at least one of the decoded ``columns`` is non-null."""
    return reduce(operator.or_, [F.col(name).isNotNull() for name in columns])
