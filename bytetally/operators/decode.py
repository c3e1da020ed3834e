"""Decoding raw message records into typed usage events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.functions.decode import decode_payload, payload_columns, payload_is_valid
from bytetally.schemas import EVENT_FIELDS


def decode_events(messages: DataFrame) -> DataFrame:
    """One usage event per message: ``timestamp, id, antenna_id, bytes, app``.

    Works on batch and streaming input. A message that does not fully decode
    gives a row of nulls; key, topic, partition, offset and the record
    timestamp are dropped.
    """
    return messages.select(payload_columns(F.col("value"))).select(*decode_payload())


def decode_with_status(messages: DataFrame) -> DataFrame:
    """Decoded events that keep each record's identity and raw text.

    Columns: ``partition, offset, valid, raw`` and the five event columns.
    ``valid`` is false when no field decoded; ``raw`` is the value as UTF-8
    text (null for a null value), so bad records can be inspected or replayed.
    """
    parsed = messages.select("partition", "offset", F.col("value").cast("string").alias("raw"),
                             payload_columns(F.col("value")))
    decoded = parsed.select("partition", "offset", "raw", *decode_payload())
    return decoded.select("partition", "offset", payload_is_valid().alias("valid"),
                          "raw", *EVENT_FIELDS)


def split_valid(decoded_with_status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid events, invalid records)`` of :func:`decode_with_status` output."""
    valid = decoded_with_status.where(F.col("valid")).select(*EVENT_FIELDS)
    invalid = decoded_with_status.where(~F.col("valid")).select("partition", "offset", "raw")
    return valid, invalid
