"""Decoding the message table: typed events, calendar columns and a quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytetally.operators.calendar import with_calendar
from bytetally.operators.decode import decode_events as decode, decode_with_status, split_valid
from bytetally.plans import inputs
from bytetally.session import run_dir
from bytetally.sinks.store import stage

# The payload rules in DuckDB: a whole-object parse, integer epoch seconds or
# date text for the time, an integer for the bytes, else a row of nulls.
# ``keep`` maps output names to message columns carried beside the fields.
def decode_events_sql(keep: dict[str, str] | None = None) -> str:
    keep = keep or {}
    carried = "".join(f', {expr} AS "{name}"' for name, expr in keep.items())
    names = "".join(f', "{name}"' for name in keep)
    return f"""
WITH obj AS (
  SELECT CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
              THEN CAST(txt AS JSON) END AS j{names}
  FROM (SELECT try(decode(value)) AS txt{carried} FROM usage_messages)
), fields AS (
  SELECT *,
    json_type(j, '$.timestamp') AS t_type, json_extract_string(j, '$.timestamp') AS t_text,
    json_type(j, '$.bytes') AS b_type, json_extract_string(j, '$.bytes') AS b_text,
    json_extract_string(j, '$.id') AS f_id, json_extract_string(j, '$.antenna_id') AS f_antenna_id,
    json_extract_string(j, '$.app') AS f_app
  FROM obj
), typed AS (
  SELECT *,
    CASE WHEN t_type IS NULL OR t_type = 'NULL' THEN NULL
         WHEN t_type IN ('BIGINT', 'UBIGINT') THEN to_timestamp(try_cast(t_text AS BIGINT))
         WHEN t_type = 'VARCHAR' AND regexp_matches(t_text, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
              THEN try_cast(t_text AS TIMESTAMPTZ)
         WHEN t_type = 'VARCHAR' THEN timezone('UTC', try_cast(t_text AS TIMESTAMP))
    END AS f_ts,
    CASE WHEN b_type IN ('BIGINT', 'UBIGINT') THEN try_cast(b_text AS BIGINT) END AS f_bytes
  FROM fields
), checked AS (
  SELECT *,
    j IS NOT NULL
    AND (t_type IS NULL OR t_type = 'NULL' OR f_ts IS NOT NULL)
    AND (b_type IS NULL OR b_type = 'NULL' OR f_bytes IS NOT NULL) AS ok
  FROM typed
)
SELECT CASE WHEN ok THEN f_ts END AS "timestamp", CASE WHEN ok THEN f_id END AS id,
       CASE WHEN ok THEN f_antenna_id END AS antenna_id, CASE WHEN ok THEN f_bytes END AS bytes,
       CASE WHEN ok THEN f_app END AS app{names}
FROM checked
"""


DECODE_EVENTS_SQL = decode_events_sql()

CALENDAR_COLUMNS_SQL = f"""
SELECT *, year(timezone('UTC', "timestamp")) AS "year", month(timezone('UTC', "timestamp")) AS "month",
       day(timezone('UTC', "timestamp")) AS "day", hour(timezone('UTC', "timestamp")) AS "hour"
FROM ({DECODE_EVENTS_SQL}) decoded
"""


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded as a typed usage event; undecodable ones as null rows."""
    return decode(inputs.messages(spark, folder))


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events with their UTC year, month, day and hour for hourly partitioning."""
    return with_calendar(decode(inputs.messages(spark, folder)))


def decode_quarantine(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Decoded records with ``partition, offset, valid, raw``; invalid ones quarantined.

    Records that do not decode are written with their identity and raw text to
    ``quarantine_path`` (a fresh run folder by default) for inspection or
    replay; the returned frame holds every record with its ``valid`` flag.
    The messages are decoded once: the decoded records are staged in the
    shared folder and both outputs read them.
    """
    status = stage(decode_with_status(inputs.messages(spark, folder)))
    path = quarantine_path or run_dir(spark, "quarantine")
    _, invalid = split_valid(status)
    invalid.write.mode("append").parquet(path)
    return status
