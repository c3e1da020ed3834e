"""Column expressions shared by batch and streaming jobs."""

from bytetally.functions.decode import (
    decode_payload,
    parse_payload,
    payload_columns,
    payload_is_valid,
)
from bytetally.functions.time import (
    to_utc_hour,
    utc_calendar_fields,
    utc_hour_start,
    window_start,
)

__all__ = [
    "decode_payload",
    "parse_payload",
    "payload_columns",
    "payload_is_valid",
    "to_utc_hour",
    "utc_calendar_fields",
    "utc_hour_start",
    "window_start",
]
