"""Schemas of every relation the jobs read or write, and the metric tags."""

from pyspark.sql import types as T

# Metric tags written to the ``type`` column of the metric tables.
ANTENNA_TOTAL_BYTES = "antenna_total_bytes"
USER_TOTAL_BYTES = "user_total_bytes"
APP_TOTAL_BYTES = "app_total_bytes"

# Archive partition columns, in directory order.
PARTITION_COLUMNS = ("year", "month", "day", "hour")

EVENT_FIELDS = ("timestamp", "id", "antenna_id", "bytes", "app")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("antenna_id", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("app", T.StringType()),
    ]
)

# Column that the JSON reader fills with the raw text when a field does not
# convert to its declared type.
CORRUPT_COLUMN = "_corrupt_record"

PAYLOAD_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

ARCHIVE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField(name, T.IntegerType()) for name in PARTITION_COLUMNS]
)

# Columns of a record as a message-stream source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("quota", T.LongType()),
    ]
)

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

# The streaming metric table also records the query and the micro-batch that wrote
# each row, which makes replayed micro-batches detectable.
STREAM_METRIC_SCHEMA = T.StructType(
    METRIC_SCHEMA.fields + [T.StructField("query_id", T.StringType()), T.StructField("batch_id", T.LongType())]
)

QUOTA_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("usage", T.LongType()),
        T.StructField("quota", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    USER_SCHEMA.fields[:1] + USER_SCHEMA.fields[2:]
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("usage", T.LongType()),
        T.StructField("alerted_at", T.TimestampType()),
    ]
)

ENRICHED_COLUMNS = ("name", "email", "quota")

ENRICHED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [USER_SCHEMA[name] for name in ENRICHED_COLUMNS]
)
