"""Every job with an exact result against its DuckDB statement, at two scales."""

from __future__ import annotations

import pytest

from bytetally.plans import decoding, hourly, publishing, reports, serving, streams

from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOBS = [
    (hourly.hourly_antenna_bytes, hourly.HOURLY_ANTENNA_BYTES_SQL),
    (hourly.hourly_user_bytes, hourly.HOURLY_USER_BYTES_SQL),
    (hourly.hourly_app_bytes, hourly.HOURLY_APP_BYTES_SQL),
    (hourly.hourly_all_metrics, hourly.HOURLY_ALL_METRICS_SQL),
    (hourly.five_minute_bytes, hourly.FIVE_MINUTE_BYTES_SQL),
    (hourly.users_over_quota, hourly.USERS_OVER_QUOTA_SQL),
    (hourly.hourly_quota_usage, hourly.HOURLY_QUOTA_USAGE_SQL),
    (hourly.enrich_events_batch, hourly.ENRICH_EVENTS_BATCH_SQL),
    (hourly.active_users_per_antenna_hour, hourly.ACTIVE_USERS_PER_ANTENNA_HOUR_SQL),
    (reports.unknown_user_events, reports.UNKNOWN_USER_EVENTS_SQL),
    (reports.duplicate_user_ids, reports.DUPLICATE_USER_IDS_SQL),
    (reports.shared_email_users, reports.SHARED_EMAIL_USERS_SQL),
    (reports.redelivered_messages, reports.REDELIVERED_MESSAGES_SQL),
    (reports.archive_partition_mismatch, reports.ARCHIVE_PARTITION_MISMATCH_SQL),
    (reports.published_duplicate_rows, reports.PUBLISHED_DUPLICATE_ROWS_SQL),
    (decoding.decode_events, decoding.DECODE_EVENTS_SQL),
    (decoding.calendar_columns, decoding.CALENDAR_COLUMNS_SQL),
    (publishing.archive_scan_all, publishing.ARCHIVE_SCAN_ALL_SQL),
    (publishing.archive_hour_scan, publishing.ARCHIVE_HOUR_SCAN_SQL),
    (publishing.batch_layer_hour, publishing.BATCH_LAYER_HOUR_SQL),
    (publishing.batch_layer_backfill, publishing.BATCH_LAYER_BACKFILL_SQL),
    (publishing.batch_layer_rerun, publishing.BATCH_LAYER_RERUN_SQL),
    (publishing.historical_copy, publishing.HISTORICAL_COPY_SQL),
    (publishing.metrics_table_append, publishing.METRICS_TABLE_APPEND_SQL),
    (publishing.hourly_replay_safe_append, publishing.HOURLY_REPLAY_SAFE_APPEND_SQL),
    (publishing.quota_replay_safe_append, publishing.QUOTA_REPLAY_SAFE_APPEND_SQL),
    (publishing.hourly_totals_upsert, publishing.HOURLY_TOTALS_UPSERT_SQL),
    (publishing.archive_repair, publishing.ARCHIVE_REPAIR_SQL),
    (hourly.antenna_busy_hours, hourly.ANTENNA_BUSY_HOURS_SQL),
    (publishing.quota_change_restatement, publishing.QUOTA_CHANGE_RESTATEMENT_SQL),
    (serving.metering_end_to_end, serving.METERING_END_TO_END_SQL),
    (serving.serving_hourly_totals, serving.SERVING_HOURLY_TOTALS_SQL),
    (streams.stream_quota_alerts, streams.STREAM_QUOTA_ALERTS_SQL),
    (publishing.provision_user_dimension, publishing.PROVISION_USER_DIMENSION_SQL),
    (publishing.user_metadata_scan, publishing.USER_METADATA_SCAN_SQL),
    (streams.message_file_stream_source, streams.MESSAGE_FILE_STREAM_SOURCE_SQL),
    (streams.stream_archive_sink, streams.STREAM_ARCHIVE_SINK_SQL),
    (streams.stream_antenna_bytes, streams.STREAM_ANTENNA_BYTES_SQL),
    (streams.stream_user_bytes, streams.STREAM_USER_BYTES_SQL),
    (streams.stream_app_bytes, streams.STREAM_APP_BYTES_SQL),
    (streams.stream_all_metrics, streams.STREAM_ALL_METRICS_SQL),
    (streams.speed_layer, streams.SPEED_LAYER_SQL),
    (streams.enrich_events_stream, streams.ENRICH_EVENTS_STREAM_SQL),
    (streams.speed_batch_reconcile, streams.SPEED_BATCH_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, job, sql, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    assert_same_rows(job(spark, folder), folder, sql) >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_fields_match_decoding(spark, scale):
    folder = data_dir(scale)
    status = decoding.decode_quarantine(spark, folder).drop("raw")
    sql = f"""
    SELECT "partition", "offset", ("timestamp" IS NOT NULL OR id IS NOT NULL OR antenna_id IS NOT NULL
            OR bytes IS NOT NULL OR app IS NOT NULL) AS valid, "timestamp", id, antenna_id, bytes, app
    FROM ({decoding.decode_events_sql({"partition": '"partition"', "offset": '"offset"'})}) d
    """
    assert_same_rows(status, folder, sql)
