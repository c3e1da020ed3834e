"""Streaming jobs give the same rows whether a table is one file or a folder of files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from bytetally.plans import inputs, serving, streams
from bytetally.schemas import MESSAGE_SCHEMA
from tests.fixtures import EVENTS, archive, users

JOBS = [
    streams.enrich_events_stream,
    serving.serving_hourly_totals,
    streams.speed_batch_reconcile,
    streams.speed_layer,
    streams.stream_all_metrics,
    streams.stream_antenna_bytes,
    streams.stream_app_bytes,
    streams.stream_metrics_sink,
    streams.stream_quota_alerts,
    streams.stream_user_bytes,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Made-up tables, as single files and as folders of two files."""
    one, many = (tmp_path_factory.mktemp(name) for name in ("one", "many"))
    messages = [
        (None, f'{{"timestamp": "{when:%Y-%m-%d %H:%M:%S}Z", "id": "{user}", "antenna_id": "{antenna}", '
               f'"bytes": {size}, "app": "{app}"}}'.encode(), "usage", 0, place, when, 0)
        for place, (when, user, antenna, size, app) in enumerate(EVENTS) if None not in (when, antenna, size)]
    tables = {inputs.MESSAGES: spark.createDataFrame(messages, MESSAGE_SCHEMA), inputs.USERS: users(spark),
              inputs.ARCHIVE: archive(spark)}
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), one / f"{name}.parquet")
        rows.repartition(2).write.parquet(str(many / f"{name}.parquet"))
    return str(one), str(many)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_folder_of_files_is_read_like_one_file(spark, folders, job):
    one, many = (sorted(map(str, job(spark, folder).collect())) for folder in folders)
    assert one and many == one
