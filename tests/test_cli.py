"""The command line runs reports and the batch layer."""

from __future__ import annotations

import tempfile

from bytetally.__main__ import main
from bytetally.schemas import METRIC_SCHEMA, USER_SCHEMA
from bytetally.sinks.store import ParquetStore

from tests.conftest import data_dir


def test_report_and_backfill(spark):
    out = tempfile.mkdtemp(prefix="run-cli-")
    folder = data_dir("sf0.001")
    main(["report", "hourly_all_metrics", "--tables", folder, "--out", f"{out}/report"])
    assert spark.read.parquet(f"{out}/report").count() > 0
    main(["backfill", "--archive", f"{folder}/usage_archive.parquet", "--historical",
          f"{out}/historical", "--store", f"{out}/store", "--users", f"{folder}/user_metadata.parquet"])
    totals = ParquetStore(f"{out}/store").read(spark, "bytes_hourly", METRIC_SCHEMA)
    assert totals.count() > 0


def test_speed_layer_drains_message_files(spark):
    out = tempfile.mkdtemp(prefix="run-cli-speed-")
    folder = data_dir("sf0.001")
    main(["speed-layer", "--messages", folder, "--messages-glob", "usage_messages.parquet",
          "--users", f"{folder}/user_metadata.parquet", "--storage", f"{out}/storage",
          "--checkpoints", f"{out}/checkpoints", "--store", f"{out}/store"])
    assert spark.read.parquet(f"{out}/storage/data").count() == spark.read.parquet(
        f"{folder}/usage_messages.parquet").count()
    assert ParquetStore(f"{out}/store").read(spark, "bytes", METRIC_SCHEMA).count() > 0


def test_users_are_loaded_into_named_tables(spark):
    out = tempfile.mkdtemp(prefix="run-cli-users-")
    folder = data_dir("sf0.001")
    for _ in range(2):
        main(["load-users", "--batch", f"{folder}/new_users.parquet", "--store", out, "--users-table", "people",
              "--rejects-table", "refused"])
    people = ParquetStore(out).read(spark, "people", USER_SCHEMA)
    assert people.count() == people.select("id").distinct().count() > 0
    assert ParquetStore(out).read(spark, "refused").columns[-1] == "reason"
