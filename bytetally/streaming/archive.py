"""The streaming event archive: every decoded message, partitioned by UTC hour.

The archive is written before any join or watermark, so undecodable messages
(all-null rows, filed under the null partition), unknown users and late rows
are all kept. The file sink commits each micro-batch in its own log
(``_spark_metadata``) and the checkpoint records the source offsets, so a
restart resumes where the last committed batch ended and readers of the
archive never see files of an uncommitted batch: each message lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bytetally.operators.calendar import with_calendar
from bytetally.schemas import PARTITION_COLUMNS
from bytetally.streaming.runs import start_file_sink


def archive_paths(storage_root: str) -> tuple[str, str]:
    """``(data, checkpoint)`` folders of an archive kept under ``storage_root``."""
    root = storage_root.rstrip("/")
    return f"{root}/data", f"{root}/checkpoint"


def start_archive(decoded: DataFrame, storage_root: str, trigger: dict | None = None,
                  name: str | None = None, files_per_hour: int = 4) -> StreamingQuery:
    """Append decoded events with ``year, month, day, hour`` to ``<storage_root>/data``.

    A micro-batch writes at most ``files_per_hour`` files for an hour, however many
    tasks read it. As many tasks write the current hour, so raise it with the traffic.
    """
    data, checkpoint = archive_paths(storage_root)
    part = F.pmod(F.xxhash64(*decoded.columns), F.lit(files_per_hour))
    dealt = with_calendar(decoded).repartition(*PARTITION_COLUMNS, part)
    return start_file_sink(dealt, data, checkpoint,
                           partition_by=PARTITION_COLUMNS, trigger=trigger, name=name)
