"""Archive hours rewritten, un-joined, into a table of their own: the historical copy and repairs.

Each copy replaces only the partitions it writes (dynamic partition
overwrite), so other hours keep their rows and an hour without rows changes
nothing. Rows are rebalanced by hour before the write, so an hour gets a few
large files however many small files the archive holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bytetally.operators.calendar import with_calendar
from bytetally.schemas import ARCHIVE_SCHEMA, EVENT_FIELDS, PARTITION_COLUMNS


def _write_hours(rows: DataFrame, path: str, mode: str) -> None:
    (rows.select(*ARCHIVE_SCHEMA.fieldNames()).hint("rebalance", *PARTITION_COLUMNS).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(path))


def write_repaired(rows: DataFrame, path: str) -> None:
    """File archive ``rows`` anew under the UTC hour of their time, in a new table at ``path``.

    Whatever partition values the rows had are ignored; rows without a time go to the
    null partition. The table the rows come from stays as it is.
    """
    _write_hours(with_calendar(rows.select(*EVENT_FIELDS)), path, "errorifexists")


def write_historical(rows: DataFrame, historical_path: str) -> None:
    """Rewrite the partitions of ``rows`` in the historical table at ``historical_path``.

    Rows with null partition values are not copied.
    """
    cond = None
    for name in PARTITION_COLUMNS:
        c = rows[name].isNotNull()
        cond = c if cond is None else cond & c
    _write_hours(rows.where(cond), historical_path, "overwrite")
