"""Appends to published tables: plain, and replay-safe.

A replay-safe append adds only the rows that the table does not already hold,
counted as multisets, so rerunning a job or replaying an append adds nothing
the second time while rows that really repeat are still written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytetally.operators.multiset import rows_to_add
from bytetally.sinks.store import StagingArea, stage


def append_rows(store, table: str, rows: DataFrame) -> None:
    """Plain append: every row of ``rows`` is added, equal rows included."""
    store.append(rows, table)


def append_missing(spark: SparkSession, store, table: str, rows: DataFrame,
                   time_column: str | None = "timestamp", staged: bool = False) -> int:
    """Append the rows of ``rows`` that outnumber equal rows already in ``table``.

    The difference is materialized in the shared checkpoint folder before the
    write, so the write never reads the table it is adding to. A missing table
    is created empty first. Pass ``staged`` when ``rows`` already reads staged
    files, to skip writing them again. Returns the number of rows added.
    """
    with StagingArea(spark) as area:
        if not staged:
            rows = stage(rows, area)
        store.create(spark, table, rows.schema)
        existing = store.read(spark, table, rows.schema)
        missing = stage(rows_to_add(rows, existing, time_column), area)
        store.append(missing, table)
        return missing.count()


def replace_hours(spark: SparkSession, store, table: str, fresh: DataFrame) -> None:
    """Swap in ``fresh`` for every published row whose timestamp occurs in it.

    Rows at other timestamps stay as they are, repeats and nulls included; the
    replaced hours are committed together.
    """
    store.replace_times(spark, table, fresh)
