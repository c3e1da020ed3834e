"""Multiset differences used for replay-safe appends.

``rows_to_add(new, existing)`` is ``new EXCEPT ALL existing``: a row of
``new`` survives as many times as it outnumbers equal rows of ``existing``;
equality covers every column, null equal to null. When a time column is given,
``existing`` is first cut to the times present in ``new`` with a semi-join
against the set of those times (broadcast when measured small), so the
comparison shuffles only the rows that could match. Rows with a null time
are always compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.operators.enrich import broadcast_if_small


def rows_to_add(new: DataFrame, existing: DataFrame, time_column: str | None = None) -> DataFrame:
    """Rows of ``new`` not already held by ``existing``, counted as multisets."""
    cols = new.columns
    existing = existing.select(*cols)
    if time_column is not None:
        times = broadcast_if_small(
            new.select(time_column).where(F.col(time_column).isNotNull()).distinct())
        undated = existing.where(F.col(time_column).isNull())
        dated = existing.join(times, on=time_column, how="left_semi").select(*cols)
        existing = dated.unionByName(undated)
    return new.exceptAll(existing)
