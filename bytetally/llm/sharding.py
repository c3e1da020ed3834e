"""Equal shards of a sorted corpus by sampled splitters.

A small sample of keys, drawn in proportion to the size of their rows, gives
quantile boundaries that cut the key order into many ranges of about equal size.
Ranges that turn out overfull are sampled again and subdivided. Rows are then
numbered range by range, and the running size places each row in a shard, so
shards are consecutive in key order and equal to within one row. Rows of one key
may be cut apart: a key that holds a third of all rows spans several ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytetally.llm.staging import Workspace

RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 1_000_000
DRAWS_PER_RANGE = 32
OVERFULL = 2.0      # times the mean size of a range
ROUNDS = 4


def _range_of(cuts: pd.DataFrame) -> Column:
    """The number of boundaries up to a row's ``(key, tie)``."""
    keys, ties = cuts["key"].to_numpy(), cuts["tie"].to_numpy()

    @F.pandas_udf("int")
    def place(key: pd.Series, tie: pd.Series) -> pd.Series:
        first, last = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
        for start, end in {(a, b) for a, b in zip(first[first < last], last[first < last])}:
            same = np.flatnonzero((first == start) & (last == end))
            first[same] = start + np.searchsorted(ties[start:end], tie.to_numpy()[same], "right")
        return pd.Series(first, dtype="int32")

    return place("key", "tie")


def _draw(rows: DataFrame, per_byte: float, seed: int) -> pd.DataFrame:
    """Keys drawn with a chance of ``per_byte`` times their size; ``weight`` is 1 or more."""
    chance = F.col("size") * F.lit(per_byte)
    drawn = F.pmod(F.xxhash64("tie", F.lit(seed)), F.lit(1 << 40)) < chance * (1 << 40)
    return rows.where(drawn).select("key", "tie", F.greatest(chance, F.lit(1.0)).alias("weight")).toPandas()


def _boundaries(sample: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """Quantiles of the drawn keys that cut them into ``ranges`` parts of equal weight."""
    sample = sample.sort_values(["key", "tie"], ignore_index=True)
    total = sample["weight"].cumsum()
    at = np.searchsorted(total, total.max() * np.arange(1, ranges) / ranges) if len(sample) else []
    return sample.loc[np.unique(at), ["key", "tie"]]


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1), ``slot`` (its place there, from 0) and ``range``.

    ``rows`` needs ``key`` (a whole number that sets the order; null sorts first)
    and ``size``; other columns stay, except ``range``, ``shard`` and ``slot``,
    which are replaced. Ranges follow the order within a shard. The sample holds ``DRAWS_PER_RANGE`` keys a
    range on average and is all that reaches the driver, besides a sum per range.
    """
    work = Workspace(rows.sparkSession, "shards")
    given = F.struct(*[c for c in rows.columns if c not in ("range", "shard", "slot")]).alias("given")
    null_first = F.coalesce(F.col("key").cast("long"), F.lit(-(1 << 63))).alias("key")
    rows = work.keep(rows.select(given, null_first, "size", F.monotonically_increasing_id().alias("tie")), "rows")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return rows.select("given.*", F.lit(0).alias("range"), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(RANGES_PER_SHARD * shards, count // ROWS_PER_RANGE)
    per_byte = DRAWS_PER_RANGE * ranges / total
    cuts = _boundaries(_draw(rows, per_byte, 0), ranges)
    for seed in range(1, ROUNDS + 1):
        placed = rows.withColumn("range", _range_of(cuts))
        sums = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows"),
                                           F.max("size").alias("largest")).toPandas().sort_values("range")
        overfull = sums[sums["size"] - sums["largest"] > OVERFULL * total / ranges]
        if not len(overfull) or seed == ROUNDS:
            break
        wanted = rows.sparkSession.createDataFrame(overfull[["range"]].astype("int32"))
        more = _draw(placed.join(wanted, "range"), per_byte, seed)
        parts = int(np.ceil(overfull["size"].sum() / total * ranges)) + 1
        cuts = pd.concat([cuts, _boundaries(more, parts)]).drop_duplicates().sort_values(
            ["key", "tie"], ignore_index=True)
    sums["bytes_before"] = sums["size"].cumsum() - sums["size"]
    sums["rows_before"] = sums["rows"].cumsum() - sums["rows"]
    before = rows.sparkSession.createDataFrame(
        sums[["range", "bytes_before", "rows_before"]], "range int, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("key", "tie")
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(order)) - F.col("size")
    numbered = work.keep(
        placed.join(before, "range")
        .withColumn("shard", F.floor(middle / F.lit(2.0 * total) * shards).cast("int"))
        .withColumn("slot", F.col("rows_before") + F.row_number().over(order) - 1)
        .select("given", "range", "shard", "slot"), "numbered")
    first = numbered.groupBy("shard").agg(F.min("slot").alias("first"))
    return (numbered.join(F.broadcast(first), "shard")  # a row per shard
            .select("given.*", "range", "shard", (F.col("slot") - F.col("first")).alias("slot")))
