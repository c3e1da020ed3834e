"""Numbers about the keys of a block of documents, brought back to that block.

A block is a row that stands for many documents and names each of its keys once.
Counting keys over the corpus and asking for the counts again are then joins of
the keys of blocks, not of every place where a key stands, and no table of all
keys has to fit into a task.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytetally.llm.staging import Workspace

BLOCKS_PER_TASK = 4     # their keys are in memory together
_ROW_BITS = 33      # of monotonically_increasing_id, below the number of the partition


def block_ids():
    """Numbers for the blocks of a task; unique once the task's rows are written."""
    block = TaskContext.get().partitionId() << 32
    while True:
        yield block
        block += 1


def gather(rows: DataFrame, values: list[str], blocks: int) -> DataFrame:
    """``(block, found)``: the ``values`` of each block in one list.

    A task gets a few of the ``blocks``, so its memory doesn't grow with the corpus.
    """
    return (rows.select("block", *values).repartition(blocks // BLOCKS_PER_TASK + 1, "block").groupBy("block")
            .agg(F.collect_list(F.struct(*values)).alias("found")))


def look_up(asked: DataFrame, facts: DataFrame, on: list[str], values: list[str], blocks: int) -> DataFrame:
    """``(block, found)`` for ``asked(block, place, *on)``, a row per key of one of the ``blocks``.

    ``found`` lists ``place`` and ``values`` of the keys that ``facts`` holds.
    """
    return gather(asked.join(facts.select(*on, *values), on), ["place", *values], blocks)


def number_by(rows: DataFrame, order: list[Column], work: Workspace, name: str) -> DataFrame:
    """Write ``rows`` with ``id``, their place from 1 in ``order``, without one task for all.

    Rows are range-partitioned; only the size of each partition is added up.
    """
    placed = work.keep(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("row", F.monotonically_increasing_id()), name)
    part = F.shiftright("row", _ROW_BITS)
    sizes = sorted(tuple(row) for row in placed.groupBy(part.alias("part")).count().collect())
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("id", F.col("before") + F.col("row").bitwiseAND((1 << _ROW_BITS) - 1) + 1)
            .drop("part", "row", "before"))
