"""Blocks are dealt out to tasks by their number, not by the session's settings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bytetally.llm.collocations import _send_back, pack, unpack
from bytetally.llm.lookups import look_up

BLOCKS = 200


def most_in_a_task(found) -> int:
    return found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_few_blocks_share_a_task_when_keys_are_looked_up(spark):
    asked = spark.range(BLOCKS).selectExpr("id as block", "0 as place", "id % 5 as key")
    facts = spark.range(4).selectExpr("id as key", "id * 10 as n")
    found = look_up(asked, facts, ["key"], ["n"], BLOCKS)
    assert {row.block: [tuple(x) for x in row.found] for row in found.collect()} == {
        block: [(0, block % 5 * 10)] for block in range(BLOCKS) if block % 5 < 4}
    assert most_in_a_task(found) < 20


def test_few_blocks_share_a_task_when_pairs_are_sent_back(spark):
    pairs, ids = pack(np.array([7])), np.array([3])
    frequent = spark.createDataFrame([(0, block, pairs) for block in range(BLOCKS)], "section long, block long, pairs binary")
    ranked = spark.createDataFrame([(0, 7, 3)], "section long, place long, id long")
    found = _send_back(frequent, ranked, 1, BLOCKS)
    assert sorted((row.block, *unpack(row.found[0].ids)) for row in found.collect()) == [(block, *ids) for block in range(BLOCKS)]
    assert most_in_a_task(found) < 20
