"""Texts reach Python workers in batches that are bounded by their bytes."""

import pyarrow as pa
from pyspark.sql import functions as F

from bytetally.llm import rule_statistics
from bytetally.llm.staging import BATCH_BYTES, BATCH_LIMIT


def _largest_batch(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 4000, 1, 1).select("id", F.repeat(F.lit("x"), 3000).alias("text"))
    rule_statistics.with_counts(texts)
    return texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]


def test_batches_of_texts_are_small(spark):
    spark.conf.unset(BATCH_LIMIT)
    assert _largest_batch(spark) <= 1.1 * BATCH_BYTES


def test_limit_of_the_session_stays(spark):
    spark.conf.set(BATCH_LIMIT, 1 << 20)
    try:
        assert _largest_batch(spark) <= 1.1 * (1 << 20)
    finally:
        spark.conf.unset(BATCH_LIMIT)
