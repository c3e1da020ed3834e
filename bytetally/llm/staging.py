"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage, survives lost executors, fixes values that
must not change between reads, and tells the planner its true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytetally.session import run_dir

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts go to Python ``BATCH_BYTES`` at a time unless the session sets a limit.

    A batch is in the memory of the executor and of its worker at once, for every core.
    """
    conf = docs.sparkSession.conf
    if BATCH_LIMIT not in conf.getAll:
        conf.set(BATCH_LIMIT, BATCH_BYTES)
    return docs


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for the tables of one run."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.path = run_dir(spark, label)
        self._count = 0

    def folder(self, name: str) -> str:
        """A path of its own for files called ``name``."""
        self._count += 1
        return f"{self.path}/{self._count:03d}-{name}"

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` as Parquet and return the written table."""
        path = self.folder(name)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
