"""Parquet tables whose changes appear all at once.

A table is a set of data folders that are never changed and a list of the folders
that count now. A write adds a folder of its own and then puts a new list beside the
old one by a single rename, so readers see the table before or after the write and
never a mix. A list names the folders per UTC day: replacing hours rewrites the days
that hold them, and all other days keep their files.

One writer at a time may change a table; readers need no lock. The file system must
rename a file in one step, as HDFS and local disks do. Folders that no list names
any more stay for readers of older versions.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bytetally.operators.enrich import broadcast_if_small
from bytetally.sinks.store import DAY_PARTITION, StagingArea, day_partition, stage, streaming_query_id

_LISTS = "_versions"
_WHOLE = ""     # the name under which tables without a time list their folders


class _Files:
    """The file system of a path, reached through Hadoop as Spark's own readers do."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names(self, path: str) -> list[str]:
        folder = self._path(path)
        return [f.getPath().getName() for f in self._fs.listStatus(folder)] if self._fs.exists(folder) else []

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, path: str, content: str) -> None:
        """Make a new file appear with all of its content."""
        hidden = f"{path}-{uuid.uuid4().hex[:12]}.tmp"
        stream = self._fs.create(self._path(hidden), False)
        stream.write(bytearray(content.encode()))
        stream.close()
        if self._fs.exists(self._path(path)) or not self._fs.rename(self._path(hidden), self._path(path)):
            raise RuntimeError(f"another writer changed the table meanwhile: {path}")


@dataclass(frozen=True)
class VersionedStore:
    """Tables under ``root`` with the operations of :class:`~bytetally.sinks.store.ParquetStore`."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def version(self, spark: SparkSession, table: str) -> tuple[int, dict | None]:
        """Number and content of the newest list; 0 and None for a table that doesn't exist."""
        files = _Files(spark, self.path(table))
        numbers = [int(name) for name in files.names(f"{self.path(table)}/{_LISTS}") if name.isdigit()]
        if not numbers:
            return 0, None
        return max(numbers), json.loads(files.read(f"{self.path(table)}/{_LISTS}/{max(numbers):012d}"))

    def exists(self, spark: SparkSession, table: str) -> bool:
        return self.version(spark, table)[1] is not None

    def create(self, spark: SparkSession, table: str, schema: T.StructType) -> None:
        if not self.exists(spark, table):
            self._publish(spark, table, 1, {"schema": schema.json(), "days": {}, "batches": {}})

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of the newest version; later writes don't change what was read."""
        _, content = self.version(spark, table)
        if content is None:
            raise FileNotFoundError(f"no table {self.path(table)}")
        return self._load(spark, table, content, list(content["days"]), schema)

    def append(self, df: DataFrame, table: str) -> None:
        self._change(df.sparkSession, table, df, replaced=())

    def replace_all(self, spark: SparkSession, table: str, rows: DataFrame) -> None:
        """Swap in ``rows`` for the whole table; they may be computed from it."""
        self._change(spark, table, rows, replaced=None)

    def replace_times(self, spark: SparkSession, table: str, fresh: DataFrame, times: DataFrame | None = None) -> None:
        """Swap in ``fresh`` for every row whose ``timestamp`` is in ``times``, or else in ``fresh``.

        Rows without a time stay.
        """
        with StagingArea(spark) as area:
            fresh = stage(fresh, area)
            times = stage((fresh if times is None else times).select("timestamp").where("timestamp is not null").distinct(), area)
            days = [f"{DAY_PARTITION}={row.day}" for row in times.select(day_partition().alias("day")).distinct().collect()]
            _, content = self.version(spark, table)
            if content is not None:
                old = self._load(spark, table, content, [day for day in days if day in content["days"]], fresh.schema)
                fresh = fresh.unionByName(old.join(broadcast_if_small(times), "timestamp", "left_anti").select(*fresh.columns))
            self._change(spark, table, fresh, replaced=days)

    def write_batch(self, spark: SparkSession, table: str, df: DataFrame, batch_id: int) -> bool:
        """Append a micro-batch unless the table has it; rows and batch id are committed together."""
        query_id = streaming_query_id(spark)
        _, content = self.version(spark, table)
        if content is not None and content["batches"].get(query_id, -1) >= batch_id:
            return False
        self._change(spark, table, df, replaced=(), batch={query_id: batch_id})
        return True

    def _load(self, spark: SparkSession, table: str, content: dict, days: list[str], schema: T.StructType | None) -> DataFrame:
        schema = schema or T.StructType.fromJson(json.loads(content["schema"]))
        paths = [f"{self.path(table)}/{folder}/{day}".rstrip("/") for day in days for folder in content["days"][day]]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _change(self, spark: SparkSession, table: str, rows: DataFrame, replaced, batch: dict | None = None) -> None:
        """Write ``rows`` to a new folder and list it; ``replaced`` days (None: all) lose their old folders."""
        number, content = self.version(spark, table)
        content = content or {"schema": rows.schema.json(), "days": {}, "batches": {}}
        folder = f"data-{uuid.uuid4().hex[:12]}"
        if "timestamp" in rows.columns:
            rows = rows.withColumn(DAY_PARTITION, day_partition()).hint("rebalance", DAY_PARTITION)
            rows.write.partitionBy(DAY_PARTITION).parquet(f"{self.path(table)}/{folder}")
            written = [name for name in _Files(spark, self.path(table)).names(f"{self.path(table)}/{folder}")
                       if name.startswith(DAY_PARTITION)]
        else:
            rows.write.parquet(f"{self.path(table)}/{folder}")
            written = [_WHOLE]
        kept = {} if replaced is None else {day: list(old) for day, old in content["days"].items() if day not in replaced}
        for day in written:
            kept.setdefault(day, []).append(folder)
        self._publish(spark, table, number + 1, content | {"days": kept, "batches": content["batches"] | (batch or {})})

    def _publish(self, spark: SparkSession, table: str, number: int, content: dict) -> None:
        _Files(spark, self.path(table)).publish(f"{self.path(table)}/{_LISTS}/{number:012d}", json.dumps(content))
