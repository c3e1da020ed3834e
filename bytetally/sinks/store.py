"""Metric and dimension tables, kept as Parquet folders or in a database over JDBC.

Both stores offer the same operations, so jobs take either:

- ``create(spark, table, schema)`` makes an empty table if it is absent and
  leaves an existing one untouched;
- ``read(spark, table)`` returns the table's rows;
- ``append(df, table)`` adds rows;
- ``replace_times(spark, table, fresh)`` swaps in ``fresh`` for every row
  whose ``timestamp`` occurs in it;
- ``write_batch(spark, table, df, batch_id)`` appends one streaming
  micro-batch unless that batch of the same streaming query is already committed.

Parquet tables with a ``timestamp`` are partitioned by its UTC day
(``day_utc``), so replacing hours rewrites only the days holding them with
dynamic partition overwrite. The days are moved into place one after another
at job commit, so don't read the table meanwhile; the database store and
:class:`~bytetally.sinks.versions.VersionedStore` replace them in one step. Rows are rebalanced by
that column before a write, so each day gets a few files of the advisory
size rather than one small file per task. Streaming tables are
partitioned by ``query_id`` and ``batch_id``, which record every committed
micro-batch with its rows. Batch ids count from 0 for every new checkpoint, so
they name a batch only together with the query.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bytetally.functions.time import utc_date
from bytetally.operators.enrich import broadcast_if_small
from bytetally.schemas import USER_SCHEMA
from bytetally.sources.jdbc import JdbcConnection, KeyHashPartitioning, read_jdbc_table

DAY_PARTITION = "day_utc"
QUERY_COLUMN = "query_id"
BATCH_COLUMN = "batch_id"


def streaming_query_id(spark: SparkSession) -> str:
    """Id of the streaming query running on this thread, as its checkpoint keeps it.

    Outside of a streaming query it is ``direct``.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def _with_batch(df: DataFrame, query_id: str, batch_id: int) -> DataFrame:
    return df.withColumn(QUERY_COLUMN, F.lit(query_id)).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))


def day_partition(ts_column: str = "timestamp"):
    """The ``day_utc`` partition value: the UTC date ``yyyy-MM-dd`` of the time."""
    return F.date_format(utc_date(F.col(ts_column)), "yyyy-MM-dd")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stage(df: DataFrame, area: "StagingArea | None" = None) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing) and lets a later write replace or extend the tables ``df``
    was computed from. Inside a :class:`StagingArea` the files are removed
    when the area closes; otherwise they stay in a run folder.
    """
    from bytetally.session import run_dir

    path = area.new_path() if area is not None else run_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StagingArea:
    """A folder under the shared folder for one job's staged data, removed on exit.

    Only the folder this area created is removed, and only after the job's
    writes that read from it have finished::

        with StagingArea(spark) as area:
            report = stage(aggregate, area)
            store.append(report, "bytes_hourly")
    """

    def __init__(self, spark: SparkSession, label: str = "staging"):
        from bytetally.session import run_dir

        self.spark = spark
        self.root = run_dir(spark, label)
        self._count = 0

    def new_path(self) -> str:
        self._count += 1
        return f"{self.root}/part-{self._count}"

    def __enter__(self) -> "StagingArea":
        return self

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)


@dataclass(frozen=True)
class ParquetStore:
    """Tables as Parquet folders under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, spark: SparkSession, table: str) -> bool:
        return _path_exists(spark, self.path(table))

    def create(self, spark: SparkSession, table: str, schema: T.StructType) -> None:
        if self.exists(spark, table):
            return
        empty = spark.createDataFrame([], schema)
        self._writer(empty, table).mode("ignore").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(table))
        hidden = {DAY_PARTITION, QUERY_COLUMN, BATCH_COLUMN}
        return df.select(*[c for c in df.columns if c not in hidden])

    def read_users(self, spark: SparkSession, table: str) -> DataFrame:
        return self.read(spark, table, USER_SCHEMA)

    def _layout(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        if BATCH_COLUMN in df.columns:
            return df, [QUERY_COLUMN, BATCH_COLUMN]
        if "timestamp" in df.columns:
            if DAY_PARTITION not in df.columns:
                df = df.withColumn(DAY_PARTITION, day_partition())
            return df, [DAY_PARTITION]
        return df, []

    def _writer(self, df: DataFrame, table: str):
        df, parts = self._layout(df)
        if not parts:
            return df.write
        return df.hint("rebalance", *parts).write.partitionBy(*parts)

    def append(self, df: DataFrame, table: str) -> None:
        self._writer(df, table).mode("append").parquet(self.path(table))

    def replace_times(self, spark: SparkSession, table: str, fresh: DataFrame) -> None:
        cols = fresh.columns
        with StagingArea(spark) as area:
            fresh = stage(fresh.withColumn(DAY_PARTITION, day_partition()), area)
            times = broadcast_if_small(fresh.select("timestamp").distinct())
            days = broadcast_if_small(fresh.select(DAY_PARTITION).distinct())
            if self.exists(spark, table):
                current = spark.read.schema(fresh.schema).parquet(self.path(table))
                touched = current.join(days, on=DAY_PARTITION, how="left_semi")
                kept = touched.join(times, on="timestamp", how="left_anti")
                content = stage(kept.select(*cols, DAY_PARTITION).unionByName(fresh), area)
            else:
                content = fresh
            (content.hint("rebalance", DAY_PARTITION).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(DAY_PARTITION).parquet(self.path(table)))

    def write_batch(self, spark: SparkSession, table: str, df: DataFrame, batch_id: int) -> bool:
        query_id = streaming_query_id(spark)
        target = f"{self.path(table)}/{QUERY_COLUMN}={query_id}/{BATCH_COLUMN}={batch_id}"
        if _path_exists(spark, target):
            return False
        (_with_batch(df, query_id, batch_id).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(QUERY_COLUMN, BATCH_COLUMN).parquet(self.path(table)))
        return True


def insert_statement(table: str, staging: str, columns: list[str]) -> str:
    """SQL that adds the staged rows."""
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"


def batch_probe(table: str, query_id: str, batch_id: int) -> str:
    """SQL that gives a row for each row of the micro-batch in ``table``."""
    return (f'SELECT 1 AS present FROM {table} WHERE "{QUERY_COLUMN}" = \'{query_id}\' '
            f'AND "{BATCH_COLUMN}" = {int(batch_id)}')


def replace_statements(table: str, staging: str, columns: list[str]) -> list[str]:
    """SQL that swaps in the staged rows for every row at their timestamps, run as one transaction."""
    return [
        f'DELETE FROM {table} WHERE "timestamp" IN (SELECT "timestamp" FROM {staging})',
        insert_statement(table, staging, columns),
    ]


@dataclass(frozen=True)
class JdbcStore:
    """Tables in a database reached over JDBC; settings are never logged."""

    conn: JdbcConnection
    read_options: dict[str, str] = field(default_factory=dict)
    users_partitioning: KeyHashPartitioning | None = None

    def _props(self) -> dict[str, str]:
        return dict(self.conn.properties)

    def create(self, spark: SparkSession, table: str, schema: T.StructType) -> None:
        empty = spark.createDataFrame([], schema)
        empty.write.mode("ignore").jdbc(self.conn.url, table, properties=self._props())

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        df = read_jdbc_table(spark, self.conn, table, **self.read_options)
        return df.select(*[c for c in df.columns if c not in (QUERY_COLUMN, BATCH_COLUMN)])

    def read_users(self, spark: SparkSession, table: str) -> DataFrame:
        """The user table, over as many connections as ``users_partitioning`` says."""
        users = read_jdbc_table(spark, self.conn, table, self.users_partitioning, **self.read_options)
        return users.select(*USER_SCHEMA.fieldNames())

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").jdbc(self.conn.url, table, properties=self._props())

    def _connect(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self._props().items():
            if key != "driver":
                props.setProperty(key, value)
        if "driver" in self.conn.properties:
            jvm.java.lang.Class.forName(self.conn.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.conn.url, props)

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Whether ``table`` exists, from the database's own catalog."""
        connection = self._connect(spark)
        try:
            meta = connection.getMetaData()
            for name in {table, table.lower(), table.upper()}:
                found = meta.getTables(None, None, name, None)
                if found.next():
                    return True
            return False
        finally:
            connection.close()

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run ``statements`` in one database transaction from the Spark driver process."""
        connection = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def replace_times(self, spark: SparkSession, table: str, fresh: DataFrame) -> None:
        """Stage ``fresh`` in a table of its own, then delete and insert in one transaction.

        Readers see the old rows of the replaced hours or the new ones, never a
        mix. The staging table is named for this run, so concurrent upserts do
        not share it, and it is dropped once the transaction has committed.
        """
        self._commit_staged(spark, table, fresh, lambda staging: replace_statements(table, staging, fresh.columns))

    def _commit_staged(self, spark: SparkSession, table: str, rows: DataFrame,
                       statements: Callable[[str], list[str]]) -> None:
        """Write ``rows`` to a staging table and run the ``statements`` for it as one transaction."""
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        rows.write.jdbc(self.conn.url, staging, properties=self._props())
        try:
            self._execute(spark, statements(staging))
        finally:
            self._execute(spark, [f"DROP TABLE {staging}"])

    def write_batch(self, spark: SparkSession, table: str, df: DataFrame, batch_id: int) -> bool:
        """Insert the micro-batch in one transaction, so a failed write leaves nothing behind.

        Spark itself commits a JDBC write task by task; a retry would then find a
        part of the batch and could not tell it from the whole.
        """
        query_id = streaming_query_id(spark)
        rows = _with_batch(df, query_id, batch_id)
        if not self.exists(spark, table):
            self.create(spark, table, rows.schema)
        probe = (spark.read.format("jdbc").options(**self._props())
                 .option("url", self.conn.url)
                 .option("query", batch_probe(table, query_id, batch_id))
                 .load())
        if probe.limit(1).count() > 0:
            return False
        self._commit_staged(spark, table, rows, lambda staging: [insert_statement(table, staging, rows.columns)])
        return True
