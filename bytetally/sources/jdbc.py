"""Reading database tables, such as the user dimension, over JDBC.

Connection settings (URL, user, password, driver class) come from the caller
and are passed straight to Spark; nothing here logs or stores them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where a database is and how to log in. ``repr`` hides the secrets."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def __repr__(self) -> str:
        return "JdbcConnection(url=<hidden>, properties=<hidden>)"


@dataclass(frozen=True)
class JdbcPartitioning:
    """Split a read into ``num_partitions`` ranges of a numeric, date or timestamp column.

    Every row is read once: ranges cover the column from below ``lower`` to
    above ``upper``, and null values go to the first range.
    """

    column: str
    lower: str
    upper: str
    num_partitions: int


@dataclass(frozen=True)
class KeyHashPartitioning:
    """Split a read by the hash of a column of any type, such as a text key.

    ``hash_function`` is the database's function from a value to a whole number:
    ``hashtext`` in PostgreSQL, ``crc32`` in MySQL.
    """

    column: str
    num_partitions: int
    hash_function: str = "hashtext"

    def predicates(self) -> list[str]:
        """One condition per task; every row meets exactly one, a null key the last."""
        n = self.num_partitions
        place = f'mod(mod({self.hash_function}("{self.column}"), {n}) + {n}, {n})'     # hashes may be negative
        return [f'"{self.column}" IS NOT NULL AND {place} = {part}' for part in range(n)] + [f'"{self.column}" IS NULL']


def jdbc_read_options(conn: JdbcConnection, table: str,
                      partitioning: JdbcPartitioning | None = None,
                      fetch_size: int = 10_000,
                      predicates_push_down: bool = True) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")`` reading all of ``table``."""
    options = dict(conn.properties)
    options.update({"url": conn.url, "dbtable": table, "fetchsize": str(fetch_size),
                    "pushDownPredicate": str(predicates_push_down).lower()})
    if partitioning is not None:
        options.update({
            "partitionColumn": partitioning.column,
            "lowerBound": partitioning.lower,
            "upperBound": partitioning.upper,
            "numPartitions": str(partitioning.num_partitions),
        })
    return options


def read_jdbc_table(spark: SparkSession, conn: JdbcConnection, table: str,
                    partitioning: JdbcPartitioning | KeyHashPartitioning | None = None, **kwargs) -> DataFrame:
    """The whole of ``table``, optionally split across tasks by ``partitioning``."""
    if isinstance(partitioning, KeyHashPartitioning):
        options = jdbc_read_options(conn, table, **kwargs)
        url, name = options.pop("url"), options.pop("dbtable")
        return spark.read.jdbc(url, name, predicates=partitioning.predicates(), properties=options)
    return spark.read.format("jdbc").options(
        **jdbc_read_options(conn, table, partitioning, **kwargs)).load()
