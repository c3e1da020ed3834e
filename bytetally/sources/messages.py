"""Message-stream sources with the standard seven message columns.

Production reads the usage topic from Kafka; runs without a broker read files
that hold the same columns. Both give ``key, value, topic, partition, offset,
timestamp, timestampType`` and downstream jobs cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytetally.schemas import MESSAGE_SCHEMA


def kafka_options(brokers: str, topic: str, starting_offsets: str = "latest",
                  fail_on_data_loss: bool = False,
                  max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for subscribing to ``topic`` on ``brokers``.

    ``starting_offsets`` applies to a query's first start only; later starts
    resume from the checkpoint. Use ``"earliest"`` to read records already on
    the topic. With ``fail_on_data_loss`` off, offsets removed by retention
    before they were read are skipped instead of failing the query.
    ``min_partitions`` splits each micro-batch's offset ranges into at least
    that many tasks: a topic has few partitions (twelve for usage events), and
    without it payload parsing would run on that many cores however large the
    cluster. ``max_offsets_per_trigger`` bounds a micro-batch after downtime.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra or {})
    return options


def read_kafka_messages(spark: SparkSession, brokers: str, topic: str,
                        starting_offsets: str = "latest",
                        fail_on_data_loss: bool = False, **kwargs) -> DataFrame:
    """The topic as a stream of raw records (needs the Kafka connector on the classpath)."""
    options = kafka_options(brokers, topic, starting_offsets, fail_on_data_loss, **kwargs)
    stream = spark.readStream.format("kafka").options(**options).load()
    return stream.select(*MESSAGE_SCHEMA.fieldNames())


def read_message_files(spark: SparkSession, path: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of message records under ``path`` as a stream.

    The schema is declared, never inferred. Each file is read once; the
    checkpoint of the consuming query records which files were read, so files
    added while it runs are picked up exactly once.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
