"""Topics as DataFrames: Kafka, and folders of landed envelope rows.

A Kafka topic is read with Spark's Kafka source, whose rows have the
envelope shape (key, value, topic, partition, offset, timestamp,
timestampType). A folder topic holds the same rows as Parquet files; it is
how a topic is landed for replay and backfill, and it stands in for a broker
where there is none. A folder topic has no broker to number its messages, so
its offsets are null; consumers of a folder topic rely on the file sink's
exactly-once commit log instead of offsets.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet import schemas
from rillet.sources.files import file_stream
from rillet.streaming.sinks import start

KAFKA_FORMAT = "kafka"
KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"
KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13"


def kafka_available(spark: SparkSession) -> bool:
    """True when Spark's Kafka connector is on the session's classpath."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName(KAFKA_PROVIDER, False,
                                    jvm.Thread.currentThread().getContextClassLoader())
        return True
    except Exception:
        return False


def require_kafka(spark: SparkSession) -> None:
    """Raises a clear error when the Kafka connector is missing."""
    if not kafka_available(spark):
        raise RuntimeError(
            f"Spark's Kafka connector is not on the classpath; start Spark with "
            f"--packages {KAFKA_PACKAGE}:<spark version>")


def kafka_options(bootstrap_servers: str, topic: str,
                  starting_offsets: str = "latest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    options.update(extra or {})
    return options


def starting_offsets(starts: DataFrame, partitions: dict[str, int]) -> str:
    """The ``starting_offsets`` option that begins every partition at an offset of its own.

    ``starts`` are ``topic, partition, offset``, such as a group's positions, and
    ``partitions`` the number of partitions of each topic: Kafka wants all of them. Those
    without an offset begin with the next message.
    """
    known = {(r["topic"], r["partition"]): r["offset"] for r in starts.collect()}  # one row for each partition
    return json.dumps({topic: {str(n): known.get((topic, n), -1) for n in range(count)} for topic, count in partitions.items()})


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest",
                      extra: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a stream of envelope rows.

    A new query starts at ``starting_offsets``; after that the checkpoint
    holds the offsets, so a restarted query resumes where it stopped. Needs
    the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    require_kafka(spark)
    return (spark.readStream.format(KAFKA_FORMAT)
            .options(**kafka_options(bootstrap_servers, topic, starting_offsets, extra))
            .load())


def read_folder_topic_stream(spark: SparkSession, folder: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of envelope Parquet files (any depth) as a stream."""
    return (file_stream(spark, max_files_per_trigger).schema(schemas.ENVELOPE)
            .option("recursiveFileLookup", "true").parquet(folder))


def read_folder_topic(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of envelope Parquet files as a batch DataFrame."""
    return (spark.read.schema(schemas.ENVELOPE)
            .option("recursiveFileLookup", "true").parquet(folder))


def as_envelope(messages: DataFrame, topic: str | Column, time: Column | None = None,
                partitions: int = 1) -> DataFrame:
    """``key, value`` messages as folder-topic rows.

    The partition is taken from the key's hash, so equal keys share a
    partition; the record time is ``time`` or, as a broker would stamp it,
    the time of publishing.
    """
    stamp = time if time is not None else F.current_timestamp()
    return messages.select(
        "key", "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        stamp.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                  extra: dict[str, str] | None = None) -> None:
    """Writes ``key, value`` messages to a Kafka topic (at least once)."""
    require_kafka(messages.sparkSession)
    (messages.select("key", "value").write.format(KAFKA_FORMAT)
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).options(**(extra or {})).save())


def publish_folder(messages: DataFrame, folder: str, topic: str | Column,
                   time: Column | None = None, partitions: int = 1) -> None:
    """Appends ``key, value`` messages to a folder topic."""
    as_envelope(messages, topic, time, partitions).write.mode("append").parquet(folder)


def publish_folder_stream(messages: DataFrame, folder: str, checkpoint: str,
                          topic: str, time: Column | None = None,
                          partitions: int = 1, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Continuously appends ``key, value`` messages to a folder topic.

    The file sink commits each batch once, so readers of the folder see every
    message exactly once, also across a restart of the publisher.
    """
    rows = as_envelope(messages, topic, time, partitions)
    writer = (rows.writeStream.format("parquet").option("path", folder)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, rows, trigger)


def publish_kafka_stream(messages: DataFrame, bootstrap_servers: str, topic: str,
                         checkpoint: str, trigger: dict | None = None,
                         extra: dict[str, str] | None = None) -> StreamingQuery:
    """Continuously writes ``key, value`` messages to a Kafka topic."""
    require_kafka(messages.sparkSession)
    writer = (messages.select("key", "value").writeStream.format(KAFKA_FORMAT)
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("checkpointLocation", checkpoint)
              .options(**(extra or {})))
    return start(writer, messages, trigger)
