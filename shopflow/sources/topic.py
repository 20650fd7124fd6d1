"""Message topics.

A topic carries ``(topic, key, value)`` messages. On a cluster with the Kafka
connector the reader and writer use ``format("kafka")``; otherwise a topic is
a folder of Parquet files partitioned by ``topic``, written batch by batch so
that a repeated batch replaces its own files instead of adding copies.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.keyed import writer_name


def from_offsets(log: DataFrame, start: dict) -> DataFrame:
    """Messages of a stored topic from per-partition starting offsets.

    ``start`` maps a partition to its first offset. Partitions left out start
    at the latest position, so none of their stored messages are returned.
    Messages are returned as stored, copies included. The condition is a
    disjunction of per-partition ranges that Spark pushes to the scan.
    """
    if not start:
        return log.limit(0)
    cond = None
    for partition, offset in sorted(start.items()):
        part = (F.col("msg_partition") == F.lit(int(partition))) & (F.col("msg_offset") >= F.lit(int(offset)))
        cond = part if cond is None else (cond | part)
    return log.filter(cond)


def kafka_starting_offsets(topic: str, start: dict) -> str:
    """The ``startingOffsets`` option of the Kafka source; -1 means latest for a left-out partition."""
    return json.dumps({topic: {str(int(p)): int(o) for p, o in start.items()}})


def read_kafka(spark: SparkSession, servers: str, topic: str, start: dict = None, stream: bool = True) -> DataFrame:
    """Read a Kafka topic (needs the Kafka connector on the cluster).

    Columns are renamed to the stored log's layout: msg_offset, msg_partition,
    arrival_time, value.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", kafka_starting_offsets(topic, start) if start else "latest")
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def messages(df: DataFrame, topic, key: Column, value: Column) -> DataFrame:
    """Shape rows as (topic, key, value) messages; ``topic`` is a name or a column."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(topic_col.alias("topic"), key.cast("string").alias("key"), value.cast("string").alias("value"))


def publish(msgs: DataFrame, folder: str, batch_id: int = 0) -> None:
    """Write (topic, key, value) messages to a folder topic, one folder per topic.

    Files of a batch go under ``topic=<name>/writer=<name>/batch_id=<n>``; writing the same
    batch again replaces them (dynamic partition overwrite), so a retried
    batch is not published twice. Delivery to a Kafka topic, by contrast, is
    at least once.
    """
    (
        msgs.withColumn("writer", F.lit(writer_name(msgs.sparkSession))).withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "writer", "batch_id")
        .parquet(folder)
    )


def publish_kafka(msgs: DataFrame, servers: str) -> None:
    """Write (topic, key, value) messages to Kafka (needs the Kafka connector)."""
    msgs.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def read_topic(spark: SparkSession, folder: str, topic: str = None) -> DataFrame:
    """Read messages back from a folder topic (all topics, or one)."""
    df = spark.read.parquet(folder)
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df.select("topic", "key", "value")
