"""Message topics as DataFrames: landed files in batch or as a stream, or a Kafka topic.

A landed topic has the columns a message-queue source exposes: key, value, topic,
msg_partition, msg_offset and msg_time. The Kafka source is mapped onto the same
columns, so everything downstream is transport-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.model import MESSAGE_SCHEMA


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "key", "value", "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
    )


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Landed messages of a topic, as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed messages as a stream: every file under `path` (a folder or glob), oldest first.

    The file source records which files each micro-batch consumed in its checkpoint,
    so a restarted query resumes after the last committed file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream from the given offsets, with the landed-topic columns.

    Needs the Spark Kafka connector on the classpath.
    """
    df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return _kafka_columns(df)


def topic_text_stream(df: DataFrame) -> DataFrame:
    """Messages with key and value decoded as UTF-8 text (null stays null, empty stays empty)."""
    return df.select(
        "topic", "msg_partition", "msg_offset", "msg_time",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
