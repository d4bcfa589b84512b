"""Streaming trip ingest: the trip topic into streaming bronze, bad messages into dead letters.

Two queries read the same topic, each with its own checkpoint: one appends the trips
that decode and convert into a date-partitioned Parquet folder of its own, the other
appends the original text of every other message to the dead-letter output. Both use
the same routing expression, so each message lands in exactly one of them. File sinks
record each committed micro-batch in their `_spark_metadata` log, which makes the
output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabflow.model import PICKUP_DATE
from cabflow.operators.messages import bronze_rows, dead_letters, route_trip_messages
from cabflow.streaming.runner import with_trigger


def bronze_stream(messages: DataFrame) -> DataFrame:
    """Trips of the valid messages, in stored types with their pickup date."""
    return bronze_rows(route_trip_messages(messages))


def dead_letter_stream(messages: DataFrame) -> DataFrame:
    """Original text (`value`) of each message that cannot be landed."""
    return dead_letters(route_trip_messages(messages))


def start_bronze_sink(messages: DataFrame, bronze_path: str, checkpoint: str,
                      trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append valid trips to `bronze_path`, partitioned by pickup date (null dates apart)."""
    writer = (
        bronze_stream(messages).writeStream.format("parquet").outputMode("append")
        .partitionBy(PICKUP_DATE).option("path", bronze_path).option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def start_dead_letter_sink(messages: DataFrame, checkpoint: str, path: str | None = None,
                           trigger: dict | None = None, kafka_options: dict | None = None,
                           name: str | None = None) -> StreamingQuery:
    """Append each rejected message's text, unchanged, as `value`.

    Goes to a Parquet folder, or to a Kafka topic when `kafka_options` holds
    `kafka.bootstrap.servers` and `topic` (needs the Kafka connector).
    """
    out = dead_letter_stream(messages)
    if kafka_options:
        writer = out.writeStream.format("kafka").options(**kafka_options)
    else:
        if not path:
            raise ValueError("a dead-letter folder or Kafka options are required")
        writer = out.writeStream.format("parquet").option("path", path)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def start_trip_ingest(messages: DataFrame, bronze_path: str, dead_letter_path: str, checkpoint_root: str,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Fan the trip topic out to streaming bronze and dead letters, one checkpoint each."""
    root = checkpoint_root.rstrip("/")
    return [
        start_bronze_sink(messages, bronze_path, f"{root}/bronze", trigger),
        start_dead_letter_sink(messages, f"{root}/dead_letters", dead_letter_path, trigger),
    ]
