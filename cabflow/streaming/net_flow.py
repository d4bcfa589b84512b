"""Streaming net vehicle flow: trip messages into a changelog of window totals per zone.

Only the two times and two zones are decoded; no cleaning applies. Events carry one
watermark, 45 minutes behind the latest pickup or dropoff seen in earlier micro-batches.
Spark applies it per window: a contribution to a window whose end is at or before the
watermark is discarded, and that window's state is dropped. In update mode every
micro-batch emits the new total of each (window, zone) it changed.

Each emitted row is also the keyed JSON update message (zone id as key). To a Kafka
topic it goes as is; to files it is written by `foreachBatch` into a folder per batch
id, overwritten on replay, so a retried batch leaves one copy and the batch id serves
as the version that orders revisions of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators.flow import WATERMARK_DELAY, WINDOW_LENGTH, WINDOW_SLIDE, flow_events, latest_per_key, net_flow
from cabflow.operators.messages import decode_flow_fields, decode_flow_updates, encode_flow_json, parse_window_times
from cabflow.streaming.runner import state_partitions, with_trigger

BATCH_COLUMN = "batch_id"


def net_flow_updates(messages: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                     watermark: str = WATERMARK_DELAY) -> DataFrame:
    """Running net flow per (window, zone) of a trip message stream (or batch)."""
    events = flow_events(decode_flow_fields(messages, keep=[]))
    return net_flow(events.withWatermark("event_time", watermark), length, slide)


def _write_changelog_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            encode_flow_json(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN).parquet(path)
        )
    return write


def start_net_flow(messages: DataFrame, checkpoint: str, changelog_path: str | None = None,
                   trigger: dict | None = None, kafka_options: dict | None = None,
                   partitions: int | None = None, **window) -> StreamingQuery:
    """Run net flow in update mode, emitting keyed JSON updates to files or Kafka.

    The number of state partitions is fixed when the checkpoint is first created: `partitions`, or
    else `spark.sql.shuffle.partitions`. State holds one row per zone and open window however many trips
    arrive, and every partition writes a file per micro-batch, so few partitions make short batches.
    """
    updates = net_flow_updates(messages, **window)
    if kafka_options:
        writer = encode_flow_json(updates).writeStream.format("kafka").options(**kafka_options)
    else:
        if not changelog_path:
            raise ValueError("a changelog folder or Kafka options are required")
        writer = updates.writeStream.foreachBatch(_write_changelog_batch(changelog_path))
    writer = writer.outputMode("update").option("checkpointLocation", checkpoint)
    with state_partitions(messages.sparkSession, partitions):
        return with_trigger(writer, trigger).start()


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """The stored updates, decoded back into window bounds, zone and total, with their batch id."""
    raw = spark.read.parquet(path).withColumn("msg_partition", F.lit(0)).withColumnRenamed(BATCH_COLUMN, "msg_offset")
    decoded = parse_window_times(decode_flow_updates(raw))
    return decoded


def current_net_flow(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Latest emitted total per (window_start, zone_id); later batches replace earlier ones."""
    latest = latest_per_key(read_changelog(spark, changelog_path))
    return latest.select("window_start", "window_end", "zone_id", "taxi_net_flow")
