"""Alerts for a dispatch service: a zone starts to run short of cars, or has recovered.

The state that a micro-batch hands to the next is one small row per zone: the latest window seen and whether the
zone is short. It enters the next batch as the first update of its zone, so splitting the stream differently
changes nothing. Alerts and state are stored per batch; a batch that runs again replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators.messages import decode_flow_updates, parse_window_times
from cabflow.sinks.fs import path_exists
from cabflow.streaming.runner import with_trigger

ARRIVAL = ["msg_time", "topic", "msg_partition", "msg_offset"]
STATE = "zone_id int, window_start timestamp, taxi_net_flow long"
ALERTS = ("zone_id int, alert string, alert_time timestamp, window_start timestamp, taxi_net_flow long, topic string, "
          "msg_partition int, msg_offset long")


def current_updates(updates: DataFrame, state: DataFrame) -> DataFrame:
    """The state as first row of each zone, then its updates but those for an earlier window than one already seen."""
    before = state.select("*", *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in ARRIVAL])  # nulls sort first
    earlier = Window.partitionBy("zone_id").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    rows = updates.select("zone_id", "window_start", "taxi_net_flow", *ARRIVAL).unionByName(before)
    return rows.withColumn("_seen", F.max("window_start").over(earlier)).where("_seen IS NULL OR window_start >= _seen").drop("_seen")


def shortage_changes(current: DataFrame) -> DataFrame:
    """One row per update that makes its zone short of cars ('raised') or ends that ('cleared')."""
    is_short = F.col("taxi_net_flow") < 0
    was_short = F.lag(is_short, 1, False).over(Window.partitionBy("zone_id").orderBy(*ARRIVAL))
    changes = current.withColumn("_was", was_short).where(F.col("msg_time").isNotNull() & (is_short != F.col("_was")))
    return changes.select("zone_id", F.when(is_short, "raised").otherwise("cleared").alias("alert"), F.col("msg_time").alias("alert_time"),
                          "window_start", "taxi_net_flow", "topic", "msg_partition", "msg_offset")


def alert_batch(messages: DataFrame, batch: int, alerts: str, state: str) -> None:
    """Store the alerts of one micro-batch, then the state of all zones after it."""
    spark, last = messages.sparkSession, f"{state.rstrip('/')}/batch={batch - 1}"
    before = spark.read.schema(STATE).parquet(last) if path_exists(spark, last) else spark.createDataFrame([], STATE)
    updates = parse_window_times(decode_flow_updates(messages, keep=ARRIVAL)).where(
        "window_start IS NOT NULL AND window_end IS NOT NULL AND taxi_net_flow IS NOT NULL")
    current = current_updates(updates, before).persist()
    after = current.groupBy("zone_id").agg(F.max_by(F.struct("window_start", "taxi_net_flow"), F.struct(*ARRIVAL)).alias("last"))
    try:
        for rows, path in ((shortage_changes(current), alerts), (after.select("zone_id", "last.*").coalesce(1), state)):
            rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "batch").parquet(path)
    finally:
        current.unpersist()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERTS).parquet(path).drop("batch") if path_exists(spark, path) else spark.createDataFrame([], ALERTS)


def start_shortage_alerts(messages: DataFrame, alerts: str, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow the net-flow updates, which must arrive in the order of their message times, and store each alert once."""
    writer = messages.writeStream.foreachBatch(lambda rows, number: alert_batch(rows, number, alerts, state))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
