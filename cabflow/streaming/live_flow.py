"""The streaming side as one system: trips land, net flow is published, stored and served by zone name.

Two consumers read the trip topic. One lands valid trips in streaming bronze and the rest as dead letters. The
other keeps net flow per window and zone and sends each changed total to an update topic. A third stream reads
that topic and stores the updates, and a SQL view shows the latest of each with the zone's name. Every stream has
its own checkpoint; when one fails, the others are stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators.messages import encode_flow_json
from cabflow.plans.layout import Lakehouse
from cabflow.sinks.serving import ensure_serving_database
from cabflow.sources.topics import read_topic_stream
from cabflow.streaming.ingest import start_trip_ingest
from cabflow.streaming.materialize import start_flow_materialize
from cabflow.streaming.net_flow import net_flow_updates
from cabflow.streaming.runner import AVAILABLE_NOW, finish, with_trigger

UPDATE_TOPIC = "net-flow-updates"
TOPIC_PARTITIONS = 8
VIEW = "zone_net_flow_named"


def update_messages(batch: DataFrame, number: int) -> DataFrame:
    """A micro-batch of changed totals as messages. Updates of a zone share a partition; later batches have higher offsets."""
    partition = F.pmod(F.xxhash64(F.coalesce("key", F.lit(""))), F.lit(TOPIC_PARTITIONS)).cast("int")
    place = F.row_number().over(Window.partitionBy("msg_partition").orderBy("key", "value"))
    return encode_flow_json(batch).withColumn("msg_partition", partition).select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(UPDATE_TOPIC).alias("topic"), "msg_partition",
        (F.lit(number).cast("long") * 2**32 + place).alias("msg_offset"), F.current_timestamp().alias("msg_time"))


def start_update_topic(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every changed net-flow total to a landed topic, one folder per micro-batch, replaced if the batch runs again."""
    def publish(batch: DataFrame, number: int) -> None:
        update_messages(batch, number).write.mode("overwrite").parquet(f"{path}/batch={number}")

    writer = net_flow_updates(messages).writeStream.foreachBatch(publish).outputMode("update")
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def run_live_flow(spark: SparkSession, messages: DataFrame, lake: Lakehouse, trigger: dict | None = None) -> None:
    """Run all streams until one fails or, with an `availableNow` trigger, until every message has passed."""
    updates = lake.stream("net_flow_updates")
    consumers = [
        *start_trip_ingest(messages, lake.stream("bronze"), lake.stream("dead_letters"), lake.checkpoint("trip_ingest"), trigger),
        start_update_topic(messages, updates, lake.checkpoint("net_flow_updates"), trigger),
    ]
    if trigger == AVAILABLE_NOW:
        finish(consumers)  # what they publish is then all there for the next stream
        consumers = []
    stored = start_flow_materialize(read_topic_stream(spark, f"{updates}/*/*.parquet"), lake.stream("zone_net_flow"),
                                    lake.checkpoint("zone_net_flow"), trigger)
    finish([*consumers, stored])


def create_flow_view(spark: SparkSession, lake: Lakehouse, zones_path: str) -> str:
    """Create the view of current net flow by zone name over the stored updates; returns its full name."""
    ensure_serving_database(spark, lake.serving_database, lake.serving)
    name = f"`{lake.serving_database}`.`{VIEW}`"
    stored, zones = (f"parquet.`{path.replace('`', '``')}`" for path in (lake.stream("zone_net_flow"), zones_path))
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        WITH latest AS (
            SELECT window_start, zone_id, max(struct(version, msg_partition, window_end, taxi_net_flow)) AS last
            FROM {stored} GROUP BY window_start, zone_id
        ), zones AS (SELECT DISTINCT LocationID, Zone, Borough, service_zone FROM {zones})
        SELECT window_start, last.window_end, zone_id, Zone AS zone_name, Borough AS borough, last.taxi_net_flow
        FROM latest LEFT JOIN zones ON zone_id = LocationID
    """)
    return name
