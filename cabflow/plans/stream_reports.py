"""Streaming reports over a data folder: each runs its stream to completion and reads back.

The landed topics of the folder are read as file streams from their first file, run
with an `availableNow` trigger (consume what is there, then stop) into a fresh
workspace under the session's shared checkpoint folder, and the outputs are returned
as batch DataFrames. On a cluster the same start functions run with a processing-time
trigger against Kafka or a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import fresh_workspace
from cabflow.model import STREAM_LAYER_SCHEMA
from cabflow.operators.profile import profile_layer
from cabflow.plans.layout import Lakehouse, TripTables
from cabflow.sinks.files import StreamingFolderError, refuse_streaming_folder
from cabflow.sinks.fs import path_exists
from cabflow.sources.tables import read_layer, read_zones
from cabflow.sources.topics import read_topic_stream, topic_text_stream
from cabflow.streaming import alerts, clean, ingest, materialize, net_flow, recovery
from cabflow.streaming.runner import AVAILABLE_NOW, finish, with_trigger



def _lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse(fresh_workspace(spark, "streams"))


def trip_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, TripTables(data_dir).topic_files("trip_messages"))


def flow_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, TripTables(data_dir).topic_files("flow_updates"))


# --- trip ingest -------------------------------------------------------------------------

def run_trip_ingest(spark: SparkSession, messages: DataFrame, lake: Lakehouse) -> None:
    """Run the two ingest queries on everything available, then stop."""
    queries = ingest.start_trip_ingest(
        messages, lake.stream("bronze"), lake.stream("dead_letters"), lake.checkpoint("trip_ingest"), AVAILABLE_NOW)
    finish(queries)


def read_stream_bronze(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Trips landed from the topic and, once there are any, those recovered from dead letters."""
    landed = read_layer(spark, lake.stream("bronze"), STREAM_LAYER_SCHEMA)
    if not path_exists(spark, lake.stream("bronze_recovered")):
        return landed
    return landed.unionByName(read_recovered(spark, lake))


def read_recovered(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return read_layer(spark, lake.stream("bronze_recovered"), STREAM_LAYER_SCHEMA)


def read_dead_letters(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return spark.read.parquet(lake.stream("dead_letters")).select("value")


def _ingested(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = _lake(spark)
    run_trip_ingest(spark, trip_topic(spark, data_dir), lake)
    return lake


def job_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming bronze after the trip topic has been consumed."""
    return read_stream_bronze(spark, _ingested(spark, data_dir))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original text of every trip message that could not be landed."""
    return read_dead_letters(spark, _ingested(spark, data_dir))


def run_recovery(spark: SparkSession, lake: Lakehouse) -> None:
    """Try all dead letters that no earlier run has tried."""
    finish(recovery.start_recovery(spark, lake.stream("dead_letters"), lake.stream("bronze_recovered"), lake.stream("dead_letters_remaining"),
                                   lake.checkpoint("recovery"), AVAILABLE_NOW))


def job_recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that the repair of dead letters adds to streaming bronze; a second run finds nothing left to try."""
    lake = _ingested(spark, data_dir)
    for _ in range(2):
        run_recovery(spark, lake)
    return read_recovered(spark, lake)


def run_clean_stream(spark: SparkSession, lake: Lakehouse) -> None:
    """Clean what has landed in streaming bronze since the last run."""
    finish([clean.start_clean_stream(spark, lake.stream("bronze"), lake.stream("silver"), lake.stream("quarantine"),
                                     lake.checkpoint("clean"), AVAILABLE_NOW)])


def job_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed silver after the trip topic has been consumed and cleaned."""
    lake = _ingested(spark, data_dir)
    run_clean_stream(spark, lake)
    return clean.read_clean_layer(spark, lake.stream("silver")).select(*STREAM_LAYER_SCHEMA.fieldNames())


def profile_stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of streaming bronze: date spread and missing values."""
    return profile_layer(job_stream_ingest(spark, data_dir))


def stream_bronze_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming bronze after a run and a restart on the same checkpoint.

    The restart finds every file committed and adds nothing; a batch write into the
    folder is refused.
    """
    lake = _lake(spark)
    for _ in range(2):
        q = ingest.start_bronze_sink(trip_topic(spark, data_dir), lake.stream("bronze"),
                                     lake.checkpoint("bronze"), AVAILABLE_NOW)
        finish([q])
    bronze = read_stream_bronze(spark, lake)
    try:
        refuse_streaming_folder(spark, lake.stream("bronze"))
    except StreamingFolderError:
        return bronze
    raise RuntimeError("streaming bronze folder has no commit log")


def stream_message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip topic as consumed by a stream from its earliest offset, payload as text."""
    lake = _lake(spark)
    writer = (
        topic_text_stream(trip_topic(spark, data_dir)).writeStream.format("parquet")
        .option("path", lake.stream("messages")).option("checkpointLocation", lake.checkpoint("messages"))
    )
    finish([with_trigger(writer, AVAILABLE_NOW).start()])
    return spark.read.parquet(lake.stream("messages"))


# --- net flow ----------------------------------------------------------------------------

def run_net_flow(spark: SparkSession, messages: DataFrame, lake: Lakehouse, **window) -> None:
    q = net_flow.start_net_flow(messages, lake.checkpoint("net_flow"), lake.stream("net_flow_changelog"),
                                AVAILABLE_NOW, **window)
    finish([q])


def stream_update_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed update message the net-flow stream emitted, with its batch id."""
    lake = _lake(spark)
    run_net_flow(spark, trip_topic(spark, data_dir), lake)
    return spark.read.parquet(lake.stream("net_flow_changelog")).select("key", "value", net_flow.BATCH_COLUMN)


def job_stream_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest emitted net flow per (window_start, zone_id) after consuming the trip topic."""
    lake = _lake(spark)
    run_net_flow(spark, trip_topic(spark, data_dir), lake)
    return net_flow.current_net_flow(spark, lake.stream("net_flow_changelog"))


# --- flow update materialization ---------------------------------------------------------

def _materialized(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = _lake(spark)
    q = materialize.start_flow_materialize(flow_topic(spark, data_dir), lake.stream("zone_net_flow"),
                                           lake.checkpoint("zone_net_flow"), AVAILABLE_NOW)
    finish([q])
    return lake


def stream_materialize_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, versioned updates after consuming the flow update topic."""
    return materialize.read_stored_updates(spark, _materialized(spark, data_dir).stream("zone_net_flow"))


def job_stream_flow_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current net flow per window and zone, named, served from the stored updates."""
    lake = _materialized(spark, data_dir)
    zones = read_zones(spark, TripTables(data_dir).taxi_zones)
    return materialize.current_flow_named(spark, lake.stream("zone_net_flow"), zones)


def run_shortage_alerts(messages: DataFrame, lake: Lakehouse) -> None:
    finish([alerts.start_shortage_alerts(messages, lake.stream("alerts"), lake.stream("alert_state"), lake.checkpoint("alerts"),
                                         AVAILABLE_NOW)])


def job_stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert about a zone that runs short of cars or has recovered, from the net-flow updates."""
    lake = _lake(spark)
    run_shortage_alerts(flow_topic(spark, data_dir), lake)
    return alerts.read_alerts(spark, lake.stream("alerts"))


def stream_flow_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded update fields of the flow topic, as consumed by a stream."""
    from cabflow.operators.messages import decode_flow_updates

    lake = _lake(spark)
    writer = (
        decode_flow_updates(flow_topic(spark, data_dir)).writeStream.format("parquet")
        .option("path", lake.stream("flow_source")).option("checkpointLocation", lake.checkpoint("flow_source"))
    )
    finish([with_trigger(writer, AVAILABLE_NOW).start()])
    return spark.read.parquet(lake.stream("flow_source"))
