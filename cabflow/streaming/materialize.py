"""Materializing the net-flow update topic into a stored, versioned table.

Each update message is decoded (window times from ISO-8601 text, zone and total as
integers) and appended to Parquet partitioned by the UTC date of its window start,
carrying its message offset as the version and its partition. Updates whose window
bounds are not times are not stored. The current state is read as the latest version
per (window_start, zone_id); revisions replace each other and are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions.times import utc_date
from cabflow.operators.flow import latest_per_key, name_net_flow
from cabflow.operators.messages import decode_flow_updates, parse_window_times
from cabflow.streaming.runner import with_trigger

STORED_FLOW_COLUMNS = ["window_start", "window_end", "zone_id", "taxi_net_flow", "version", "msg_partition",
                       "window_date"]


def stored_updates(messages: DataFrame) -> DataFrame:
    """Decoded updates with a version and the window date, ready to store."""
    decoded = parse_window_times(decode_flow_updates(messages))
    kept = decoded.where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
    return kept.select(
        "window_start", "window_end", "zone_id", "taxi_net_flow",
        F.col("msg_offset").alias("version"), "msg_partition",
        utc_date("window_start").alias("window_date"),
    )


def start_flow_materialize(messages: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append decoded updates to `table_path`, partitioned by window date, exactly once."""
    writer = (
        stored_updates(messages).writeStream.format("parquet").outputMode("append")
        .partitionBy("window_date").option("path", table_path).option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def read_stored_updates(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*STORED_FLOW_COLUMNS)


def current_flow(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest stored update per (window_start, zone_id)."""
    return latest_per_key(read_stored_updates(spark, table_path), version="version", tie_break="msg_partition")


def current_flow_named(spark: SparkSession, table_path: str, zones: DataFrame) -> DataFrame:
    """Current state per window and zone with zone name and borough."""
    return name_net_flow(current_flow(spark, table_path), zones)
