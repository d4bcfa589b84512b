"""A small store of net flow: one row per window and zone, merged as updates stream in.

Each micro-batch is merged with the stored rows of its own dates only. The merged dates become new versions, so
readers keep what they had until all of a date is written, and other dates are not touched. Every row carries
the number of the last batch merged into its date; a batch that runs again after a failure skips the dates it had
already reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabflow.sinks.fs import path_exists
from cabflow.streaming.materialize import stored_updates
from cabflow.streaming.runner import with_trigger
from cabflow.versions import read_current, write_versions

DATE = "window_date"
STORE_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in [
    ("window_start", T.TimestampType()), ("window_end", T.TimestampType()), ("zone_id", T.IntegerType()), ("taxi_net_flow", T.LongType()),
    ("version", T.LongType()), ("msg_partition", T.IntegerType()), ("update_count", T.LongType()), ("batch", T.LongType()),
    (DATE, T.DateType())]])


def read_flow_store(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """One row per (window_start, zone_id): its latest update and how many there were."""
    return read_current(spark, root, DATE, STORE_SCHEMA, dates)


def merge_updates(updates: DataFrame, batch: int, root: str) -> None:
    """Merge stored updates of one batch into the store. Of all updates for a key the latest version stays."""
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        dates = [str(r[0]) for r in updates.select(DATE).distinct().collect()]  # days, not rows
        stored = read_flow_store(spark, root, dates) if path_exists(spark, root) else spark.createDataFrame([], STORE_SCHEMA)
        done = {str(r[0]) for r in stored.where(F.col("batch") >= batch).select(DATE).distinct().collect()}
        new = updates.withColumn("update_count", F.lit(1).cast("long")).select(*[c for c in STORE_SCHEMA.fieldNames() if c != "batch"])
        both = stored.drop("batch").unionByName(new).where(~F.col(DATE).cast("string").isin(*done, ""))
        latest = F.struct("version", "msg_partition", "taxi_net_flow", "window_end")
        merged = both.groupBy(DATE, "window_start", "zone_id").agg(F.max(latest).alias("last"), F.sum("update_count").alias("update_count"))
        write_versions(merged.select(
            "window_start", "last.window_end", "zone_id", "last.taxi_net_flow", "last.version", "last.msg_partition", "update_count",
            F.lit(batch).cast("long").alias("batch"), DATE), root, DATE)
    finally:
        updates.unpersist()


def start_flow_store(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the store at `root` up to date with a stream of net-flow update messages."""
    writer = stored_updates(messages).writeStream.foreachBatch(lambda batch, number: merge_updates(batch, number, root))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
