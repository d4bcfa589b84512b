"""Cleaning trips as they stream in: silver and quarantine layers of their own, each trip once.

A trip is known by a digest of its columns before any value is filled in. Each micro-batch is compared with the
digests stored under its own pickup dates, so a copy is noticed however late it comes, and no state grows with the
stream. A batch writes partitions of its own (`pickup_date`, `batch`) and looks at earlier batches only:
when it runs again after a failure, it replaces what it had written by the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabflow.model import DEFAULT_RULES, PICKUP_DATE, STREAM_LAYER_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS, CleaningRules
from cabflow.operators.cleaning import fill_defaults, first_failed_rule
from cabflow.sinks.fs import path_exists
from cabflow.streaming.runner import with_trigger

DIGEST, BATCH, REASON = "trip_digest", "batch", "reason"
CLEAN_SCHEMA = T.StructType([*STREAM_LAYER_SCHEMA.fields, T.StructField(REASON, T.StringType()), T.StructField(DIGEST, T.BinaryType()),
                             T.StructField(BATCH, T.LongType())])


def trip_digest() -> Column:
    """128 bits that are equal exactly for equal trips; as in exact deduplication, NaN equals NaN and -0.0 equals 0.0."""
    fields = []
    for name, kind in TRIP_FIELDS:
        column = F.unix_micros(name) if isinstance(kind, T.TimestampType) else F.col(name)
        fields.append((column + F.lit(0.0) if isinstance(kind, T.DoubleType) else column).alias(name))
    return F.unhex(F.md5(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})))


def read_clean_layer(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the streamed silver or quarantine layer; empty before the first row has come."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CLEAN_SCHEMA)


def clean_batch(trips: DataFrame, batch: int, silver: str, quarantine: str, rules: CleaningRules = DEFAULT_RULES) -> None:
    """Clean the trips of one micro-batch that no earlier batch has had."""
    spark = trips.sparkSession
    new = trips.select(*TRIP_COLUMNS, PICKUP_DATE).dropDuplicates().withColumn(DIGEST, trip_digest()).persist(StorageLevel.MEMORY_AND_DISK)
    tagged = None
    try:
        dates = [r[0] for r in new.select(PICKUP_DATE).distinct().collect()]  # days, not trips
        same_dates = F.col(PICKUP_DATE).isin([d for d in dates if d]) | (F.col(PICKUP_DATE).isNull() if None in dates else F.lit(False))
        known = read_clean_layer(spark, silver).unionByName(read_clean_layer(spark, quarantine))
        unseen = new.join(known.where(same_dates & (F.col(BATCH) < batch)).select(DIGEST), DIGEST, "left_anti")
        filled = fill_defaults(unseen, rules)
        tagged = filled.withColumn(REASON, first_failed_rule(filled, rules)).withColumn(BATCH, F.lit(batch).cast("long")).persist(
            StorageLevel.MEMORY_AND_DISK)
        for path, rows in ((silver, tagged.where(F.col(REASON).isNull())), (quarantine, tagged.where(F.col(REASON).isNotNull()))):
            rows.hint("rebalance", PICKUP_DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                PICKUP_DATE, BATCH).parquet(path)
    finally:
        new.unpersist()
        if tagged is not None:
            tagged.unpersist()


def start_clean_stream(spark: SparkSession, bronze: str, silver: str, quarantine: str, checkpoint: str, trigger: dict | None = None,
                       rules: CleaningRules = DEFAULT_RULES, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Follow a streaming bronze folder and clean what lands there. There is no month filter and no drop-rate gate."""
    trips = spark.readStream.schema(STREAM_LAYER_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(bronze)
    writer = trips.writeStream.foreachBatch(lambda rows, number: clean_batch(rows, number, silver, quarantine, rules))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
