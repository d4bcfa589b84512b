"""Readers for the trip layers and the zone dimension.

Readers take paths; they never list files themselves. Filters are written on the
partition columns so Spark prunes folders and pushes the rest into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from cabflow.model import LAYER_SCHEMA, RAW_TRIP_SCHEMA, SOURCE_MONTH, ZONE_SCHEMA, YearMonth
from cabflow.operators.cleaning import month_predicate
from cabflow.operators.schema_check import require_schema
from cabflow.versions import read_current


def raw_file_schema(spark: SparkSession, path: str):
    """Schema stored in a raw trip file (read from the footers, no data scanned)."""
    return spark.read.parquet(path).schema


def read_raw(spark: SparkSession, path: str, check_schema: bool = True) -> DataFrame:
    """Raw trip rows with the declared schema; refuses a file whose columns or types differ."""
    if check_schema:
        require_schema(RAW_TRIP_SCHEMA, raw_file_schema(spark, path), f"raw trip file {path}")
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)


def read_raw_month(spark: SparkSession, path: str, month: str | YearMonth, check_schema: bool = True) -> DataFrame:
    """One monthly file's rows: the raw data set filtered on its source month.

    The equality on `source_month` prunes a month-partitioned raw folder and skips
    row groups of a single file by their statistics.
    """
    ym = str(month if isinstance(month, YearMonth) else YearMonth.parse(month))
    return read_raw(spark, path, check_schema).where(F.col(SOURCE_MONTH) == F.lit(ym))


def read_layer(spark: SparkSession, path: str, schema: T.StructType = LAYER_SCHEMA) -> DataFrame:
    """A date-partitioned trip layer with its partition columns recovered.

    The schema names the partition columns' types, so '2026-01' stays a month string
    and the null-date folder gives a null date. Of a layer whose months are versioned,
    the current version of each is read. Works on batch folders and on the output folder
    of a streaming file sink (read through its commit log).
    """
    return read_current(spark, path, SOURCE_MONTH, schema)


def read_silver_month(spark: SparkSession, path: str, month: str | YearMonth) -> DataFrame:
    """One month of a date-partitioned layer; only that month's day folders are read."""
    return read_layer(spark, path).where(month_predicate(month))


def read_gold_month(spark: SparkSession, path: str, month: str | YearMonth) -> DataFrame:
    """One month's partition of a gold summary, year_month kept as text."""
    ym = str(month if isinstance(month, YearMonth) else YearMonth.parse(month))
    df = spark.read.parquet(path)
    return df.withColumn("year_month", F.col("year_month").cast("string")).where(F.col("year_month") == F.lit(ym))


def read_zone_csv(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """The zone dimension from a CSV file with a header; empty fields are null.

    Inferring types costs an extra pass over the file, which is small and fixed; pass
    `infer_schema=False` to read with the declared zone schema instead.
    """
    reader = spark.read.option("header", "true").option("encoding", "UTF-8").option(
        "ignoreTrailingWhiteSpace", "false").option("ignoreLeadingWhiteSpace", "false")
    if infer_schema:
        df = reader.option("inferSchema", "true").csv(path)
        return df.select(
            F.col("LocationID").cast("int").alias("LocationID"),
            *[F.col(c).cast("string").alias(c) for c in ("Borough", "Zone", "service_zone")],
        )
    return reader.schema(ZONE_SCHEMA).csv(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone dimension from Parquet."""
    return spark.read.parquet(path).select(*ZONE_SCHEMA.fieldNames())
