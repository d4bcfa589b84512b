"""Partitioned Parquet writers for the trip layers and the gold summaries.

Rows are rebalanced on the partition columns before writing, so each date gets a few
well-sized files instead of one small file per task, and AQE splits an oversized date
across tasks. Replacing data always goes through Spark's commit protocol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.model import PICKUP_DATE, SOURCE_MONTH, YearMonth
from cabflow.sinks.fs import path_exists
from cabflow.versions import adopt_version, write_version

STREAM_LOG = "_spark_metadata"


class StreamingFolderError(ValueError):
    """A batch write was aimed at the output folder of a streaming file sink."""


def refuse_streaming_folder(spark: SparkSession, path: str) -> None:
    """Raise when `path` is a streaming sink's folder: batch files there would be invisible."""
    if path_exists(spark, f"{path.rstrip('/')}/{STREAM_LOG}"):
        raise StreamingFolderError(f"{path} belongs to a streaming query; batch writes are refused")


def write_date_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...] = (PICKUP_DATE,)) -> None:
    """Write rows partitioned by date, replacing only the partitions present in `df`.

    Dates absent from the input keep their files; a null date has its own partition.
    Rewriting the same input changes nothing.
    """
    refuse_streaming_folder(df.sparkSession, path)
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_month_folder(df: DataFrame, root: str, month: str | YearMonth, column: str = SOURCE_MONTH,
                         partition_cols: tuple[str, ...] = (PICKUP_DATE,)) -> None:
    """Replace one month of a layer by a new version, dated sub-partitions included.

    Readers see the old month until the new one is complete, also when the write fails.
    Days the month no longer has disappear; other months are not touched. `df` must hold
    only that month (its month column is dropped, the folder name carries it).
    """
    refuse_streaming_folder(df.sparkSession, root)
    ym = str(month if isinstance(month, YearMonth) else YearMonth.parse(month))
    write_version(df, root, column, ym, partition_cols)


def adopt_month_folder(spark: SparkSession, staged: str, root: str, month: str | YearMonth, column: str = SOURCE_MONTH) -> None:
    """Replace one month of a layer by files already written to a folder on the same storage, which moves.

    The folder holds that month's complete rows, without the month column, in dated sub-partitions.
    """
    refuse_streaming_folder(spark, root)
    adopt_version(spark, staged, root, column, str(month if isinstance(month, YearMonth) else YearMonth.parse(month)))


def write_month_partition(df: DataFrame, path: str, month: str | YearMonth, column: str = "year_month") -> None:
    """Tag a summary with its month and replace only that month's partition."""
    ym = str(month if isinstance(month, YearMonth) else YearMonth.parse(month))
    tagged = df.withColumn(column, F.lit(ym))
    refuse_streaming_folder(df.sparkSession, path)
    (
        tagged.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
