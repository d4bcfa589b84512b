"""Data-quality gates: stop a job before it writes when its input is empty or too dirty.

A gate returns its metric and raises `ValueError` when the check fails. Only one
number per gate comes back to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class GateError(ValueError):
    """A data-quality gate refused to let a job continue."""


class DropRateError(GateError):
    """Cleaning removed too many rows; carries the measured rate for the run report."""

    def __init__(self, message: str, drop_pct: float):
        super().__init__(message)
        self.drop_pct = drop_pct


def check_non_empty(row_count: int, dataset: str, year_month: str | None = None) -> int:
    """Return the count, or raise when it is zero."""
    if row_count <= 0:
        where = f" for {year_month}" if year_month else ""
        raise GateError(f"{dataset} has no rows{where}; refusing to continue")
    return row_count


def count_rows(df: DataFrame) -> int:
    """Row count through a column-free aggregate (Parquet can answer from metadata)."""
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def non_empty_report(spark: SparkSession, df: DataFrame, dataset: str, year_month: str) -> DataFrame:
    """One row (dataset, year_month, row_count); raises when the data set has no rows."""
    n = check_non_empty(count_rows(df), dataset, year_month)
    schema = T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ])
    return spark.createDataFrame([(dataset, year_month, n)], schema)


def drop_rate_pct(raw_count: int, clean_count: int) -> float:
    """Percentage of rows removed; raises on an empty month."""
    if raw_count <= 0:
        raise GateError("month has no rows; drop rate undefined")
    return 100.0 * (raw_count - clean_count) / raw_count


def check_drop_rate(raw_count: int, clean_count: int, limit_pct: float = 10.0) -> float:
    """Return the drop rate, or raise when it exceeds the limit (exactly the limit passes)."""
    pct = drop_rate_pct(raw_count, clean_count)
    if pct > limit_pct:
        raise DropRateError(f"cleaning removed {pct:.4f}% of rows, above the {limit_pct}% limit", pct)
    return pct


def drop_rate_report(spark: SparkSession, year_month: str, raw_count: int, clean_count: int,
                     limit_pct: float = 10.0) -> DataFrame:
    """One row (year_month, raw_count, clean_count, drop_pct, passed), after the gate passed."""
    pct = check_drop_rate(raw_count, clean_count, limit_pct)
    schema = T.StructType([
        T.StructField("year_month", T.StringType()),
        T.StructField("raw_count", T.LongType()),
        T.StructField("clean_count", T.LongType()),
        T.StructField("drop_pct", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ])
    return spark.createDataFrame([(year_month, raw_count, clean_count, pct, pct <= limit_pct)], schema)
