"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabflow.config import fresh_workspace


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write rows once under the shared checkpoint folder and read them back.

    This cuts the lineage, so a lost executor costs a re-read instead of a recomputation,
    and gives the optimizer the true size when it chooses between join strategies.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
