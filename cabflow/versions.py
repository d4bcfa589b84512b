"""Versions of a layer's partitions, so that readers never see half of a replacement.

A write goes whole into a folder of its own, `<layer>/layer_version=<id>/<column>=<value>/`. Only when it is complete
does an empty file in `<layer>/_current/<value>/` name the version that readers of that partition, such as one
month, take from then on. Making one file is atomic on any storage. A write that breaks off is never named, and
an earlier version can be named again. Superseded versions stay in place; storage rules may expire them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabflow.sinks.fs import create_empty_file, file_names, make_folder, move_folder, path_exists

VERSION = "layer_version"


def _switches(spark: SparkSession, root: str, value: str) -> list[str]:
    """Versions a partition has had, oldest first."""
    return [name.split("-", 1)[1] for name in file_names(spark, f"{root.rstrip('/')}/_current/{value}")]


def _switch(spark: SparkSession, root: str, value: str, version: str) -> None:
    turn = len(_switches(spark, root, value))
    create_empty_file(spark, f"{root.rstrip('/')}/_current/{value}/{turn:06d}-{version}")


def write_version(df: DataFrame, root: str, column: str, value: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one partition's rows, possibly none, as its new version and switch readers to it."""
    version = uuid.uuid4().hex[:12]
    df.drop(column).hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(_folder(root, column, value, version))
    _switch(df.sparkSession, root, value, version)


def adopt_version(spark: SparkSession, written: str, root: str, column: str, value: str) -> None:
    """Move a folder with one partition's complete rows into the layer as its new version and switch readers to it."""
    version = uuid.uuid4().hex[:12]
    make_folder(spark, f"{root.rstrip('/')}/{VERSION}={version}")
    move_folder(spark, written, _folder(root, column, value, version))
    _switch(spark, root, value, version)


def write_versions(df: DataFrame, root: str, column: str) -> None:
    """Write every partition that `df` has rows of as a new version, in one job, then switch readers to each."""
    version = uuid.uuid4().hex[:12]
    folder = f"{root.rstrip('/')}/{VERSION}={version}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(folder)
    for name in file_names(df.sparkSession, folder):
        if name.startswith(f"{column}="):
            _switch(df.sparkSession, root, name.removeprefix(f"{column}="), version)


def _folder(root: str, column: str, value: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSION}={version}/{column}={value}"


def restore_version(spark: SparkSession, root: str, value: str) -> str:
    """Switch readers back to the version they saw before the last switch."""
    versions = _switches(spark, root, value)
    if len(versions) < 2:
        raise ValueError(f"{root} has no earlier version of {value}")
    _switch(spark, root, value, versions[-2])
    return versions[-2]


def read_current(spark: SparkSession, root: str, column: str, schema: T.StructType, values: list[str] | None = None) -> DataFrame:
    """Rows of the current version of each partition, or of the named ones. Layers without versions are read as they are."""
    if not path_exists(spark, f"{root.rstrip('/')}/_current"):
        return spark.read.schema(schema).parquet(root)
    present = file_names(spark, f"{root.rstrip('/')}/_current")
    folders = [_folder(root, column, v, _switches(spark, root, v)[-1]) for v in present if values is None or v in values]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.fieldNames())
