"""Small file-system checks through Hadoop's FileSystem, so they work on any Spark storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run (a staging copy)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in name order."""
    fs, p = _fs_path(spark, pattern)
    return sorted(f.getPath().toString() for f in fs.globStatus(p) or [])


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create a file; fails if it exists, so of two writers only one succeeds."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder another path on the same storage; on file systems its files appear there all at once."""
    fs, p = _fs_path(spark, path)
    if not fs.rename(p, _fs_path(spark, to)[1]):
        raise OSError(f"cannot move {path} to {to}")


def content_mark(spark: SparkSession, path: str) -> str | None:
    """Size and newest change of a file or of a data set's files, which differ once it is delivered anew."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    files, size, newest = fs.listFiles(p, True), 0, 0
    while files.hasNext():
        status = files.next()
        size, newest = size + status.getLen(), max(newest, status.getModificationTime())
    return f"{size}-{newest}"
