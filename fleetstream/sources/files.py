"""Listing log folders on the cluster's file system (HDFS, object stores, local disk).

Spark's file sources hide names that start with ``_`` or ``.``, which is where streaming sinks
keep their commit logs (``_spark_metadata``). These helpers ask the Hadoop file system of the
session directly, so they see the same files on every storage Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Spark's file streams skip files a week older than the newest one read; logs may be far older.
ANY_AGE = "36500d"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files directly in ``folder``; empty when it does not exist.

    Checksum and temporary files (names starting with ``.``) are left out.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path)
                  if status.isFile() and not status.getPath().getName().startswith("."))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``; empty when it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path)
                  if status.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file or a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file (rather than a folder or nothing)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def write_bytes(spark: SparkSession, path: str, pieces: Iterable[bytes], piece_bytes: int = 1 << 23) -> None:
    """Writes a new file at ``path``, of all ``pieces`` one after the other."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, False)
    try:
        for piece in pieces:
            for start in range(0, len(piece), piece_bytes):
                out.write(piece[start:start + piece_bytes])
    finally:
        out.close()
