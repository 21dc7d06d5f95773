"""Reading the user's Parquet tables, as batch tables or as streams in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.sources.feeds import join_path
from fleetstream.sources.files import ANY_AGE, is_file


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of ``<name>.parquet`` rows in file order.

    A table may be one Parquet file or a folder of them. The file stream source watches folders,
    so a single file is read by watching its parent folder with a glob filter on its name.
    Files of any age are read, however much older they are than those read before.
    """
    path = table_path(tables_dir, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    A table stored as a few large row groups scans as a few tasks; CPU-heavy projections on it
    (JSON, hashing) would then leave most cores idle. Such an input is hash-partitioned on
    ``keys`` first (a unique key spreads evenly and needs no sort), or round-robin without keys.
    A large table already scans as many more tasks than cores and is left as it is, so this adds
    no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
