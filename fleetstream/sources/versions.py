"""Tables that are replaced as a whole, kept as Parquet on any file system.

Each write adds a complete version in a folder of its own, and readers take the newest complete one.
They never see half a write, a failed or repeated write does no harm, and nothing is ever removed:
delete older versions whenever no reader uses them any more. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstream.sources.feeds import join_path
from fleetstream.sources.files import exists, list_folders


def newest_version(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version of ``table``, None when it has none."""
    for name in sorted(list_folders(spark, table), reverse=True):
        folder = join_path(table, name)
        if exists(spark, join_path(folder, "_SUCCESS")):
            return int(name.split("-")[0]), folder
    return None


def write_version(df: DataFrame, table: str, number: int | None = None,
                  partition_by: tuple[str, ...] = ()) -> None:
    """Make ``df`` the newest version of ``table``.

    Versions are numbered on from the newest one. A caller that may repeat a write, such as a stream
    after a crash, passes ``number``; a version that is complete is then not written again.
    """
    newest = newest_version(df.sparkSession, table)
    latest = newest[0] if newest else -1
    if number is None:
        number = latest + 1
    elif number <= latest:
        return
    folder = join_path(table, f"{number:012d}-{uuid.uuid4().hex[:8]}")
    df.write.partitionBy(*partition_by).parquet(folder)


def read_newest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of ``table``; no rows when it has none."""
    newest = newest_version(spark, table)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest[1])
