"""Tables split into parts, of which an update replaces only some.

Each update writes new parts into a folder of its own, then a new list of the parts that make up the
table: the new ones, and the untouched ones where they are. Readers follow the newest complete list, so
they never see half an update. Nothing is ever removed: delete folders that no list in use names. One
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstream.sources.feeds import join_path
from fleetstream.sources.files import list_folders
from fleetstream.sources.versions import newest_version, write_version

_LIST_SCHEMA = "part string"


def newest_parts(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """Number of the newest update and the parts that the table has since; -1 and none at first.

    A part is named by its folder, such as ``run=000000000007-1f0e/feed=gps/eventDate=2026-03-01``.
    """
    newest = newest_version(spark, join_path(table, "lists"))
    if newest is None:
        return -1, []
    listed = spark.read.schema(_LIST_SCHEMA).parquet(newest[1])
    return newest[0], sorted(row.part for row in listed.collect())


def read_parts(spark: SparkSession, table: str, parts: Sequence[str], schema: T.StructType) -> DataFrame:
    """The rows of ``parts``, with the columns of ``schema``."""
    if not parts:
        return spark.createDataFrame([], schema).limit(0)  # so that joins with it are left out of the plan
    data = join_path(table, "data")
    return (spark.read.schema(schema).option("basePath", data)
            .parquet(*[join_path(data, part) for part in parts]).select(*schema.names))


def replace_parts(df: DataFrame, table: str, number: int, partition_by: Sequence[str],
                  untouched: Sequence[str]) -> None:
    """Update ``number``: the table consists of ``df``, split by ``partition_by``, and ``untouched``."""
    spark = df.sparkSession
    run = f"run={number:012d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(join_path(table, "data", run))
    parts = [run]
    for _ in partition_by:
        parts = [f"{part}/{name}" for part in parts for name in list_folders(spark, join_path(table, "data", part))]
    listed = spark.createDataFrame([(part,) for part in [*untouched, *parts]], _LIST_SCHEMA)
    write_version(listed.coalesce(1), join_path(table, "lists"), number)
