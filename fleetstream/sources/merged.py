"""Landed tables whose small files have been merged into large ones.

A landing writes some files in every micro-batch, and Spark's log of the landing names them for good.
Merged files therefore lie beside them, under ``<data>/_merged``, with lists of the landed files that they
replace. A reader opens the files of the newest complete list and whatever has landed since, so it never
sees half a merge, and the landing itself goes on as if nothing had happened. Nothing is ever removed.
One merge of a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstream.sources.feeds import join_path
from fleetstream.sources.versions import newest_version, write_version

#: The size of a merged file, about that of a block of a distributed file system.
TARGET_BYTES = 128 << 20

_MERGED_FOLDER = "_merged"
_LIST_SCHEMA = "file string, bytes long, replaced boolean"


def _sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """The files that a reader of ``folder`` opens, with their sizes; their contents aren't read."""
    return {row.path: row.length
            for row in spark.read.format("binaryFile").load(folder).select("path", "length").collect()}


def _newest_list(spark: SparkSession, data_path: str) -> tuple[dict[str, int], dict[str, int]]:
    """The merged files in use and the landed files that merges have replaced, with their sizes."""
    merged, replaced = {}, {}
    newest = newest_version(spark, join_path(data_path, _MERGED_FOLDER, "lists"))
    if newest is None:
        return merged, replaced
    for row in spark.read.schema(_LIST_SCHEMA).parquet(newest[1]).collect():
        (replaced if row.replaced else merged)[row.file] = row.bytes
    return merged, replaced


def table_files(spark: SparkSession, data_path: str) -> dict[str, int]:
    """The files that hold the rows of a landed table, with their sizes in bytes."""
    merged, replaced = _newest_list(spark, data_path)
    landed = _sizes(spark, data_path)
    return merged | {file: size for file, size in landed.items() if file not in replaced}


def read_merged(spark: SparkSession, data_path: str, schema: T.StructType) -> DataFrame:
    """The rows of a landed table, from as few files as its merges allow."""
    landed = spark.read.schema(schema).parquet(data_path)
    if newest_version(spark, join_path(data_path, _MERGED_FOLDER, "lists")) is None:
        return landed
    return _rows(spark, data_path, table_files(spark, data_path), landed.schema)


def _rows(spark: SparkSession, data_path: str, files: Iterable[str], schema: T.StructType) -> DataFrame:
    """The rows of some of the table's files. Landed files may lie in folders that name a column's value."""
    landed, merged = [], []
    for file in files:
        (merged if f"/{_MERGED_FOLDER}/" in file else landed).append(file)
    tables = []
    if merged:
        tables.append(spark.read.schema(schema).parquet(*merged))
    if landed:
        tables.append(spark.read.schema(schema).option("basePath", data_path).parquet(*landed).select(*schema.names))
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)


def most_files(total_bytes: int, target_bytes: int = TARGET_BYTES) -> int:
    """How many files a table of ``total_bytes`` may have before a merge has work to do."""
    return 1 if total_bytes < target_bytes else 2 * total_bytes // target_bytes


def merge_files(spark: SparkSession, data_path: str, schema: T.StructType,
                target_bytes: int = TARGET_BYTES) -> tuple[int, int]:
    """Merge a landed table's files; returns how many a reader opened before and opens now.

    Afterwards a table under ``target_bytes`` has one file, a larger one at most twice as many as files of
    that size would be. Files near that size are left as they are, so that each merge rewrites little more
    than what has landed since the last one. Each task writes one file from whole small ones, without a
    shuffle. Rows stay as they are, repeated ones too. A table without too many files isn't touched.
    """
    files = table_files(spark, data_path)
    before = len(files)
    # Small files may shrink when put together, which can make a further pass worthwhile.
    while len(files) > most_files(sum(files.values()), target_bytes):
        whole = sum(files.values()) < target_bytes
        small = {f: size for f, size in files.items() if whole or size < target_bytes * 3 // 4}
        _merge(spark, data_path, schema, small, max(1, sum(small.values()) // target_bytes))
        files = table_files(spark, data_path)
    return before, len(files)


def _merge(spark: SparkSession, data_path: str, schema: T.StructType, small: Mapping[str, int], count: int) -> None:
    """Write the rows of ``small`` into ``count`` files, then the list that puts these in their place."""
    merged, replaced = _newest_list(spark, data_path)
    full_schema = spark.read.schema(schema).parquet(data_path).schema
    folder = join_path(data_path, _MERGED_FOLDER, "data", uuid.uuid4().hex)
    _rows(spark, data_path, small, full_schema).coalesce(count).write.parquet(folder)
    merged_now = {f: size for f, size in merged.items() if f not in small} | _sizes(spark, folder)
    replaced_now = replaced | {f: size for f, size in small.items() if f not in merged}
    listed = [(f, size, False) for f, size in merged_now.items()] + [(f, size, True) for f, size in replaced_now.items()]
    write_version(spark.createDataFrame(listed, _LIST_SCHEMA).coalesce(1), join_path(data_path, _MERGED_FOLDER, "lists"))
