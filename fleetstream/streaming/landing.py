"""Landing a stream as an append-only Parquet table with its own checkpoint.

The Parquet sink logs every committed batch under ``<data>/_spark_metadata``, and readers that
open the folder through Spark see only committed files. The checkpoint keeps source offsets and
the event-time watermark, so a restart resumes where the last run stopped.

One trap is guarded against: a checkpoint that is new, emptied or older than the data folder starts
at a batch number that the folder has already committed, and the sink then skips every batch it has
logged before, dropping that data without an error. :func:`land` refuses to start instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.sources.feeds import join_path
from fleetstream.sources.files import list_names
from fleetstream.sources.merged import read_merged

AVAILABLE_NOW: Mapping[str, object] = {"availableNow": True}


class LandingRefused(RuntimeError):
    """The data folder holds committed batches that the checkpoint has never started."""


def with_event_time(df: DataFrame, column: str = "timestamp", delay: str = "1 minute") -> DataFrame:
    """Declare ``column`` as event time with a lateness bound of ``delay``.

    Landing is stateless, so the watermark drops no row: late, out-of-order and repeated rows all
    land. The watermark is tracked per stream (per feed), not per device, and survives restarts.
    """
    return df.withWatermark(column, delay)


def _log_entries(spark: SparkSession, folder: str) -> int:
    """Number of batch files in a log folder such as a sink log or a checkpoint's commit log."""
    return len(list_names(spark, folder))


def sink_batches(spark: SparkSession, data_path: str) -> int:
    """Committed batch entries in a Parquet sink's log; 0 when nothing was ever landed."""
    return _log_entries(spark, join_path(data_path, "_spark_metadata"))


def checkpoint_batches(spark: SparkSession, checkpoint_path: str) -> int:
    """Committed batch entries in a streaming checkpoint; 0 for a new or emptied checkpoint."""
    return _log_entries(spark, join_path(checkpoint_path, "commits"))


def newest_batch(spark: SparkSession, folder: str) -> int:
    """The highest batch number in a streaming log folder, -1 when it has none."""
    numbers = (name.split(".")[0] for name in list_names(spark, folder))
    return max((int(number) for number in numbers if number.isdecimal()), default=-1)


def check_landing(spark: SparkSession, data_path: str, checkpoint_path: str) -> None:
    """Raise :class:`LandingRefused` when ``data_path`` has batches that the checkpoint lacks.

    A checkpoint records a batch's offsets before the sink writes it, so after a crash at any point
    it is level with the data folder or ahead.
    """
    check_progress(spark, newest_batch(spark, join_path(data_path, "_spark_metadata")), data_path, checkpoint_path)


def check_progress(spark: SparkSession, landed: int, data_path: str, checkpoint_path: str) -> None:
    """Raise :class:`LandingRefused` when the checkpoint has not started batch ``landed`` of the data."""
    started = newest_batch(spark, join_path(checkpoint_path, "offsets"))
    if landed > started:
        state = "is new or empty" if started < 0 else f"ends at batch {started}"
        raise LandingRefused(
            f"{data_path} already holds committed batch {landed}, but checkpoint "
            f"{checkpoint_path} {state}; starting would silently skip data. Restore the "
            f"checkpoint that wrote this folder, or land into a new folder.")


def land(
    df: DataFrame,
    data_path: str,
    checkpoint_path: str,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet folder ``data_path``; returns the running query.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``: the default runs
    micro-batches as data arrives, ``{"processingTime": "1 minute"}`` writes fewer, larger files,
    and :data:`AVAILABLE_NOW` processes what is there and stops.
    """
    spark = df.sparkSession
    check_landing(spark, data_path, checkpoint_path)
    writer = (df.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(data_path)


def read_landed(spark: SparkSession, data_path: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a landed folder; an empty table when nothing has landed yet."""
    if not sink_batches(spark, data_path):
        return spark.createDataFrame([], schema)
    return read_merged(spark, data_path, schema)
