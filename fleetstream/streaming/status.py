"""The current state of every vehicle, kept up to date while readings stream in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.operators.devices import with_device
from fleetstream.sources.versions import newest_version, read_newest, write_version
from fleetstream.streaming.landing import check_progress

STATUS_SCHEMA = T.StructType([
    T.StructField("deviceId", T.LongType()),
    T.StructField("controlPlate", T.StringType()),
    T.StructField("lastSeen", T.TimestampType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("incidentType", T.StringType()),
    T.StructField("positionTime", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def latest_per_device(observations: DataFrame) -> DataFrame:
    """One row per device from its latest reading, and from its latest one with a position.

    The latest has the largest (timestamp, obsId), so late and repeated readings change nothing.
    Readings are reduced to one row per device before they shuffle. Works on tables and streams.
    """
    order = F.struct("timestamp", "obsId")
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    latest = F.max_by(F.struct("timestamp", "speed", "incidentType"), order)
    position = F.max_by(F.struct("timestamp", "latitude", "longitude"), F.when(placed, order))
    return (observations.groupBy("deviceId").agg(latest.alias("latest"), position.alias("position"))
            .select("deviceId", F.col("latest.timestamp").alias("lastSeen"),
                    F.when(F.col("latest.speed") >= 0, F.col("latest.speed")).alias("speed"),
                    F.coalesce("latest.incidentType", F.lit("None")).alias("incidentType"),
                    F.col("position.timestamp").alias("positionTime"),
                    F.col("position.latitude").alias("latitude"),
                    F.col("position.longitude").alias("longitude")))


def keep_status(observations: DataFrame, devices: DataFrame, table: str, checkpoint: str,
                trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Keep the status of every vehicle in ``table`` current from a stream of readings.

    The stream's state is one row per vehicle. Each micro-batch writes the whole status as a new
    version, so a batch that is repeated after a crash changes nothing. Read it with
    :func:`read_status`. A checkpoint that has not started the table's newest version is refused
    (:class:`LandingRefused`), since its updates would count as old ones.
    """
    newest = newest_version(observations.sparkSession, table)
    if newest:
        check_progress(observations.sparkSession, newest[0], table, checkpoint)

    def write(status: DataFrame, batch: int) -> None:
        write_version(with_device(status, devices).select(*STATUS_SCHEMA.names), table, batch)

    writer = (latest_per_device(observations).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The current status: one row per vehicle."""
    return read_newest(spark, table, STATUS_SCHEMA)
