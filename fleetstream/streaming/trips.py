"""Trips reported while readings stream in, soon after their vehicle has fallen silent."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.functions.text import is_blank
from fleetstream.sources.parts import newest_parts, read_parts, replace_parts
from fleetstream.streaming.ingest import event_date
from fleetstream.streaming.landing import check_progress

#: A day's parts are merged into one once there are this many.
MOST_PARTS = 48

_PIECES = T.StructType([
    T.StructField("deviceId", T.LongType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("endTime", T.TimestampType()),
    T.StructField("readings", T.LongType()),
    T.StructField("placed", T.StructType([
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("obsId", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("incidents", T.LongType()),
    T.StructField("lastIncident", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("run", T.StringType()),
])


def _pieces(readings: DataFrame, gap_micros: int) -> DataFrame:
    """The stretches of each device's hour without a longer gap between two readings."""
    in_hour = Window.partitionBy("deviceId", "hour").orderBy("timestamp", "obsId")
    micros = F.unix_micros("timestamp")
    cut = readings.withColumn("starts", micros - F.lag(micros).over(in_hour) > gap_micros)
    numbered = cut.withColumn("piece", F.count_if("starts").over(
        in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                    F.struct("timestamp", "obsId", "latitude", "longitude"))
    return numbered.groupBy("deviceId", "hour", "piece").agg(
        F.min("timestamp").alias("startTime"), F.max("timestamp").alias("endTime"),
        F.count(F.lit(1)).alias("readings"), F.max(placed).alias("placed"),
        F.count_if(~is_blank("incidentType")).alias("incidents"),
        F.max_by("incidentType", F.struct("timestamp", "obsId")).alias("lastIncident")).withColumn("day", event_date("hour"))


def keep_trips(observations: DataFrame, table: str, checkpoint: str, max_gap_seconds: float = 300.0,
               remember: str = "30 days", trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Keep ``table`` current from a stream of readings; :func:`read_trips` gives its trips.

    The stream's state holds each device's readings by hour, so a late reading is put in its place and a
    repeated one changes nothing. An update adds only the hours that changed. Readings more than
    ``remember`` behind the latest are left out, which bounds the state. A checkpoint that has not started
    the table's newest update is refused.
    """
    newest, _ = newest_parts(observations.sparkSession, table)
    if newest >= 0:
        check_progress(observations.sparkSession, newest, table, checkpoint)
    fields = F.struct("timestamp", "obsId", "latitude", "longitude", "incidentType")
    hours = (observations.withWatermark("timestamp", remember)
             .groupBy("deviceId", F.window("timestamp", "1 hour").alias("hour"))
             .agg(F.collect_set(fields).alias("readings")))

    def update(changed: DataFrame, batch: int) -> None:
        readings = changed.select("deviceId", F.col("hour.start").alias("hour"), F.inline("readings"))
        _add(_pieces(readings, int(max_gap_seconds * 1_000_000)), table, batch)

    writer = (hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(update))
    return (writer.trigger(**trigger) if trigger else writer).start()


def _add(pieces: DataFrame, table: str, number: int) -> None:
    spark = pieces.sparkSession
    newest, parts = newest_parts(spark, table)
    if number <= newest:
        return
    per_day = Counter(part.split("/")[1] for part in parts)
    full = [part for part in parts if per_day[part.split("/")[1]] >= MOST_PARTS]
    columns = [name for name in _PIECES.names if name != "run"]
    rows = pieces.select(*columns)
    if full:
        # What changes now outranks what is merged, so hours that changed are left out of the latter.
        merged = _newest_hours(read_parts(spark, table, full, _PIECES))
        rows = rows.unionByName(merged.join(rows.select("deviceId", "hour"), ["deviceId", "hour"], "left_anti")
                                .select(*columns))
    replace_parts(rows.repartition("day"), table, number, ("day",), sorted(set(parts) - set(full)))


def _newest_hours(pieces: DataFrame) -> DataFrame:
    """The pieces of each device's hour as its latest update left them."""
    newest = F.max("run").over(Window.partitionBy("deviceId", "hour"))
    return pieces.withColumn("newest", newest).where(F.col("run") == F.col("newest")).drop("newest")


def read_trips(spark: SparkSession, table: str, max_gap_seconds: float = 300.0) -> DataFrame:
    """One row per trip that is over: the latest reading of any device is over ``max_gap_seconds`` later.

    A trip is a stretch of a device's readings without a longer gap. Its position is the last one known,
    null if there is none; ``lastIncident`` is that of its last reading, null if blank.
    """
    gap = int(max_gap_seconds * 1_000_000)
    pieces = _newest_hours(read_parts(spark, table, newest_parts(spark, table)[1], _PIECES))
    of_device = Window.partitionBy("deviceId").orderBy("startTime")
    since = F.unix_micros("startTime") - F.unix_micros(F.lag("endTime").over(of_device))
    trips = (pieces.withColumn("starts", since > gap)
             .withColumn("trip", F.count_if("starts").over(
                 of_device.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("deviceId", "trip").agg(
                 F.min("startTime").alias("startTime"), F.max("endTime").alias("endTime"),
                 F.sum("readings").alias("readings"), F.max("placed").alias("placed"),
                 F.sum("incidents").alias("incidents"),
                 F.max_by("lastIncident", "startTime").alias("lastIncident")))
    latest = pieces.agg(F.max("endTime").alias("latest"))
    return (trips.join(F.broadcast(latest))
            .where(F.unix_micros("latest") - F.unix_micros("endTime") > gap)
            .select("deviceId", "startTime", "endTime", "readings", F.col("placed.latitude").alias("latitude"),
                    F.col("placed.longitude").alias("longitude"), "incidents",
                    F.when(~is_blank("lastIncident"), F.col("lastIncident")).alias("lastIncident")))
