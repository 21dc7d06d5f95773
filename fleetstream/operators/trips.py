"""Trips recovered from readings that carry no trip id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.geo import ROUND_EARTH_RADIUS_METERS, haversine_meters

# A device's readings are first cut into hours, so that no task holds all readings of a device.
_BLOCK_MICROS = 3_600_000_000


def recover_trips(observations: DataFrame, max_gap_seconds: float = 300.0) -> DataFrame:
    """One row per trip of a device: its times, number of readings, end points and distance.

    A device's readings, repeated rows counted once, are taken in order of (timestamp, obsId). A
    reading more than ``max_gap_seconds`` after the one before it starts a new trip. Readings
    without a position count, but the end points and ``distanceKm`` (great-circle legs between
    consecutive positions) come from the others; the end points are null if there is none.

    Plan: readings are partitioned once on (deviceId, hour) and reduced there to pieces of trips.
    An hour has few pieces however many readings it has, since pieces lie ``max_gap_seconds``
    apart. Only the pieces are then put in order per device and joined into trips.
    """
    gap = int(max_gap_seconds * 1_000_000)
    micros = F.unix_micros("timestamp")
    readings = (observations
                .select("obsId", "deviceId", "timestamp", "latitude", "longitude",
                        F.floor(micros / F.lit(_BLOCK_MICROS)).alias("block"))
                .repartition("deviceId", "block")
                .dropDuplicates(["deviceId", "block", "obsId"]))

    in_block = Window.partitionBy("deviceId", "block").orderBy("timestamp", "obsId")
    since_last = micros - F.lag(micros).over(in_block)
    pieces_so_far = F.count_if(F.col("sinceLast") > gap).over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    numbered = (readings.withColumn("sinceLast", since_last)
                .withColumn("piece", pieces_so_far)
                .withColumn("position", F.when(placed, F.struct("latitude", "longitude", "piece"))))
    last_position = F.last("position", ignorenulls=True).over(
        in_block.rowsBetween(Window.unboundedPreceding, -1))
    legs = (numbered.withColumn("from", last_position)
            .withColumn("leg", F.when(F.col("from.piece") == F.col("piece"),
                                      _meters("from", "position"))))

    order = F.struct("timestamp", "obsId")
    placed_order = F.when(F.col("position").isNotNull(), order)
    pieces = legs.groupBy("deviceId", "block", "piece").agg(
        F.min("timestamp").alias("startTime"), F.max("timestamp").alias("endTime"),
        F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("leg"), F.lit(0.0)).alias("meters"),
        F.min_by("position", placed_order).alias("first"),
        F.max_by("position", placed_order).alias("last"))

    of_device = Window.partitionBy("deviceId").orderBy("block", "piece")
    since_piece = F.unix_micros("startTime") - F.unix_micros(F.lag("endTime").over(of_device))
    trips_so_far = F.count_if(F.col("sincePiece") > gap).over(
        of_device.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (pieces.withColumn("sincePiece", since_piece)
              .withColumn("trip", trips_so_far)
              .withColumn("lastOfTrip", F.when(F.col("last").isNotNull(), F.struct("last", "trip"))))
    previous = F.last("lastOfTrip", ignorenulls=True).over(
        of_device.rowsBetween(Window.unboundedPreceding, -1))
    linked = (joined.withColumn("previous", previous)
              .withColumn("link", F.when(F.col("previous.trip") == F.col("trip"),
                                         _meters("previous.last", "first"))))

    rank = F.struct("block", "piece")
    start = F.min_by("first", F.when(F.col("first").isNotNull(), rank))
    end = F.max_by("last", F.when(F.col("last").isNotNull(), rank))
    meters = F.sum(F.col("meters") + F.coalesce("link", F.lit(0.0)))
    return (linked.groupBy("deviceId", "trip")
            .agg(F.min("startTime").alias("startTime"), F.max("endTime").alias("endTime"),
                 F.sum("readings").alias("readings"), start.alias("start"), end.alias("end"),
                 (meters / 1000).alias("distanceKm"))
            .select("deviceId", "startTime", "endTime", "readings",
                    F.col("start.latitude").alias("startLatitude"),
                    F.col("start.longitude").alias("startLongitude"),
                    F.col("end.latitude").alias("endLatitude"),
                    F.col("end.longitude").alias("endLongitude"), "distanceKm"))


def _meters(start: str, end: str) -> F.Column:
    return haversine_meters(F.col(f"{start}.latitude"), F.col(f"{start}.longitude"),
                            F.col(f"{end}.latitude"), F.col(f"{end}.longitude"),
                            ROUND_EARTH_RADIUS_METERS)
