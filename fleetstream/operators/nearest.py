"""The vehicles that were nearest to an incident when it happened."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.geo import ROUND_EARTH_RADIUS_METERS, haversine_meters
from fleetstream.functions.text import is_blank
from fleetstream.operators.incidents import Grid
from fleetstream.plans.workspace import shared_root

_HOUR_MICROS = 3_600_000_000
_PERIOD_MICROS = 600_000_000

#: The first search radius in metres, and how much larger each further one is.
FIRST_RADIUS = 1_000.0
WIDER = 8


def _stays(readings: DataFrame, max_age: int) -> DataFrame:
    """Each reading with the time ``until`` which it says where its device is: the device's next reading,
    or a little over ``max_age`` later. All times are in microseconds.

    A device's readings are put in order by hours, each of which also gets the next reading after it.
    """
    width = max(max_age, _HOUR_MICROS)
    placed = readings.withColumn("block", F.floor(F.col("since") / width))
    first = placed.groupBy("deviceId", "block").agg(F.min(F.struct("since", "obsId")).alias("first"))
    ends = first.select("deviceId", (F.col("block") - 1).alias("block"), "first.since", "first.obsId")
    order = Window.partitionBy("deviceId", "block").orderBy("since", "obsId")
    return (placed.unionByName(ends, allowMissingColumns=True)
            .withColumn("next", F.lead("since").over(order)).where(F.col("latitude").isNotNull())
            .withColumn("until", F.least("next", F.col("since") + max_age + 1))
            .where(F.col("until") > F.col("since"))
            .select("deviceId", "since", "until", "latitude", "longitude"))


def nearest_vehicles(observations: DataFrame, count: int = 3, max_age_seconds: float = 3600.0) -> DataFrame:
    """For every incident the ``count`` nearest other devices, ``rank`` 1 being the nearest.

    A device is where its latest reading up to the incident puts it; one whose latest reading is over
    ``max_age_seconds`` older is left out. Readings without a position don't count, repeated ones count
    once. Fewer rows if there are fewer devices; ties go to the smaller deviceId.

    Devices are searched for in circles around the incident, each far larger than the one before. Only
    incidents that found too few devices go on to the next circle, so those in busy places meet few
    candidates, and those in lonely places are few. Circles are looked up in a grid of cells and times.
    """
    shared_root(observations.sparkSession)
    max_age = int(max_age_seconds * 1_000_000)
    readings = (observations.where("latitude is not null and longitude is not null")
                .select("obsId", "deviceId", F.unix_micros("timestamp").alias("since"), "latitude", "longitude",
                        (~is_blank("incidentType")).alias("incident")).distinct())
    periods = F.sequence(F.floor(F.col("since") / _PERIOD_MICROS), F.floor((F.col("until") - 1) / _PERIOD_MICROS))
    stays = (_stays(readings.drop("incident"), max_age)
             .withColumn("period", F.explode(periods)).checkpoint())
    open_ = readings.where("incident").select(
        F.col("obsId").alias("incidentObsId"), F.col("deviceId").alias("incidentDevice"),
        F.col("since").alias("at"), F.col("latitude").alias("atLatitude"),
        F.col("longitude").alias("atLongitude"), F.floor(F.col("since") / _PERIOD_MICROS).alias("period"))

    found, radius = None, FIRST_RADIUS
    best = Window.partitionBy("incidentObsId").orderBy("distanceMeters", "deviceId")
    while True:
        last = radius >= math.pi * ROUND_EARTH_RADIUS_METERS
        near = _within(open_, stays, radius).withColumn("rank", F.row_number().over(best))
        near = near.where(F.col("rank") <= count).checkpoint()
        full = near.where(F.col("rank") == count).select("incidentObsId")
        settled = near if last else near.join(full, "incidentObsId", "left_semi")
        found = settled if found is None else found.unionByName(settled)
        open_ = open_.join(full, "incidentObsId", "left_anti").checkpoint()
        if last or open_.isEmpty():
            return found.select("incidentObsId", "rank", "deviceId",
                                F.timestamp_micros("since").alias("positionTime"), "distanceMeters")
        radius *= WIDER


def _within(incidents: DataFrame, stays: DataFrame, radius: float) -> DataFrame:
    """The devices at most ``radius`` metres from each incident at its time."""
    grid = Grid(radius)
    around = (incidents.withColumn("band", F.explode(grid.bands_near(F.col("atLatitude"))))
              .withColumn("cell", F.explode(grid.cells_near(
                  F.col("atLatitude"), F.col("atLongitude"), F.col("band")))))
    placed = (stays.withColumn("band", grid.band(F.col("latitude")))
              .withColumn("cell", grid.cell(F.col("longitude"), F.col("band"))))
    meters = haversine_meters(F.col("atLatitude"), F.col("atLongitude"), F.col("latitude"),
                              F.col("longitude"), ROUND_EARTH_RADIUS_METERS)
    return (around.join(placed, ["period", "band", "cell"])
            .where("deviceId != incidentDevice and since <= at and at < until")
            .select("incidentObsId", "deviceId", "since", meters.alias("distanceMeters"))
            .where(F.col("distanceMeters") <= radius))
