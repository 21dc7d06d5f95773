"""Sequences of areas that many planned trips share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.operators.tracks import waypoints
from fleetstream.plans.workspace import shared_root


def visited_areas(trips: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """The areas that each trip's waypoints lie in, in order: ``tripId, place, area``.

    An area is a cell of 1/``cells_per_degree`` degrees, written as the coordinates times that number, rounded
    down, such as ``355/1397``. Successive waypoints in one area count as one visit, numbered by its first.
    """
    def cell(column: str) -> F.Column:
        return F.floor(F.col(column) * cells_per_degree).cast("string")

    placed = (waypoints(trips).where("latitude is not null and longitude is not null")
              .select("tripId", "step", F.concat_ws("/", cell("latitude"), cell("longitude")).alias("area")))
    of_trip = Window.partitionBy("tripId").orderBy("step")
    entered = placed.withColumn("before", F.lag("area").over(of_trip)).where("before is null or before != area")
    return entered.select("tripId", F.row_number().over(of_trip).alias("place"), "area")


def frequent_routes(trips: DataFrame, min_share: float = 0.001, cells_per_degree: int = 10) -> DataFrame:
    """Routes of two or more successive areas that at least ``min_share`` of all trips take, and at least two.

    A trip counts once, however often it takes a route. A route that lies within a longer one is left out if
    as many trips take the longer one. ``tripId`` must be unique.

    Routes grow by one area at a time: one of n + 1 areas can only be frequent if the two of n areas in it are,
    so each step works on what the step before has left. A trip visits few areas, so at most their mean
    number divided by ``min_share`` routes of a length are frequent, however many trips there are. That
    bounds what is broadcast.
    """
    shared_root(trips.sparkSession)
    visits = visited_areas(trips, cells_per_degree).checkpoint()
    least = max(2.0, min_share * visits.where("place = 1").count())
    of_trip = Window.partitionBy("tripId").orderBy("place")

    taken = visits.select("tripId", "place", F.array("area").alias("route"))
    levels = []
    while True:
        frequent = (taken.groupBy("route").agg(F.count_distinct("tripId").alias("trips"))
                    .where(F.col("trips") >= least).checkpoint())
        levels.append(frequent)
        if frequent.isEmpty():
            break
        kept = taken.join(F.broadcast(frequent.select("route")), "route", "left_semi")
        following = F.lead(F.struct("place", "route")).over(of_trip)
        taken = (kept.withColumn("next", following).where(F.col("next.place") == F.col("place") + 1)
                 .select("tripId", "place", F.concat("route", F.slice("next.route", -1, 1)).alias("route"))
                 .checkpoint())

    routes = []
    for level, longer in zip(levels[1:], levels[2:]):
        length = F.size("route") - 1
        within = longer.select("trips", F.explode(F.array(F.slice("route", F.lit(1), length),
                                                          F.slice("route", F.lit(2), length))).alias("route"))
        routes.append(level.join(within, ["route", "trips"], "left_anti"))
    found = reduce(DataFrame.unionByName, routes) if routes else levels[0].limit(0)
    return found.select(F.array_join("route", " ").alias("route"), F.size("route").alias("areas"), "trips")
