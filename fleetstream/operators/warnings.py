"""Incidents close to the routes of planned trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.text import is_blank, stripped

KM_PER_DEGREE = 111.195
# Height of a cell in reaches: larger ones take fewer copies of a route, but bring in more incidents out of its reach.
CELL_REACHES = 3


def _width(band: Column, height: float) -> Column:
    """Degrees of longitude that a cell of a band spans: at least as long as it is high everywhere in the band."""
    edge = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * height, F.lit(90.0))
    return F.lit(height) / F.cos(F.radians(edge))


def route_warnings(trips: DataFrame, observations: DataFrame, max_km: float = 5.0,
                   max_hours: float = 12.0) -> DataFrame:
    """Per planned trip and type of incident: how many there were at most ``max_hours`` before departure and
    ``max_km`` from the route, the last one's time and the smallest distance.

    A route is the straight line between a trip's ends, in degrees; distances are flat, a degree of longitude
    being as long as at the incident. Repeated readings count once, whatever the case and outer white space of
    their incident types. Trips without one of their ends have no route.

    Routes are laid over bands of latitude, cut into cells about three times as large as the reach. A route lies
    in those within its reach, an incident in one, so the two meet in a join on cells and times. Times are cut
    into halves of ``max_hours``, which keeps the number of routes in a cell at a time small.
    """
    reach = max(max_km, 0.001) * 1.000001 / KM_PER_DEGREE
    height = CELL_REACHES * reach
    micros = int(max_hours * 3_600_000_000)
    span = max(micros // 2, 1)
    low, high = F.least("startLatitude", "endLatitude"), F.greatest("startLatitude", "endLatitude")
    slope = (F.col("endLongitude") - F.col("startLongitude")) / (F.col("endLatitude") - F.col("startLatitude"))

    def longitude_at(latitude: Column) -> Column:
        inside = F.least(F.greatest(latitude, low), high)
        return F.col("startLongitude") + (inside - F.col("startLatitude")) * slope

    # The part of the route that an incident in the band can be close to.
    ends = [F.when(low == high, F.col(end)).otherwise(longitude_at(edge))
            for end, edge in (("startLongitude", F.col("band") * height - reach),
                              ("endLongitude", (F.col("band") + 1) * height + reach))]
    width = _width(F.col("band"), height)
    routes = (trips.where("startLatitude is not null and startLongitude is not null and "
                          "endLatitude is not null and endLongitude is not null")
              .select("tripId", F.unix_micros("startTime").alias("departure"), "startLatitude", "startLongitude",
                      "endLatitude", "endLongitude")
              .withColumn("period", F.floor(F.col("departure") / span))
              .withColumn("band", F.explode(F.sequence(F.floor((low - reach) / height),
                                                       F.floor((high + reach) / height))))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.least(*ends) / width - 1 / CELL_REACHES),
                                                       F.floor(F.greatest(*ends) / width + 1 / CELL_REACHES)))))
    at = F.unix_micros("timestamp")
    kind = F.lower(stripped("incidentType"))
    incidents = (observations.where(~is_blank("incidentType"))
                 .where("latitude is not null and longitude is not null")
                 .select("obsId", at.alias("at"), "latitude", "longitude",
                         F.concat(F.upper(F.substring(kind, 1, 1)), F.substring(kind, 2, 1_000_000)).alias("incidentType"))
                 .distinct()
                 .withColumn("band", F.floor(F.col("latitude") / height))
                 .withColumn("cell", F.floor(F.col("longitude") / _width(F.col("band"), height)))
                 .withColumn("period", F.explode(F.sequence(F.floor(F.col("at") / span),
                                                            F.floor((F.col("at") + micros) / span)))))
    close = (incidents.join(routes, ["period", "band", "cell"])
             .where((F.col("departure") >= F.col("at")) & (F.col("departure") - F.col("at") <= micros))
             .withColumn("km", _km_to_route()).where(F.col("km") <= max_km))
    return (close.groupBy("tripId", "incidentType")
            .agg(F.count(F.lit(1)).alias("incidents"), F.timestamp_micros(F.max("at")).alias("latest"),
                 (F.min("km") * 1000).alias("nearestMeters")))


def _km_to_route() -> Column:
    """From the point (latitude, longitude) to the nearest one of the line from start to end."""
    east = F.cos(F.radians("latitude")) * KM_PER_DEGREE
    y, x = ((F.col("startLatitude") - F.col("latitude")) * KM_PER_DEGREE,
            (F.col("startLongitude") - F.col("longitude")) * east)
    up, right = ((F.col("endLatitude") - F.col("startLatitude")) * KM_PER_DEGREE,
                 (F.col("endLongitude") - F.col("startLongitude")) * east)
    length = up * up + right * right
    along = F.when(length > 0, F.least(F.greatest(-(y * up + x * right) / length, F.lit(0.0)), F.lit(1.0))
                   ).otherwise(F.lit(0.0))
    return F.hypot(y + along * up, x + along * right)
