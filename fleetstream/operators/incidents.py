"""Incidents in readings, and the camera frames taken near them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.geo import ROUND_EARTH_RADIUS_METERS, haversine_meters
from fleetstream.functions.text import is_blank


def incident_footage(observations: DataFrame, max_meters: float = 2000.0,
                     max_seconds: float = 600.0) -> DataFrame:
    """One row per incident and camera frame at most ``max_meters`` and ``max_seconds`` apart.

    An incident is a positioned reading with an incident type, a frame one with a snapshot, of any
    vehicle; repeated rows count once.

    Plan: time and the Earth's surface are cut into cells about as large as the limits. A frame
    lies in one cell and an incident is looked up in its own and the adjoining ones, so this is a
    join on equal cells, which adaptive execution can split where many frames lie in one place.
    Incidents and frames are matched by ids, times and positions alone. The snapshots, by far the widest
    column, are only fetched for frames that match.
    """
    positioned = observations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    micros, window = F.unix_micros("timestamp"), int(max_seconds * 1_000_000)
    span = max(window, 1)
    grid = Grid(max_meters)

    incidents = (positioned.where(~is_blank("incidentType"))
                 .select("obsId", "incidentType", "timestamp", "latitude", "longitude").distinct()
                 .select(F.col("obsId").alias("incidentObsId"), "incidentType",
                         F.col("timestamp").alias("incidentTime"), micros.alias("incidentMicros"),
                         F.col("latitude").alias("incidentLatitude"),
                         F.col("longitude").alias("incidentLongitude"))
                 .withColumn("period", F.explode(F.sequence(
                     F.floor((F.col("incidentMicros") - window) / span),
                     F.floor((F.col("incidentMicros") + window) / span))))
                 .withColumn("band", F.explode(grid.bands_near(F.col("incidentLatitude"))))
                 .withColumn("cell", F.explode(grid.cells_near(
                     F.col("incidentLatitude"), F.col("incidentLongitude"), F.col("band")))))
    frames = (positioned.where(~is_blank("snapshot"))
              .select("obsId", "deviceId", "cameraId", "timestamp", "latitude", "longitude")
              .distinct()
              .withColumn("frameMicros", micros)
              .withColumn("period", F.floor(F.col("frameMicros") / span))
              .withColumn("band", grid.band(F.col("latitude")))
              .withColumn("cell", grid.cell(F.col("longitude"), F.col("band"))))

    apart = F.col("frameMicros") - F.col("incidentMicros")
    meters = haversine_meters(F.col("incidentLatitude"), F.col("incidentLongitude"),
                              F.col("latitude"), F.col("longitude"), ROUND_EARTH_RADIUS_METERS)
    matched = (incidents.join(frames, ["period", "band", "cell"])
               .where(F.abs(apart) <= window)
               .select("incidentObsId", F.col("obsId").alias("frameObsId"), "incidentType",
                       "incidentTime", "deviceId", "cameraId",
                       (apart / 1_000_000).alias("secondsAfter"), meters.alias("distanceMeters"))
               .where(F.col("distanceMeters") <= max_meters))
    snapshots = observations.select(F.col("obsId").alias("frameObsId"), "snapshot")
    return (matched.join(snapshots, "frameObsId").dropDuplicates(["incidentObsId", "frameObsId"])
            .select("incidentObsId", "frameObsId", "incidentType", "incidentTime", "deviceId", "cameraId",
                    "snapshot", "secondsAfter", "distanceMeters"))


class Grid:
    """Cells of at least ``meters`` in height and width, in bands of equal latitude.

    A band is cut into a whole number of cells, so the cells close around the date line; towards
    the poles there are fewer of them, and in the last band one.
    """

    def __init__(self, meters: float):
        # A little larger than the limit, so that rounding never puts a match two cells away.
        self.reach = max(meters, 1.0) * 1.000001 / ROUND_EARTH_RADIUS_METERS
        self.height = math.degrees(self.reach)

    def band(self, latitude: Column) -> Column:
        return F.floor(latitude / self.height)

    def _cells(self, band: Column) -> Column:
        """The number of cells in ``band``, from its circumference on the side of the pole."""
        edge = F.greatest(F.abs(band), F.abs(band + 1)) * self.height
        circumference = F.cos(F.radians(F.least(edge, F.lit(90.0)))) * (2 * math.pi)
        return F.greatest(F.floor(circumference / self.reach), F.lit(1))

    def _column(self, longitude: Column, cells: Column) -> Column:
        return F.floor((longitude + 180) * cells / 360)

    def cell(self, longitude: Column, band: Column) -> Column:
        cells = self._cells(band)
        return F.pmod(self._column(longitude, cells), cells)

    def bands_near(self, latitude: Column) -> Column:
        return F.sequence(self.band(latitude) - 1, self.band(latitude) + 1)

    def cells_near(self, latitude: Column, longitude: Column, band: Column) -> Column:
        """The cells of ``band`` that a circle of the grid's reach around the point can touch."""
        cells = self._cells(band)
        ratio = F.lit(math.sin(min(self.reach, math.pi / 2))) / F.cos(F.radians(latitude))
        round_pole = F.radians(F.abs(latitude)) + self.reach >= math.pi / 2
        width = F.when(round_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
        columns = F.sequence(self._column(longitude - width, cells),
                             self._column(longitude + width, cells))
        return F.array_distinct(F.transform(columns, lambda c: F.pmod(c, cells)))
