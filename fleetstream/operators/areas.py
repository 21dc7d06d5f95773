"""Conditions by hour and area, with the vehicles as moving weather and traffic stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.text import is_blank, stripped

_HOUR_MICROS = 3_600_000_000


def hourly_area_conditions(observations: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """One row per UTC hour and area with readings: weather, speed of traffic and incidents.

    An area is a cell of 1/``cells_per_degree`` degrees; its numbers are the coordinates times
    ``cells_per_degree``, rounded down. Repeated rows count once and readings without a position
    are left out. Means skip nulls, and negative speeds, which are sensor sentinels.
    ``weatherCondition`` is the most frequent one, whatever its case and outer white space; ties go
    to the first in code-point order.

    Plan: repeated rows are removed on all columns used, which spreads evenly. Everything else is
    one aggregation that combines before it shuffles, so a busy area is never gathered in one task.
    """
    micros = F.unix_micros("timestamp")
    condition = F.lower(stripped("weatherCondition"))
    capitalised = F.concat(F.upper(F.substring(condition, 1, 1)),
                           condition.substr(F.lit(2), F.length(condition)))
    readings = (observations
                .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .select("obsId", "deviceId",
                        F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS))).alias("hour"),
                        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("latitudeCell"),
                        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("longitudeCell"),
                        "temperature", "windSpeed",
                        F.when(F.col("speed") >= 0, F.col("speed")).alias("speed"),
                        F.when(condition != "", capitalised).alias("condition"),
                        (~is_blank("incidentType")).alias("incident"))
                .distinct())
    return readings.groupBy("hour", "latitudeCell", "longitudeCell").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("deviceId").alias("vehicles"),
        F.avg("temperature").alias("meanTemperature"),
        F.avg("windSpeed").alias("meanWindSpeed"),
        F.avg("speed").alias("meanSpeed"),
        F.mode("condition", True).alias("weatherCondition"),
        F.count_if("incident").alias("incidents"))
