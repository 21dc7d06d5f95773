"""Routes and tracks: planned waypoints of a trip, and the track rebuilt from recorded moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.geo import haversine_meters


def waypoints(trips: DataFrame) -> DataFrame:
    """Evenly spaced waypoints of each trip plan, one per reporting step.

    Step k of n lies at ``start + k * ((end - start) / n)`` for k = 1..n, linear in degrees, so
    the start point is not a waypoint and the last one is the end point. A trip with ``steps``
    null or below 1 gives no rows. Generation is a per-row ``explode`` (no shuffle); a long trip
    only makes its own task produce more rows. Works on batch tables and streams.
    """
    steps = F.col("steps")
    step = F.col("step")

    def along(start: str, end: str) -> F.Column:
        return F.col(start) + step * ((F.col(end) - F.col(start)) / steps)

    return (trips.where(steps >= 1)
            .select("tripId", "deviceId", "steps", "startLatitude", "startLongitude",
                    "endLatitude", "endLongitude",
                    F.explode(F.sequence(F.lit(1), steps)).alias("step"))
            .select("tripId", "deviceId", step.cast("int").alias("step"),
                    along("startLatitude", "endLatitude").alias("latitude"),
                    along("startLongitude", "endLongitude").alias("longitude")))


# Moves per block of the running sums below; a trip's moves are summed within blocks of this many
# steps, and blocks are then offset by the totals of the blocks before them.
TRACK_BLOCK_STEPS = 4096

_DELTAS = ("deltaLatitude", "deltaLongitude", "deltaSeconds")


def accumulate_track(trips: DataFrame, moves: DataFrame,
                     block_steps: int = TRACK_BLOCK_STEPS) -> DataFrame:
    """Position and clock of each trip after every recorded step.

    For a move ``(tripId, seq)``: position = trip origin + sum of the position changes of that
    trip's moves with ``seq`` up to this one, time = ``startTime`` + sum of their seconds. Null
    changes count as zero, repeated move rows count once, moves of unknown trips give no rows and
    missing steps are not filled in. Batch only: running sums need the whole of a trip.

    Plan: the moves are hash-partitioned once on ``(tripId, block)``, where a block holds
    ``block_steps`` consecutive steps. Deduplication, the running sums inside each block and the
    block totals all reuse that partitioning. Block offsets (sums over earlier blocks) come from a
    window over the small per-block table, which is joined with the trip origins and then back to
    the moves. A very long trip is thereby spread over many tasks, never gathered into one.
    """
    # Non-nullable, so both uses of the partitioned moves plan the same exchange and share it.
    block = F.coalesce(F.expr(f"(seq - 1) div {int(block_steps)}"), F.lit(0)).alias("block")
    parts = (moves.where(F.col("tripId").isNotNull())
             .select("tripId", "seq", *_DELTAS, block)
             .repartition("tripId", "block")
             .dropDuplicates(["tripId", "block", "seq"]))
    zeroed = [F.coalesce(F.col(c), F.lit(0).cast(parts.schema[c].dataType)) for c in _DELTAS]

    within = (Window.partitionBy("tripId", "block").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = parts.select("tripId", "block", "seq", *[
        F.sum(z).over(within).alias(f"run_{c}") for z, c in zip(zeroed, _DELTAS)])

    totals = parts.groupBy("tripId", "block").agg(*[
        F.sum(z).alias(f"total_{c}") for z, c in zip(zeroed, _DELTAS)])
    before = (Window.partitionBy("tripId").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    origins = trips.select("tripId", "startLatitude", "startLongitude", "startTime")
    offsets = (totals.select("tripId", "block", *[
        F.coalesce(F.sum(f"total_{c}").over(before), F.lit(0)).alias(f"before_{c}")
        for c in _DELTAS])
        .join(origins, "tripId"))

    def reached(c: str) -> F.Column:
        return F.col(f"before_{c}") + F.col(f"run_{c}")

    return (running.join(offsets, ["tripId", "block"])
            .select("tripId", "seq",
                    (F.col("startLatitude") + reached("deltaLatitude")).alias("latitude"),
                    (F.col("startLongitude") + reached("deltaLongitude")).alias("longitude"),
                    F.timestamp_add("SECOND", reached("deltaSeconds"), F.col("startTime"))
                    .alias("timestamp")))


def track_deviation(trips: DataFrame, moves: DataFrame,
                    block_steps: int = TRACK_BLOCK_STEPS) -> DataFrame:
    """Recorded position against the planned waypoint of the same step, per trip and step.

    One row per step that has both a planned waypoint and a recorded position: ``tripId, seq``,
    the planned and recorded coordinates, and their great-circle distance in metres (null when a
    coordinate is null). Both sides are unique on ``(tripId, step)``, so the join has no hot key.
    """
    planned = waypoints(trips).select(
        "tripId", F.col("step").cast("bigint").alias("seq"),
        F.col("latitude").alias("plannedLatitude"), F.col("longitude").alias("plannedLongitude"))
    recorded = accumulate_track(trips, moves, block_steps).select("tripId", "seq", "latitude",
                                                                   "longitude")
    joined = recorded.join(planned, ["tripId", "seq"])
    return joined.select(
        "tripId", "seq", "plannedLatitude", "plannedLongitude", "latitude", "longitude",
        haversine_meters(F.col("plannedLatitude"), F.col("plannedLongitude"),
                         F.col("latitude"), F.col("longitude")).alias("deviationMeters"))


# Hours per block of readings in ``daily_distance``; a whole number of blocks fills a UTC day.
DISTANCE_BLOCK_HOURS = 1


def daily_distance(observations: DataFrame, block_hours: int = DISTANCE_BLOCK_HOURS) -> DataFrame:
    """Distance each device travels per UTC day, with its readings and mean valid speed.

    A device's positioned readings (latitude and longitude present; repeated rows count once)
    are taken in order of (timestamp, obsId); each leg between consecutive readings is a
    great-circle distance, counted on the day of the later reading. ``mean_speed_kmh`` averages
    the non-negative speeds (negative values are sensor sentinels).

    Plan: readings are partitioned once on (deviceId, block of ``block_hours``). Legs inside a
    block come from a window there, and the block's totals, first and last reading from an
    aggregation on the same partitioning. Legs between blocks come from a window over the small
    per-block table. A device reporting a large share of all readings is thereby spread over
    many tasks, never gathered into one.
    """
    if 24 % block_hours:
        raise ValueError("block_hours must divide a day")
    micros = F.unix_micros("timestamp")
    block = F.coalesce(F.floor(micros / F.lit(block_hours * 3_600_000_000)), F.lit(0))
    readings = (observations
                .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & F.col("timestamp").isNotNull())
                .select("obsId", "deviceId", "timestamp", "latitude", "longitude", "speed",
                        block.alias("block"))
                .repartition("deviceId", "block")
                .dropDuplicates(["deviceId", "block", "obsId"]))
    order = Window.partitionBy("deviceId", "block").orderBy("timestamp", "obsId")
    leg = haversine_meters(F.lag("latitude").over(order), F.lag("longitude").over(order),
                           F.col("latitude"), F.col("longitude"))
    position = F.struct("latitude", "longitude")
    rank = F.struct("timestamp", "obsId")
    blocks = (readings.select("deviceId", "block", "timestamp", "obsId", "latitude", "longitude",
                              "speed", leg.alias("leg"))
              .groupBy("deviceId", "block").agg(
                  F.count(F.lit(1)).alias("fixes"),
                  F.coalesce(F.sum("leg"), F.lit(0.0)).alias("within"),
                  F.sum(F.when(F.col("speed") >= 0, F.col("speed"))).alias("speed_sum"),
                  F.count(F.when(F.col("speed") >= 0, F.col("speed"))).alias("speed_n"),
                  F.min_by(position, rank).alias("first"),
                  F.max_by(position, rank).alias("last")))
    before = Window.partitionBy("deviceId").orderBy("block")
    previous = F.lag("last").over(before)
    across = haversine_meters(previous["latitude"], previous["longitude"],
                              F.col("first.latitude"), F.col("first.longitude"))
    day = F.date_from_unix_date((F.col("block") * F.lit(block_hours) / F.lit(24)).cast("int"))
    per_block = blocks.select("deviceId", day.alias("day"), "fixes", "speed_sum", "speed_n",
                              (F.col("within") + F.coalesce(across, F.lit(0.0))).alias("meters"))
    return (per_block.groupBy("deviceId", "day").agg(
        F.sum("fixes").alias("fixes"),
        F.sum("meters").alias("distance_meters"),
        (F.sum("speed_sum") / F.sum("speed_n")).alias("mean_speed_kmh")))
