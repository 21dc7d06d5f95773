"""Route and track jobs over the ``trips`` and ``moves`` tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators.tracks import accumulate_track as accumulate
from fleetstream.operators.tracks import daily_distance
from fleetstream.operators.tracks import track_deviation as deviation
from fleetstream.operators.tracks import waypoints
from fleetstream.plans.workspace import new_run_folder
from fleetstream.sources.feeds import join_path
from fleetstream.sources.tables import read_table, read_table_stream
from fleetstream.streaming.ingest import await_feeds
from fleetstream.streaming.landing import AVAILABLE_NOW, land, read_landed


def route_waypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evenly spaced waypoints of every trip plan, one per reporting step."""
    return waypoints(read_table(spark, tables_dir, "trips"))


def route_waypoints_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip plans read as a stream, expanded into waypoints and landed with a checkpoint."""
    run = new_run_folder(spark, "route_waypoints_stream")
    data, checkpoint = join_path(run, "data"), join_path(run, "checkpoint")
    points = waypoints(read_table_stream(spark, tables_dir, "trips"))
    await_feeds({"waypoints": land(points, data, checkpoint, trigger=AVAILABLE_NOW)})
    return read_landed(spark, data, points.schema)


def accumulate_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's position and clock after every recorded step, from its origin and moves."""
    trips, moves = read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "moves")
    return accumulate(trips, moves)


def track_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each recorded step of a trip lies from the planned waypoint of that step."""
    return deviation(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "moves"))


def device_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance each device travels per UTC day, from its positioned readings in order."""
    return daily_distance(read_table(spark, tables_dir, "observations"))


# Reference SQL (DuckDB, over the input tables as views named after them): what the jobs
# above return, for tests.

ROUTE_WAYPOINTS_SQL = """
SELECT tripId, deviceId, CAST(step AS INTEGER) AS step,
       startLatitude + step * ((endLatitude - startLatitude) / steps) AS latitude,
       startLongitude + step * ((endLongitude - startLongitude) / steps) AS longitude
FROM trips, unnest(generate_series(1, steps)) AS s(step)
WHERE steps >= 1
"""

ACCUMULATED_TRACK_SQL = """
WITH m AS (SELECT DISTINCT tripId, seq, deltaLatitude, deltaLongitude, deltaSeconds FROM moves)
SELECT m.tripId, m.seq,
       t.startLatitude + sum(coalesce(m.deltaLatitude, 0)) OVER w AS latitude,
       t.startLongitude + sum(coalesce(m.deltaLongitude, 0)) OVER w AS longitude,
       t.startTime + to_seconds(CAST(sum(coalesce(m.deltaSeconds, 0)) OVER w AS BIGINT))
           AS timestamp
FROM m JOIN trips t ON m.tripId = t.tripId
WINDOW w AS (PARTITION BY m.tripId ORDER BY m.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TRACK_DEVIATION_SQL = f"""
WITH track AS ({ACCUMULATED_TRACK_SQL}),
     plan AS ({ROUTE_WAYPOINTS_SQL})
SELECT track.tripId, track.seq, plan.latitude AS plannedLatitude,
       plan.longitude AS plannedLongitude, track.latitude, track.longitude,
       2 * 6371008.8 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS deviationMeters
FROM track JOIN plan ON track.tripId = plan.tripId AND track.seq = plan.step,
     LATERAL (SELECT pow(sin((radians(track.latitude) - radians(plan.latitude)) / 2), 2)
                     + cos(radians(plan.latitude)) * cos(radians(track.latitude))
                       * pow(sin((radians(track.longitude) - radians(plan.longitude)) / 2), 2)
                     AS a) h
"""

DEVICE_DAILY_DISTANCE_SQL = """
WITH o AS (
    SELECT DISTINCT ON (obsId) obsId, deviceId, timestamp, latitude, longitude, speed
    FROM observations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
), l AS (
    SELECT deviceId, CAST(timezone('UTC', timestamp) AS DATE) AS day, speed, latitude, longitude,
           lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM o
    WINDOW w AS (PARTITION BY deviceId ORDER BY timestamp, obsId)
), d AS (
    SELECT *, pow(sin((radians(latitude) - radians(plat)) / 2), 2)
              + cos(radians(plat)) * cos(radians(latitude))
                * pow(sin((radians(longitude) - radians(plon)) / 2), 2) AS a
    FROM l
)
SELECT deviceId, day, count(*) AS fixes,
       coalesce(sum(2 * 6371008.8 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END))), 0)
           AS distance_meters,
       avg(speed) FILTER (WHERE speed >= 0) AS mean_speed_kmh
FROM d
GROUP BY deviceId, day
"""
