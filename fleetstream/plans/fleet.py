"""Jobs on the fleet's vehicles, over ``observations`` and ``devices`` in ``tables_dir``: their
current status, trips and registry, and what their readings say about places and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators import areas, asof, corridors, incidents, nearest, registry, trips, untangle, warnings
from fleetstream.plans.workspace import new_run_folder
from fleetstream.sources.feeds import join_path
from fleetstream.sources.tables import read_table, read_table_stream
from fleetstream.streaming.ingest import await_feeds
from fleetstream.streaming.landing import AVAILABLE_NOW
from fleetstream.streaming.status import keep_status, read_status
from fleetstream.streaming.trips import keep_trips, read_trips


def recover_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips, with their times, end points and driven distance."""
    return trips.recover_trips(read_table(spark, tables_dir, "observations"))


def incident_footage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every incident, the camera frames taken close by at about that time."""
    return incidents.incident_footage(read_table(spark, tables_dir, "observations"))


def nearest_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every incident, the three other vehicles that were nearest at that moment."""
    return nearest.nearest_vehicles(read_table(spark, tables_dir, "observations"))


def untangle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every positioned reading with its trip, also where trips run at once under one device id."""
    return untangle.untangled_trips(read_table(spark, tables_dir, "observations"))


def simplified_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest readings that draw each vehicle's track within 50 m."""
    return untangle.simplified_tracks(read_table(spark, tables_dir, "observations"))


def route_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents close to each planned trip's route in the hours before departure."""
    return warnings.route_warnings(read_table(spark, tables_dir, "trips"),
                                   read_table(spark, tables_dir, "observations"))


def position_before_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident with its vehicle's last position before it, however long ago."""
    return asof.position_before_incident(read_table(spark, tables_dir, "observations"))


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of areas that many planned trips share."""
    return corridors.frequent_routes(read_table(spark, tables_dir, "trips"))


def hourly_area_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather, traffic speed and incidents by hour and area."""
    return areas.hourly_area_conditions(read_table(spark, tables_dir, "observations"))


def registry_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device registry's defects, with the readings affected and the corrected value."""
    return registry.registry_issues(read_table(spark, tables_dir, "devices"),
                                    read_table(spark, tables_dir, "observations"))


def live_fleet_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings read as a stream into one current row per vehicle."""
    run = new_run_folder(spark, "live_fleet_status")
    table = join_path(run, "status")
    query = keep_status(read_table_stream(spark, tables_dir, "observations"),
                        read_table(spark, tables_dir, "devices"), table,
                        join_path(run, "checkpoint"), AVAILABLE_NOW)
    await_feeds({"status": query})
    return read_status(spark, table)


def live_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings read as a stream into the trips that are over, with what was last known of each."""
    run = new_run_folder(spark, "live_trips")
    table = join_path(run, "trips")
    query = keep_trips(read_table_stream(spark, tables_dir, "observations"), table,
                       join_path(run, "checkpoint"), trigger=AVAILABLE_NOW)
    await_feeds({"trips": query})
    return read_trips(spark, table)


# Reference SQL (DuckDB, over the input tables as views named after them): what the jobs
# above return, for tests.

_METERS_SQL = """2 * 6371000 * asin(sqrt(least(1.0,
    pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))
    * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

RECOVERED_TRIPS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (obsId) * FROM observations),
gaps AS (
    SELECT *, coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 300000000, false) AS starts
    FROM o WINDOW w AS (PARTITION BY deviceId ORDER BY timestamp, obsId)
), t AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY deviceId ORDER BY timestamp, obsId) AS trip
    FROM gaps
), p AS (
    SELECT *, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
    FROM t WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW w AS (PARTITION BY deviceId, trip ORDER BY timestamp, obsId)
), ends AS (
    SELECT deviceId, trip, arg_min(latitude, (timestamp, obsId)) AS startLatitude,
           arg_min(longitude, (timestamp, obsId)) AS startLongitude,
           arg_max(latitude, (timestamp, obsId)) AS endLatitude,
           arg_max(longitude, (timestamp, obsId)) AS endLongitude,
           sum({_METERS_SQL.format(lat1='lat', lon1='lon', lat2='latitude', lon2='longitude')})
               FILTER (WHERE lat IS NOT NULL) AS meters
    FROM p GROUP BY ALL
)
SELECT t.deviceId, min(t.timestamp) AS startTime, max(t.timestamp) AS endTime, count(*) AS readings,
       startLatitude, startLongitude, endLatitude, endLongitude, coalesce(meters, 0) / 1000 AS distanceKm
FROM t LEFT JOIN ends ON t.deviceId = ends.deviceId AND t.trip = ends.trip
GROUP BY t.deviceId, t.trip, startLatitude, startLongitude, endLatitude, endLongitude, meters
"""

INCIDENT_FOOTAGE_SQL = f"""
WITH o AS (
    SELECT DISTINCT ON (obsId) *, epoch_us(timestamp) AS micros FROM observations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT i.obsId, f.obsId, i.incidentType, i.timestamp, f.deviceId, f.cameraId, f.snapshot,
       (f.micros - i.micros) / 1000000 AS secondsAfter,
       {_METERS_SQL.format(lat1='i.latitude', lon1='i.longitude', lat2='f.latitude',
                           lon2='f.longitude')} AS distanceMeters
FROM o i JOIN o f ON f.micros BETWEEN i.micros - 600000000 AND i.micros + 600000000
WHERE trim(i.incidentType) <> '' AND regexp_matches(f.snapshot, '[^\\s]') AND distanceMeters <= 2000
"""

AREA_CONDITIONS_SQL = """
WITH o AS (
    SELECT DISTINCT ON (obsId) *, lower(trim(weatherCondition)) AS w FROM observations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), r AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour,
           CAST(floor(latitude * 10) AS INTEGER) AS latitudeCell,
           CAST(floor(longitude * 10) AS INTEGER) AS longitudeCell,
           nullif(upper(w[1]) || w[2:], '') AS condition
    FROM o
), c AS (
    SELECT hour, latitudeCell, longitudeCell, condition, count(*) AS n FROM r
    WHERE condition IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT hour, latitudeCell, longitudeCell, arg_min(condition, (-n, condition)) AS mostFrequent
    FROM c GROUP BY ALL
)
SELECT hour, latitudeCell, longitudeCell, count(*), count(DISTINCT deviceId), avg(temperature),
       avg(windSpeed), avg(speed) FILTER (WHERE speed >= 0), any_value(mostFrequent),
       count(*) FILTER (WHERE trim(incidentType) <> '')
FROM r LEFT JOIN usual USING (hour, latitudeCell, longitudeCell)
GROUP BY hour, latitudeCell, longitudeCell
"""

REGISTRY_ISSUES_SQL = r"""
WITH plates AS (
    SELECT *, regexp_replace(controlPlate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS plate FROM devices
), spellings AS (
    SELECT lower(deviceType) AS make, deviceType AS spelling, count(*) AS n FROM devices
    WHERE regexp_matches(deviceType, '\p{Ll}') GROUP BY ALL
), makes AS (SELECT make, arg_min(spelling, (-n, spelling)) AS usual FROM spellings GROUP BY make),
found AS (
    SELECT 'plate_missing' AS issue, deviceId, controlPlate AS value, NULL AS normalised
    FROM plates WHERE coalesce(plate, '') = ''
    UNION ALL
    SELECT issue, deviceId, controlPlate, upper(replace(plate, '–', '-'))
    FROM plates, (VALUES ('plate_lower_case'), ('plate_padded'), ('plate_en_dash')) k(issue)
    WHERE plate <> '' AND CASE issue WHEN 'plate_lower_case' THEN regexp_matches(plate, '\p{Ll}')
                                     WHEN 'plate_padded' THEN plate <> controlPlate
                                     ELSE contains(plate, '–') END
    UNION ALL
    SELECT 'make_upper_case', deviceId, deviceType, usual FROM devices JOIN makes ON lower(deviceType) = make
    WHERE NOT regexp_matches(deviceType, '\p{Ll}')
    UNION ALL
    SELECT 'model_missing', deviceId, model, NULL FROM devices WHERE coalesce(trim(model), '') = ''
    UNION ALL
    SELECT 'year_missing', deviceId, NULL, NULL FROM devices WHERE year IS NULL
    UNION ALL
    SELECT 'cameras_missing', deviceId, NULL, NULL FROM devices WHERE coalesce(len(cameraId), 0) = 0
), counted AS (
    SELECT found.*, coalesce(n, 0) AS readings FROM found
    LEFT JOIN (SELECT deviceId, count(DISTINCT obsId) AS n FROM observations GROUP BY deviceId) o
    USING (deviceId)
)
SELECT issue, deviceId, value, normalised, readings, count(*) OVER w, sum(readings) OVER w
FROM counted WINDOW w AS (PARTITION BY issue)
"""

FLEET_STATUS_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (deviceId) deviceId, timestamp AS lastSeen,
           CASE WHEN speed >= 0 THEN speed END AS speed, coalesce(incidentType, 'None') AS incidentType
    FROM observations ORDER BY deviceId, timestamp DESC, obsId DESC
), placed AS (
    SELECT DISTINCT ON (deviceId) deviceId, timestamp AS positionTime, latitude, longitude
    FROM observations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY deviceId, timestamp DESC, obsId DESC
)
SELECT l.deviceId, d.controlPlate, lastSeen, speed, incidentType, positionTime, latitude, longitude
FROM latest l LEFT JOIN placed p ON l.deviceId = p.deviceId LEFT JOIN devices d ON l.deviceId = d.deviceId
"""

LIVE_TRIPS_SQL = """
WITH o AS (
    SELECT DISTINCT ON (obsId) *, CASE WHEN trim(incidentType) <> '' THEN incidentType END AS incident
    FROM observations
), gaps AS (
    SELECT *, coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 300000000, false) AS starts
    FROM o WINDOW w AS (PARTITION BY deviceId ORDER BY timestamp, obsId)
), t AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY deviceId ORDER BY timestamp, obsId) AS trip
    FROM gaps
)
SELECT deviceId, min(timestamp) AS startTime, max(timestamp) AS endTime, count(*) AS readings,
       arg_max(latitude, (timestamp, obsId)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
       arg_max(longitude, (timestamp, obsId)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
       count(incident) AS incidents, arg_max_null(incident, (timestamp, obsId)) AS lastIncident
FROM t GROUP BY deviceId, trip
HAVING epoch_us((SELECT max(timestamp) FROM observations)) - epoch_us(max(timestamp)) > 300000000
"""

NEAREST_VEHICLES_SQL = f"""
WITH o AS (
    SELECT DISTINCT ON (obsId) *, epoch_us(timestamp) AS micros FROM observations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), latest AS (
    SELECT DISTINCT ON (i.obsId, d.deviceId) i.obsId, d.deviceId, d.timestamp,
           {_METERS_SQL.format(lat1='i.latitude', lon1='i.longitude', lat2='d.latitude',
                               lon2='d.longitude')} AS meters
    FROM o i JOIN o d ON d.deviceId <> i.deviceId AND d.micros BETWEEN i.micros - 3600000000 AND i.micros
    WHERE trim(i.incidentType) <> ''
    ORDER BY i.obsId, d.deviceId, d.micros DESC, d.obsId DESC
)
SELECT obsId, row_number() OVER w AS rank, deviceId, timestamp, meters FROM latest
WINDOW w AS (PARTITION BY obsId ORDER BY meters, deviceId) QUALIFY rank <= 3
"""

ROUTE_WARNINGS_SQL = """
WITH o AS (
    SELECT DISTINCT ON (obsId) *, lower(trim(incidentType)) AS t, 111.195 * cos(radians(latitude)) AS east
    FROM observations WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND trim(incidentType) <> ''
), p AS (
    SELECT tripId, upper(t[1]) || t[2:] AS incidentType, timestamp,
           (startLatitude - latitude) * 111.195 AS y, (startLongitude - longitude) * east AS x,
           (endLatitude - startLatitude) * 111.195 AS up, (endLongitude - startLongitude) * east AS r
    FROM trips JOIN o ON timestamp <= startTime AND timestamp >= startTime - INTERVAL 12 HOUR
    WHERE endLatitude IS NOT NULL AND endLongitude IS NOT NULL
), a AS (
    SELECT *, CASE WHEN up * up + r * r > 0
                   THEN least(greatest(-(y * up + x * r) / (up * up + r * r), 0), 1) ELSE 0 END AS along
    FROM p
), d AS (SELECT *, sqrt(pow(y + along * up, 2) + pow(x + along * r, 2)) AS km FROM a)
SELECT tripId, incidentType, count(*) AS incidents, max(timestamp) AS latest, min(km) * 1000 AS nearestMeters
FROM d WHERE km <= 5 GROUP BY tripId, incidentType
"""

POSITION_BEFORE_INCIDENT_SQL = """
WITH o AS (SELECT DISTINCT ON (obsId) * FROM observations)
SELECT i.obsId, i.deviceId, i.incidentType, i.timestamp, p.obsId, p.timestamp, p.latitude, p.longitude,
       CASE WHEN p.speed >= 0 THEN p.speed END, (epoch_us(i.timestamp) - epoch_us(p.timestamp)) / 1000000
FROM o i LEFT JOIN o p ON p.deviceId = i.deviceId AND p.timestamp < i.timestamp
                      AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
WHERE trim(i.incidentType) <> ''
QUALIFY row_number() OVER (PARTITION BY i.obsId ORDER BY p.timestamp DESC NULLS LAST, p.obsId DESC) = 1
"""

FREQUENT_ROUTES_SQL = """
WITH w AS (
    SELECT *, unnest(range(1, steps + 1)) AS step FROM trips
    WHERE steps >= 1 AND startLatitude IS NOT NULL AND startLongitude IS NOT NULL
      AND endLatitude IS NOT NULL AND endLongitude IS NOT NULL
), a AS (
    SELECT tripId, step,
           CAST(floor((startLatitude + step * ((endLatitude - startLatitude) / steps)) * 10) AS BIGINT) || '/' ||
           CAST(floor((startLongitude + step * ((endLongitude - startLongitude) / steps)) * 10) AS BIGINT) AS area
    FROM w
), v AS (
    SELECT * FROM a QUALIFY area IS DISTINCT FROM lag(area) OVER (PARTITION BY tripId ORDER BY step)
), t AS (SELECT tripId, list(area ORDER BY step) AS visited FROM v GROUP BY tripId),
s AS (SELECT *, unnest(range(1, len(visited) + 1)) AS first FROM t),
r AS (SELECT tripId, visited, first, unnest(range(first + 1, len(visited) + 1)) AS last FROM s),
f AS (
    SELECT visited[first:last] AS route, count(DISTINCT tripId) AS trips FROM r GROUP BY route
    HAVING trips >= greatest(2, 1e-3 * (SELECT count(*) FROM t))
), inner_routes AS (
    SELECT route[1:-2] AS route, trips FROM f UNION SELECT route[2:], trips FROM f
)
SELECT array_to_string(route, ' '), len(route), trips FROM f
WHERE (route, trips) NOT IN (SELECT (route, trips) FROM inner_routes)
"""
