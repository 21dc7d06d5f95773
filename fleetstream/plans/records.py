"""Record jobs over the ``observations`` and ``devices`` tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators import records
from fleetstream.operators.devices import with_device
from fleetstream.plans.sqltext import KIND_VALUES_SQL, POSITION_SQL, record_id_sql, uuid5_sql
from fleetstream.plans.workspace import new_run_folder
from fleetstream.sources.feeds import join_path
from fleetstream.sources.tables import read_table, read_table_stream
from fleetstream.streaming.ingest import await_feeds
from fleetstream.streaming.landing import AVAILABLE_NOW, land, read_landed


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "devices")


def build_vehicle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle record per observation: rounded position and the device's plate, make, model and
    year."""
    return records.vehicle_records(_observations(spark, tables_dir), _devices(spark, tables_dir))


def build_gps_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gps record per observation: rounded position, speed, heading, accuracy label, satellites."""
    return records.gps_records(_observations(spark, tables_dir))


def build_camera_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera record per observation: numeric camera id and snapshot text."""
    return records.camera_records(_observations(spark, tables_dir))


def build_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather record per observation: rounded position and readings, condition as stored."""
    return records.weather_records(_observations(spark, tables_dir))


def build_emergency_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency record per observation: rounded position, incident id, type or ``None``."""
    return records.emergency_records(_observations(spark, tables_dir))


def enrich_with_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with plate, make, model and year of its device (null when unknown)."""
    return with_device(_observations(spark, tables_dir), _devices(spark, tables_dir))


def enrich_with_device_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations read as a stream, joined to the static registry, landed with a checkpoint."""
    run = new_run_folder(spark, "enrich_with_device_stream")
    data, checkpoint = join_path(run, "data"), join_path(run, "checkpoint")
    stream = read_table_stream(spark, tables_dir, "observations")
    enriched = with_device(stream, _devices(spark, tables_dir))
    await_feeds({"enrich": land(enriched, data, checkpoint, trigger=AVAILABLE_NOW)})
    return read_landed(spark, data, enriched.schema)


def assign_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six stable ids (five feed records and the incident) of every distinct observation."""
    return records.record_ids(_observations(spark, tables_dir))


# Reference SQL (DuckDB, over the input tables as views named after them): what the jobs
# above return, for tests.

ENRICHED_OBSERVATIONS_SQL = """
SELECT o.obsId, o.deviceId, o.timestamp, o.latitude, o.longitude, o.speed, o.direction,
       o.accuracyMeters, o.satelliteCount, o.cameraId, o.snapshot, o.temperature, o.humidity,
       o.windSpeed, o.weatherCondition, o.incidentType,
       d.controlPlate, d.deviceType, d.model, d.year
FROM observations o LEFT JOIN devices d ON o.deviceId = d.deviceId
"""

VEHICLE_RECORDS_SQL = f"""
SELECT {record_id_sql('vehicle')} AS id, CAST(o.deviceId AS INTEGER) AS deviceId, o.timestamp,
       round_even(o.latitude, 4) AS latitude, round_even(o.longitude, 4) AS longitude,
       d.controlPlate, d.deviceType, d.model, d.year
FROM observations o LEFT JOIN devices d ON o.deviceId = d.deviceId
"""

GPS_RECORDS_SQL = f"""
SELECT {record_id_sql('gps')} AS id, CAST(deviceId AS INTEGER) AS deviceId, timestamp,
       {POSITION_SQL},
       speed, direction, '+-' || CAST(accuracyMeters AS VARCHAR) || 'm' AS accuracy,
       satelliteCount
FROM observations
"""

CAMERA_RECORDS_SQL = f"""
SELECT {record_id_sql('camera')} AS id, CAST(deviceId AS INTEGER) AS deviceId, cameraId,
       timestamp, snapshot
FROM observations
"""

WEATHER_RECORDS_SQL = f"""
SELECT {record_id_sql('weather')} AS id, CAST(deviceId AS INTEGER) AS deviceId, timestamp,
       {POSITION_SQL},
       round_even(temperature, 1) AS temperature, humidity,
       round_even(windSpeed, 1) AS windSpeed, weatherCondition
FROM observations
"""

EMERGENCY_RECORDS_SQL = f"""
SELECT {record_id_sql('emergency')} AS id, CAST(deviceId AS INTEGER) AS deviceId, timestamp,
       {POSITION_SQL},
       {record_id_sql('incident')} AS incidentId, coalesce(incidentType, 'None') AS type
FROM observations
"""

RECORD_IDS_SQL = f"""
SELECT obsId, kind, {uuid5_sql('kind', 'obsId')} AS id
FROM (SELECT DISTINCT obsId FROM observations WHERE obsId IS NOT NULL) o,
     (VALUES {KIND_VALUES_SQL}) k(kind)
"""
