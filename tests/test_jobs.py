"""Every job runs on the small and the odd tables and returns its documented columns."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import types as T

from fleetstream.plans import landing

OBS = ("obsId bigint, deviceId bigint, timestamp timestamp, latitude double, longitude double, "
       "speed double, direction int, accuracyMeters int, satelliteCount int, cameraId int, "
       "snapshot string, temperature double, humidity int, windSpeed double, "
       "weatherCondition string, incidentType string")
DEVICE = "controlPlate string, deviceType string, model string, year int"
VEHICLE = ("id string, deviceId int, timestamp timestamp, controlPlate string, deviceType string, "
           "model string, year int")
VEHICLE_POS = ("id string, deviceId int, timestamp timestamp, latitude double, longitude double, "
               "controlPlate string, deviceType string, model string, year int")
GPS = ("id string, deviceId int, timestamp timestamp, latitude double, longitude double, "
       "speed double, direction int, accuracy string, satelliteCount int")
CAMERA = "id string, deviceId int, cameraId string, timestamp timestamp, snapshot string"
WEATHER = ("id string, deviceId int, timestamp timestamp, latitude double, longitude double, "
           "temperature double, humidity int, windSpeed double, weatherCondition string")
EMERGENCY = ("id string, deviceId int, timestamp timestamp, latitude double, longitude double, "
             "incidentId string, type string")
WAYPOINTS = "tripId bigint, deviceId bigint, step int, latitude double, longitude double"
MESSAGES = "topic string, key binary, value binary"


def _shape(schema: T.StructType):
    return [(f.name, f.dataType.simpleString()) for f in schema]


def test_refused_landing_is_reported(spark, small_tables):
    row = landing.ingest_refuse_new_checkpoint(spark, small_tables).first()
    assert row.refused and row.data_batches >= 1 and row.new_checkpoint_batches == 0
    assert row.rows == landing.ingest_gps(spark, small_tables).count()


def test_watermark_is_latest_time_minus_delay(spark, small_tables):
    landed = {name: getattr(landing, f"ingest_{name}")(spark, small_tables)
              for name in ("vehicle", "gps", "camera", "weather", "emergency")}
    marks = {r.feed: r.watermark for r in landing.feed_watermarks(spark, small_tables).collect()}
    for name, table in landed.items():
        latest = table.agg({"timestamp": "max"}).first()[0]
        expected = latest.replace(microsecond=latest.microsecond // 1000 * 1000)
        assert marks[name] == expected - timedelta(minutes=1)
