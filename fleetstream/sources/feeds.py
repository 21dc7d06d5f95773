"""The five telemetry feeds and the settings that place them.

A feed is a value: its name, the topic it travels on, the schema its records land with and the
event-time column its watermark is declared on. One code path serves all five feeds.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Landed schemas of the five feeds: every reader of a landed table relies on these field names,
# their order and their types.
VEHICLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("deviceId", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("controlPlate", T.StringType()),
    T.StructField("deviceType", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

GPS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("deviceId", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("accuracy", T.StringType()),
    T.StructField("satelliteCount", T.IntegerType()),
])

CAMERA_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("deviceId", T.IntegerType()),
    T.StructField("cameraId", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("snapshot", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("deviceId", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("windSpeed", T.DoubleType()),
    T.StructField("weatherCondition", T.StringType()),
])

EMERGENCY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("deviceId", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("incidentId", T.StringType()),
    T.StructField("type", T.StringType()),
])

# The vehicle message as sent: the landed vehicle schema drops the position it carries; this
# wider layout keeps it.
VEHICLE_WITH_POSITION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("deviceId", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("controlPlate", T.StringType()),
    T.StructField("deviceType", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.IntegerType()),
])


@dataclass(frozen=True)
class Feed:
    """One telemetry feed: a name, its default topic, the schema it lands with, its event time."""

    name: str
    topic: str
    schema: T.StructType
    event_time: str = "timestamp"
    delay: str = "1 minute"

    @property
    def folder(self) -> str:
        """Folder name of the feed's data and checkpoint; it does not follow topic renames."""
        return f"{self.name}_data"


VEHICLE = Feed("vehicle", "vehicle_data", VEHICLE_SCHEMA)
GPS = Feed("gps", "gps_data", GPS_SCHEMA)
CAMERA = Feed("camera", "camera_data", CAMERA_SCHEMA)
WEATHER = Feed("weather", "weather_data", WEATHER_SCHEMA)
EMERGENCY = Feed("emergency", "emergency_data", EMERGENCY_SCHEMA)

FEEDS: dict[str, Feed] = {f.name: f for f in (VEHICLE, GPS, CAMERA, WEATHER, EMERGENCY)}
FEED_NAMES: tuple[str, ...] = tuple(FEEDS)

# Environment variables that override the broker and each feed's topic.
BROKER_VARIABLE = "KAFKA_BOOTSTRAP_SERVERS"
TOPIC_VARIABLES = {
    "vehicle": "VEHICLE_TOPIC",
    "gps": "GPS_TOPIC",
    "camera": "CAMERA_TOPIC",
    "weather": "WEATHER_TOPIC",
    "emergency": "EMERGENCY_TOPIC",
}
ROOT_VARIABLE = "FLEETSTREAM_ROOT"


@dataclass(frozen=True)
class FleetConfig:
    """Broker, topic names and storage root, shared by the producer side and the landing side."""

    bootstrap_servers: str = "localhost:9092"
    topics: Mapping[str, str] = field(
        default_factory=lambda: {name: feed.topic for name, feed in FEEDS.items()})
    root: str | None = None

    @classmethod
    def from_env(cls, environ: Mapping[str, str] | None = None,
                 root: str | None = None) -> FleetConfig:
        env = os.environ if environ is None else environ
        topics = {name: env.get(TOPIC_VARIABLES[name], feed.topic) for name, feed in FEEDS.items()}
        return cls(
            bootstrap_servers=env.get(BROKER_VARIABLE, cls.bootstrap_servers),
            topics=topics,
            root=root if root is not None else env.get(ROOT_VARIABLE),
        )

    def topic(self, feed: str | Feed) -> str:
        feed = _feed(feed)
        return self.topics.get(feed.name, feed.topic)

    def data_path(self, feed: str | Feed, root: str | None = None) -> str:
        return join_path(self._root(root), "data", _feed(feed).folder)

    def checkpoint_path(self, feed: str | Feed, root: str | None = None) -> str:
        return join_path(self._root(root), "checkpoints", _feed(feed).folder)

    def _root(self, root: str | None) -> str:
        chosen = root or self.root
        if not chosen:
            raise ValueError(f"no storage root: pass one or set {ROOT_VARIABLE}")
        return chosen


def _feed(feed: str | Feed) -> Feed:
    return feed if isinstance(feed, Feed) else FEEDS[feed]


def join_path(*parts: str) -> str:
    """Join path pieces with '/', keeping a URI scheme such as hdfs:// or s3a:// intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out
