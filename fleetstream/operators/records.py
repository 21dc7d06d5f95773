"""Feed records built from the wide ``observations`` table, and their messages.

One observation row is one tick of one device: position, motion, camera frame, weather and
incident state together. Each builder projects it into one feed's record layout, as the feed's
producer sends it. Every record gets a stable id derived from the feed and ``obsId``, so a
replay of the same observations publishes the same ids.

All builders are projections (plus the device join for vehicle records) and work on batch
tables and streams alike.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.ids import RECORD_KINDS, name_digest, record_name, uuid5_from_digest
from fleetstream.functions.ids import with_record_ids
from fleetstream.functions.messages import encode_json
from fleetstream.operators.devices import BROADCAST_MAX_BYTES, with_device
from fleetstream.sources.feeds import FEEDS

# Decimal places the producers keep: positions to 4, temperature and wind speed to 1.
POSITION_DECIMALS = 4
READING_DECIMALS = 1
# Text of the emergency type when there is no incident.
NO_INCIDENT = "None"

ID = "__record_id"
INCIDENT_ID = "__incident_id"


def _device_id() -> Column:
    return F.col("deviceId").cast("int").alias("deviceId")


def _position() -> list[Column]:
    return [F.bround("latitude", POSITION_DECIMALS).alias("latitude"),
            F.bround("longitude", POSITION_DECIMALS).alias("longitude")]


def vehicle_columns(id_col: str = ID) -> list[Column]:
    """Vehicle record from an observation joined with its device details."""
    return [F.col(id_col).alias("id"), _device_id(), F.col("timestamp"), *_position(),
            F.col("controlPlate"), F.col("deviceType"), F.col("model"), F.col("year")]


def gps_columns(id_col: str = ID) -> list[Column]:
    accuracy = F.concat(F.lit("+-"), F.col("accuracyMeters").cast("string"), F.lit("m"))
    return [F.col(id_col).alias("id"), _device_id(), F.col("timestamp"), *_position(),
            F.col("speed"), F.col("direction"), accuracy.alias("accuracy"),
            F.col("satelliteCount")]


def camera_columns(id_col: str = ID) -> list[Column]:
    return [F.col(id_col).alias("id"), _device_id(), F.col("cameraId"), F.col("timestamp"),
            F.col("snapshot")]


def weather_columns(id_col: str = ID) -> list[Column]:
    return [F.col(id_col).alias("id"), _device_id(), F.col("timestamp"), *_position(),
            F.bround("temperature", READING_DECIMALS).alias("temperature"), F.col("humidity"),
            F.bround("windSpeed", READING_DECIMALS).alias("windSpeed"),
            F.col("weatherCondition")]


def emergency_columns(id_col: str = ID, incident_col: str = INCIDENT_ID) -> list[Column]:
    return [F.col(id_col).alias("id"), _device_id(), F.col("timestamp"), *_position(),
            F.col(incident_col).alias("incidentId"),
            F.coalesce(F.col("incidentType"), F.lit(NO_INCIDENT)).alias("type")]


def vehicle_records(observations: DataFrame, devices: DataFrame,
                    max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Rounded position plus the device's plate, make, model and year; unknown devices get nulls."""
    joined = with_device(observations, devices, max_broadcast_bytes)
    return with_record_ids(joined, {ID: "vehicle"}).select(*vehicle_columns())


def gps_records(observations: DataFrame) -> DataFrame:
    """Rounded position, unrounded speed, heading, ``+-<n>m`` accuracy and satellite count."""
    return with_record_ids(observations, {ID: "gps"}).select(*gps_columns())


def camera_records(observations: DataFrame) -> DataFrame:
    """Numeric camera id and the snapshot text exactly as stored; no position."""
    return with_record_ids(observations, {ID: "camera"}).select(*camera_columns())


def weather_records(observations: DataFrame) -> DataFrame:
    """Rounded position, temperature and wind to one decimal, humidity and condition as stored."""
    return with_record_ids(observations, {ID: "weather"}).select(*weather_columns())


def emergency_records(observations: DataFrame) -> DataFrame:
    """Rounded position, an incident id on every row, and the incident type or the text None."""
    ids = with_record_ids(observations, {ID: "emergency", INCIDENT_ID: "incident"})
    return ids.select(*emergency_columns())


def records_by_feed(observations: DataFrame, devices: DataFrame,
                    max_broadcast_bytes: int = BROADCAST_MAX_BYTES
                    ) -> tuple[DataFrame, dict[str, list[Column]]]:
    """The observations with device details and record ids, and each feed's record as columns over
    them, so that one scan can build all five. Feed ``x`` has its record id in ``__x_id``."""
    id_cols = {f"__{name}_id": name for name in FEEDS}
    joined = with_record_ids(with_device(observations, devices, max_broadcast_bytes),
                             {**id_cols, INCIDENT_ID: "incident"})
    return joined, {
        "vehicle": vehicle_columns("__vehicle_id"),
        "gps": gps_columns("__gps_id"),
        "camera": camera_columns("__camera_id"),
        "weather": weather_columns("__weather_id"),
        "emergency": emergency_columns("__emergency_id", INCIDENT_ID),
    }


def to_messages(observations: DataFrame, devices: DataFrame,
                topics: Mapping[str, str] | None = None,
                max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
                key_column: str | None = None,
                digest: Callable[[str, Column], Column] | None = None) -> DataFrame:
    """Five keyed JSON messages per observation, one per feed topic: ``topic, key, value``.

    The vehicle message also carries the rounded position. The key is the record id as UTF-8
    text, or with ``key_column`` (``"deviceId"``, say) that observation column's text, so that a
    broker keeps each device's messages in one partition and in order. All five come from one
    pass over the joined rows: the records are built side by side and turned into rows by
    ``inline``, without a union that would scan the input five times. ``digest`` adds a column of
    that name, made from the name of a message's feed and its record.
    """
    topics = {name: (topics or {}).get(name, feed.topic) for name, feed in FEEDS.items()}
    joined, records = records_by_feed(observations, devices, max_broadcast_bytes)

    def key(name: str) -> Column:
        text = F.col(f"__{name}_id") if key_column is None else F.col(key_column).cast("string")
        return F.encode(text, "UTF-8")

    messages = [F.struct(
        F.lit(topics[name]).alias("topic"),
        key(name).alias("key"),
        encode_json(F.struct(*columns)).alias("value"),
        *([digest(name, F.struct(*columns)).alias("digest")] if digest else []),
    ) for name, columns in records.items()]
    return joined.select(F.inline(F.array(*messages)))


def record_ids(observations: DataFrame) -> DataFrame:
    """Six ids per distinct ``obsId``: one per feed record plus the incident id.

    ``obsId`` is deduplicated first (a shuffle of one bigint column, combined map-side), then each
    id is derived, so repeated observation rows add nothing.
    """
    kinds = F.explode(F.array(*[F.lit(k) for k in RECORD_KINDS])).alias("kind")
    pairs = (observations.select("obsId").where(F.col("obsId").isNotNull()).distinct()
             .select("obsId", kinds))
    digest = pairs.select("obsId", "kind",
                          name_digest(record_name(F.col("kind"), "obsId")).alias("__digest"))
    return digest.select("obsId", "kind", uuid5_from_digest(F.col("__digest")).alias("id"))
