"""Device enrichment: plate, make, model and year from the device registry.

The registry is a dimension keyed by ``deviceId`` (unique). Observations are the fact side and can
be skewed: a handful of devices may report a large share of all rows. The join is a left join,
so an unknown device keeps its row with null details.

Strategy: the registry is broadcast only after its projected size is measured against a bound,
which keeps the broadcast within executor memory whatever the registry grows to. Above the bound
the join is a shuffle join; adaptive execution then splits the partitions of hot devices on the
fact side (skew join) instead of sending a hot device to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_COLUMNS = ("controlPlate", "deviceType", "model", "year")

# Largest projected registry, in bytes, that may be broadcast to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Fixed bytes per projected row besides its text: the id, the year and per-value overhead.
_ROW_OVERHEAD_BYTES = 48


def device_details(devices: DataFrame) -> DataFrame:
    """The registry cut to the join key and the four detail columns."""
    return devices.select("deviceId", *DEVICE_COLUMNS)


def details_bytes(details: DataFrame) -> int:
    """Size of the projected registry as Spark holds it: one aggregation over the registry."""
    text = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("controlPlate", "deviceType",
                                                                   "model")), F.lit(0))
    row = details.agg(F.count(F.lit(1)).alias("rows"), F.sum(text).alias("text")).first()
    return int(row.rows) * _ROW_OVERHEAD_BYTES + int(row.text or 0)


def sized_for_broadcast(devices: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The registry details, marked for broadcast when they measure at most ``max_bytes``."""
    details = device_details(devices)
    if max_bytes > 0 and details_bytes(details) <= max_bytes:
        return F.broadcast(details)
    return details


def with_device(df: DataFrame, devices: DataFrame, max_broadcast_bytes: int = BROADCAST_MAX_BYTES
                ) -> DataFrame:
    """``df`` with the four device columns appended; rows and their order of columns unchanged.

    Works on a batch table and on a stream (a stream-static join against the registry).
    """
    details = sized_for_broadcast(devices, max_broadcast_bytes).alias("device")
    same_device = F.col("row.deviceId") == F.col("device.deviceId")
    joined = df.alias("row").join(details, same_device, "left")
    return joined.select("row.*", *[F.col(f"device.{c}") for c in DEVICE_COLUMNS])
