"""What was last recorded before an event, however long ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.text import is_blank

_HOUR_MICROS = 3_600_000_000


def with_last_before(events: DataFrame, records: DataFrame, key: str, time: str, tie: str,
                     name: str = "last", block_micros: int = _HOUR_MICROS) -> DataFrame:
    """``events`` with one further column ``name``: the latest of ``records`` that has the same ``key`` and an
    earlier ``time``, as a struct of its columns, or null if there is none.

    Of records at the same time, the one with the largest ``tie`` counts. Events without a key or a time keep
    their row, with null. Repeated events each keep theirs.

    Plan: both tables are partitioned once on (key, block of time) and put in order there. Each block also
    hands its last record on; only these, one row per key and block, are put in order per key. A key with a
    large share of all rows is thereby spread over as many tasks as it has blocks.
    """
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    event_type = events.select(F.struct("*").alias("event")).schema["event"].dataType
    record_type = records.select(F.struct("*").alias("record")).schema["record"].dataType
    place = (F.col(key).alias("key"), F.unix_micros(time).alias("at"),
             F.floor(F.unix_micros(time) / block_micros).alias("block"))
    tie_type = records.schema[tie].dataType
    told = records.where(usable).select(*place, F.lit(1).alias("side"), F.col(tie).alias("tie"),
                                        F.lit(None).cast(event_type).alias("event"), F.struct("*").alias("record"))
    asked = events.where(usable).select(*place, F.lit(0).alias("side"), F.lit(None).cast(tie_type).alias("tie"),
                                        F.struct("*").alias("event"), F.lit(None).cast(record_type).alias("record"))
    both = told.unionByName(asked).repartition("key", "block")

    # At equal times events come first, so they don't see records of their own moment.
    in_block = Window.partitionBy("key", "block").orderBy("at", "side", "tie")
    earlier = F.last("record", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    found = both.withColumn("earlier", earlier).where("side = 0").select("key", "block", "event", "earlier")

    ends = both.groupBy("key", "block").agg(
        F.max_by("record", F.when(F.col("side") == 1, F.struct("at", "tie"))).alias("end"))
    of_key = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "block", F.last("end", ignorenulls=True).over(of_key).alias("carried"))
    matched = (found.join(carried, ["key", "block"])
               .select("event.*", F.coalesce("earlier", "carried").alias(name)))
    return matched.unionByName(events.where(~usable).withColumn(name, F.lit(None).cast(record_type)))


def position_before_incident(observations: DataFrame) -> DataFrame:
    """Each incident with the last positioned reading that its vehicle sent before it.

    It shows where an incident's vehicle came from and how fast it was, also if it had been silent for long.
    Repeated readings count once. The position's columns are null if there is none before the incident;
    negative speeds, which are sensor sentinels, are null.
    """
    incidents = (observations.where(~is_blank("incidentType"))
                 .select("obsId", "deviceId", "incidentType", "timestamp").distinct())
    positions = (observations.where("latitude is not null and longitude is not null")
                 .select("obsId", "deviceId", "timestamp", "latitude", "longitude",
                         F.when(F.col("speed") >= 0, F.col("speed")).alias("speed")))
    return with_last_before(incidents, positions, "deviceId", "timestamp", "obsId").select(
        F.col("obsId").alias("incidentObsId"), "deviceId", "incidentType", F.col("timestamp").alias("incidentTime"),
        F.col("last.obsId").alias("positionObsId"), F.col("last.timestamp").alias("positionTime"),
        "last.latitude", "last.longitude", "last.speed",
        ((F.unix_micros("timestamp") - F.unix_micros("last.timestamp")) / 1_000_000).alias("secondsBefore"))
