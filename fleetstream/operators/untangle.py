"""Telling apart trips that run at the same time under one device id, and thinning their tracks."""

from __future__ import annotations

from collections.abc import Iterator
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.geo import ROUND_EARTH_RADIUS_METERS
from fleetstream.functions.groups import sorted_groups
from fleetstream.plans.workspace import shared_root

_HOUR_MICROS = 3_600_000_000
_LINKED = "deviceId long, block long, obsId long, micros long, latitude double, longitude double"
METERS_PER_DEGREE = 111_195.0
#: Rows that leave a task at a time.
_ROWS = 10_000


def _apart(a: tuple, b: tuple) -> float:
    """Great-circle metres between two readings (time, obsId, latitude, longitude)."""
    half = (sin(radians(b[2] - a[2]) / 2) ** 2
            + cos(radians(a[2])) * cos(radians(b[2])) * sin(radians(b[3] - a[3]) / 2) ** 2)
    return 2 * ROUND_EARTH_RADIUS_METERS * asin(sqrt(min(1.0, half)))


def _link(readings: list[tuple], carried: list[bool], gap: int, max_meters: float) -> list[tuple]:
    """``previous, first, step`` of each reading that isn't carried over: the reading its trip had before,
    and the trip's first one here. ``readings`` are in order, those carried over from before come first."""
    open_: list[tuple] = []
    out = []
    for reading, known in zip(readings, carried):
        if known:
            open_.append((reading, None, 0))
            continue
        open_ = [trip for trip in open_ if reading[0] - trip[0][0] <= gap]
        near = [(meters, -trip[0][1], place) for place, trip in enumerate(open_)
                if (meters := _apart(trip[0], reading)) <= max_meters]
        previous, first, step = None, reading[1], 1
        if near:
            last, own, steps = open_.pop(min(near)[2])
            previous = last[1]
            if own is not None:
                first, step = own, steps + 1
        open_.append((reading, first, step))
        out.append((previous, first, step))
    return out


def untangled_trips(observations: DataFrame, max_gap_seconds: float = 300.0,
                    max_meters: float = 30_000.0) -> DataFrame:
    """Each positioned reading with its trip: ``tripObsId``, the trip's first reading, and ``step`` from 1.

    A device's readings are taken in order of (timestamp, obsId). One joins the trip whose latest reading is
    nearest, of those at most ``max_gap_seconds`` older and ``max_meters`` away (ties: the larger obsId),
    else it starts a trip. Repeated readings count once.

    This is one long chain of decisions per device, but only the latest readings of open trips matter for
    what follows. So hours are worked on side by side: first as if none was open at their start, then with
    those that the hour before left open, until these no longer change. Mostly two passes do, as trips
    seldom depend on what was open an hour ago. Trips are then joined across hours.
    """
    shared_root(observations.sparkSession)
    gap = int(max_gap_seconds * 1_000_000)
    width = max(gap, _HOUR_MICROS)
    micros = F.unix_micros("timestamp")
    readings = (observations.where("latitude is not null and longitude is not null")
                .select("deviceId", F.floor(micros / width).alias("block"), "obsId", micros.alias("micros"),
                        "latitude", "longitude").distinct().withColumn("carried", F.lit(False)).checkpoint())

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("deviceId", pa.int64()), ("block", pa.int64()), ("obsId", pa.int64()),
                            ("micros", pa.int64()), ("latitude", pa.float64()), ("longitude", pa.float64()),
                            ("previous", pa.int64()), ("first", pa.int64()), ("step", pa.int64())])
        rows: list[tuple] = []
        for group in sorted_groups(batches, ["deviceId", "block"]):
            places = list(zip(*(group[name].tolist() for name in ("micros", "obsId", "latitude", "longitude"))))
            carried = group["carried"].tolist()
            device, block = int(group["deviceId"][0]), int(group["block"][0])
            fresh = [place for place, known in zip(places, carried) if not known]
            rows += [(device, block, obs, at, latitude, longitude, *trip) for (at, obs, latitude, longitude), trip
                     in zip(fresh, _link(places, carried, gap, max_meters))]
            if len(rows) >= _ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field
                                                  in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field
                                              in zip(zip(*rows), schema)], schema=schema)

    left_open, mark = None, None
    while True:
        rows = readings if left_open is None else readings.unionByName(left_open)
        linked = (rows.repartition("deviceId", "block").sortWithinPartitions("deviceId", "block", "micros", "obsId")
                  .mapInArrow(link, f"{_LINKED}, previous long, first long, step long").checkpoint())
        # What no reading of the same hour went on from, close enough to the next hour.
        followed = linked.select("block", F.col("previous").alias("obsId")).where("previous is not null")
        left_open = (linked.where(F.col("micros") >= (F.col("block") + 1) * width - gap)
                     .join(followed, ["block", "obsId"], "left_anti")
                     .select("deviceId", (F.col("block") + 1).alias("block"), "obsId", "micros", "latitude",
                             "longitude", F.lit(True).alias("carried")))
        now = left_open.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("obsId")),
                            F.sum(F.xxhash64("obsId", "block").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
    return _joined(linked)


def _joined(linked: DataFrame) -> DataFrame:
    """Joins the trips of single hours, each pass reaching twice as many hours back."""
    pieces = linked.groupBy("first").agg(
        F.max_by("obsId", "step").alias("last"), F.max("step").alias("before"),
        F.min_by("previous", "step").alias("previous"))
    earlier = pieces.select(F.col("last").alias("previous"), F.col("first").alias("trip"), "before")
    origins = (pieces.where("previous is not null").select("first", "previous").join(earlier, "previous")
               .select("first", "trip", "before").checkpoint())
    while True:
        further = origins.select(F.col("first").alias("trip"), F.col("trip").alias("origin"),
                                 F.col("before").alias("more"))
        joined = origins.join(further, "trip", "left").checkpoint()
        if joined.where("origin is not null").isEmpty():
            break
        origins = joined.select("first", F.coalesce("origin", "trip").alias("trip"),
                                (F.col("before") + F.coalesce("more", F.lit(0))).alias("before"))
    return linked.join(origins, "first", "left").select(
        "obsId", "deviceId", F.coalesce("trip", "first").alias("tripObsId"),
        (F.col("step") + F.coalesce("before", F.lit(0))).alias("step"),
        F.timestamp_micros("micros").alias("timestamp"), "latitude", "longitude")


def _reach(latitude: np.ndarray, longitude: np.ndarray, start: int, meters: float) -> int:
    """The last reading that a line from ``start`` may lead to. Readings in between leave a range of
    directions for it. That is taken twice as wide as allowed, since a degree's length changes on the way."""
    low, high, centre = -np.inf, np.inf, None
    east = METERS_PER_DEGREE * np.cos(np.radians(latitude[start]))
    for at in range(start + 1, len(latitude), 256):
        north = (latitude[at:at + 256] - latitude[start]) * METERS_PER_DEGREE
        right = (longitude[at:at + 256] - longitude[start]) * east
        far = np.hypot(north, right)
        bound = far > 2 * meters
        if not bound.any():
            continue
        towards = np.arctan2(north, right)
        centre = towards[bound][0] if centre is None else centre
        turn = (towards - centre + np.pi) % (2 * np.pi) - np.pi
        room = np.where(bound, np.arcsin(np.minimum(1, 2 * meters / np.maximum(far, 1e-9))), np.inf)
        lows = np.maximum(np.maximum.accumulate(turn - room), low)
        highs = np.minimum(np.minimum.accumulate(turn + room), high)
        if (lows > highs).any():
            return at + int(np.argmax(lows > highs))
        low, high = lows[-1], highs[-1]
    return len(latitude) - 1


def _direct(latitude: np.ndarray, longitude: np.ndarray, start: int, ends: np.ndarray, meters: float) -> np.ndarray:
    """Which of ``ends`` a line from ``start`` leads to within ``meters`` of every reading on the way."""
    between = np.arange(start + 1, ends.max())[:, None]
    if not len(between):
        return np.ones(len(ends), bool)
    north, east = METERS_PER_DEGREE, METERS_PER_DEGREE * np.cos(np.radians(latitude[between]))
    y, x = (latitude[start] - latitude[between]) * north, (longitude[start] - longitude[between]) * east
    up, right = (latitude[ends] - latitude[start]) * north, (longitude[ends] - longitude[start]) * east
    length = up ** 2 + right ** 2
    along = np.clip(-(y * up + x * right) / np.where(length > 0, length, 1), 0, 1)
    near = np.hypot(y + along * up, x + along * right) <= meters
    return (near | (between >= ends)).all(axis=0)


def fewest_points(latitude: np.ndarray, longitude: np.ndarray, meters: float) -> list[int]:
    """The fewest readings of a track, both ends included, between which straight lines pass every other
    reading at most ``meters`` away: a shortest path over all lines that do, searched step by step."""
    last = len(latitude) - 1
    before = np.full(last + 1, -1)
    frontier = [0]
    while last and before[last] < 0:
        found = []
        for start in sorted(frontier, reverse=True):
            ends = np.arange(start + 1, _reach(latitude, longitude, start, meters) + 1)
            ends = ends[before[ends] < 0][::-1]
            for at in range(0, len(ends), 256):
                some = ends[at:at + 256]
                some = some[_direct(latitude, longitude, start, some, meters)]
                before[some] = start
                found += some.tolist()
            if before[last] >= 0:
                break
        frontier = found
    kept = [last]
    while kept[-1]:
        kept.append(int(before[kept[-1]]))
    return kept[::-1]


def simplified_tracks(observations: DataFrame, max_meters: float = 50.0) -> DataFrame:
    """The readings of :func:`untangled_trips` that a map needs: the fewest whose connecting lines pass every
    reading of the trip at most ``max_meters`` away. A task holds one trip at a time."""
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for trip in sorted_groups(batches, ["tripObsId"]):
            kept.append(trip["obsId"][fewest_points(trip["latitude"], trip["longitude"], max_meters)])
            if len(kept) >= _ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept))], ["obsId"])
                kept = []
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept))], ["obsId"])

    trips = untangled_trips(observations).checkpoint()
    kept = (trips.select("tripObsId", "step", "obsId", "latitude", "longitude").repartition("tripObsId")
            .sortWithinPartitions("tripObsId", "step").mapInArrow(thin, "obsId long"))
    return trips.join(kept, "obsId", "left_semi")
