"""Trips told apart under one device id, and their thinned tracks, against plain searches."""

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetstream.operators.untangle import fewest_points, simplified_tracks, untangled_trips
from fleetstream.sources.tables import read_table


def apart(a, b):
    la, lo, lb, lp = map(math.radians, (a[3], a[4], b[3], b[4]))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1.0)))


def plain_trips(rows):
    """One reading (device, microseconds, obsId, latitude, longitude) after the other."""
    found, trips = {}, {}
    for row in sorted(rows):
        own = trips.setdefault(row[0], [])
        near = [(apart(trip[-1], row), -trip[-1][2], trip) for trip in own
                if row[1] - trip[-1][1] <= 300_000_000 and apart(trip[-1], row) <= 30_000]
        if near:
            trip = min(near, key=lambda n: n[:2])[2]
        else:
            own.append(trip := [])
        trip.append(row)
        found[row[2]] = (trip[0][2], len(trip))
    return found


def untangled(df):
    rows = untangled_trips(df).collect()
    found = {r.obsId: (r.tripObsId, r.step) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trips_of_the_tables(spark, data_dir, folder):
    readings = read_table(spark, os.path.join(data_dir, folder), "observations")
    rows = readings.where("latitude is not null and longitude is not null").select(
        "deviceId", F.unix_micros("timestamp"), "obsId", "latitude", "longitude").distinct().collect()
    assert untangled(readings) == plain_trips([tuple(r) for r in rows])


def test_trips_that_run_for_hours_side_by_side(spark):
    draw = random.Random(2)
    rows = [(1, i * 9_000_000 + draw.randrange(8_000_000), i, 35 + draw.random() / 2, 139 + draw.random() / 2)
            for i in range(2500)]
    readings = spark.createDataFrame(rows, "deviceId long, at long, obsId long, latitude double, longitude double")
    expected = plain_trips(rows)
    assert untangled(readings.withColumn("timestamp", F.timestamp_micros("at"))) == expected
    assert max(step for _, step in expected.values()) > 400


def line_misses(track, start, end, at):
    """Metres between a reading and the line that leaves it out."""
    north, east = 111_195, 111_195 * math.cos(math.radians(track[at][0]))
    (ay, ax), (by, bx) = (((track[i][0] - track[at][0]) * north, (track[i][1] - track[at][1]) * east)
                          for i in (start, end))
    length = (by - ay) ** 2 + (bx - ax) ** 2
    along = 0 if not length else min(1, max(0, -(ay * (by - ay) + ax * (bx - ax)) / length))
    return math.hypot(ay + along * (by - ay), ax + along * (bx - ax))


def draws(track, kept, meters):
    return all(line_misses(track, a, b, at) <= meters for a, b in zip(kept, kept[1:]) for at in range(a + 1, b))


def test_no_fewer_readings_would_do():
    draw = random.Random(4)
    for _ in range(150):
        bend, count = draw.choice([0.0001, 0.0005, 0.002]), draw.randrange(1, 11)
        track, heading = [(35.0, 139.0)], draw.uniform(0, 6)
        while len(track) < count:
            heading += draw.choice([0, 0, 0.3, -0.5, 3.1])
            track.append((track[-1][0] + 0.003 * math.sin(heading) + draw.uniform(-bend, bend),
                          track[-1][1] + 0.003 * math.cos(heading)))
        kept = fewest_points(*np.array(track).T, 50.0)
        assert kept[0] == 0 and kept[-1] == count - 1 and draws(track, kept, 50.0)
        inner = range(1, count - 1)
        assert not any(draws(track, [0, *some, count - 1], 50.0)
                       for n in range(len(kept) - 2) for some in combinations(inner, n))


def test_a_long_straight_track_needs_its_ends_only(spark):
    assert fewest_points(np.linspace(35, 36, 2500), np.linspace(139, 140, 2500), 50.0) == [0, 2499]
    empty = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "observations").where("false")
    assert simplified_tracks(empty).count() == 0


def test_thinned_tracks_of_the_tables(spark, data_dir):
    readings = read_table(spark, os.path.join(data_dir, "odd"), "observations")
    trips = {}
    for r in sorted(untangled_trips(readings).collect(), key=lambda r: r.step):
        trips.setdefault(r.tripObsId, []).append(r)
    kept = {r.obsId for r in simplified_tracks(readings).collect()}
    for trip in trips.values():
        places = [i for i, r in enumerate(trip) if r.obsId in kept]
        assert places[0] == 0 and places[-1] == len(trip) - 1
        assert draws([(r.latitude, r.longitude) for r in trip], places, 50.0)
