"""Trips, footage, area conditions, registry defects and the live status of the fleet."""

import math
import os
import random
from datetime import datetime, timedelta, timezone
from itertools import count, takewhile

import duckdb
import pytest

from compare import assert_same_rows, duckdb_rows, rows_of
from fleetstream.operators.incidents import incident_footage
from fleetstream.operators.nearest import nearest_vehicles
from fleetstream.operators.trips import recover_trips
from fleetstream.operators.warnings import route_warnings
from fleetstream.plans import fleet
from fleetstream.sources.versions import newest_version, read_newest, write_version
from fleetstream.streaming import trips as trips_stream
from fleetstream.streaming.landing import AVAILABLE_NOW, LandingRefused
from fleetstream.streaming.status import keep_status, read_status

START = datetime(2026, 3, 1, 10, 50, tzinfo=timezone.utc)
READING = ("obsId bigint, deviceId bigint, timestamp timestamp, latitude double, longitude double, "
           "speed double, cameraId int, snapshot string, incidentType string")


def reading(obs_id, seconds, latitude=35.0, longitude=139.0, device=1, speed=10.0, snapshot=None,
            incident=None):
    return (obs_id, device, START + timedelta(seconds=seconds), latitude, longitude, speed, 1,
            snapshot, incident)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_route_warnings_match_their_sql(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    assert_same_rows(rows_of(fleet.route_warnings(spark, tables_dir)),
                     duckdb_rows(tables_dir, fleet.ROUTE_WARNINGS_SQL, ["trips", "observations"]), rel=1e-6)


@pytest.mark.parametrize("latitude, longitude", [(0.0, 0.0), (60.0, 20.0), (-88.0, 100.0)])
def test_route_warnings_equal_trying_every_incident(spark, scratch, latitude, longitude):
    draw = random.Random(5)

    def place():
        return latitude + draw.uniform(-0.2, 0.2), longitude + draw.uniform(-0.4, 0.4)

    trips = [(i, START + timedelta(hours=draw.uniform(0, 30)), *place(), *place()) for i in range(40)]
    trips += [(40, START, latitude, longitude, latitude, longitude), (41, START, latitude, longitude, latitude, longitude + 1),
              (42, START, latitude, longitude, latitude + 1, longitude), (43, START, latitude, longitude, None, None)]
    rows = [reading(i, draw.randrange(-40_000, 90_000), *place(), incident=draw.choice(["Fire", "fire ", "Police", " "]))
            for i in range(150)]
    spark.createDataFrame(trips, "tripId long, startTime timestamp, startLatitude double, startLongitude double, "
                                 "endLatitude double, endLongitude double").write.parquet(f"{scratch}/trips.parquet")
    spark.createDataFrame(rows, READING).coalesce(1).write.parquet(f"{scratch}/observations.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("trips", "observations"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/{name}.parquet/*.parquet')")
    expected = con.execute(fleet.ROUTE_WARNINGS_SQL).fetchall()
    assert len(expected) > 10
    assert_same_rows(rows_of(fleet.route_warnings(spark, scratch)), expected, rel=1e-6)


def test_a_route_is_copied_to_few_cells(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    # Trips made up for the test: one of 140 km, one by the pole, which an incident is close to at any longitude.
    trips = session.createDataFrame(
        [(1, START, 35.0, 139.0, 36.0, 140.0), (2, START, 89.99, 0.0, 89.995, 0.0), (3, None, 35.0, 139.0, 36.0, 140.0),
         (4, START, None, 139.0, 36.0, 140.0)],
        "tripId long, startTime timestamp, startLatitude double, startLongitude double, "
        "endLatitude double, endLongitude double")
    rows = [reading(1, -60, 35.5, 139.5, incident="Fire"), reading(1, -60, 35.5, 139.5, incident=" fire"),
            reading(2, -43_200, 35.53, 139.5, incident="Fire"), reading(3, -43_201, 35.5, 139.5, incident="Fire"),
            reading(4, 0, 89.99, 170.0, incident="Police"), reading(5, 0, None, 139.5, incident="Fire")]
    found = route_warnings(trips, session.createDataFrame(rows, READING))
    assert {(r.tripId, r.incidentType, r.incidents) for r in found.collect()} == {(1, "Fire", 2), (2, "Police", 1)}
    plan = found._jdf.queryExecution().executedPlan()
    nodes = takewhile(lambda node: node is not None, map(plan.p, count()))
    copies = [n.metrics().apply("numOutputRows").value() for n in nodes if n.nodeName() == "Generate"]
    assert 0 < max(copies) <= 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (fleet.recover_trips, fleet.RECOVERED_TRIPS_SQL),
    (fleet.incident_footage, fleet.INCIDENT_FOOTAGE_SQL),
    (fleet.hourly_area_conditions, fleet.AREA_CONDITIONS_SQL),
    (fleet.registry_issues, fleet.REGISTRY_ISSUES_SQL),
    (fleet.live_fleet_status, fleet.FLEET_STATUS_SQL),
    (fleet.live_trips, fleet.LIVE_TRIPS_SQL),
    (fleet.nearest_vehicles, fleet.NEAREST_VEHICLES_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_job_matches_its_sql(spark, data_dir, folder, job, sql):
    tables_dir = os.path.join(data_dir, folder)
    assert_same_rows(rows_of(job(spark, tables_dir)),
                     duckdb_rows(tables_dir, sql, ["devices", "observations"]), rel=1e-6)


def test_only_a_gap_above_the_limit_ends_a_trip(spark):
    # The first trip runs past the full hour, and its third reading has no position.
    rows = [reading(1, 0), reading(2, 300), reading(3, 600, None, None), reading(4, 900, 36.0),
            reading(5, 1200.000001), reading(6, 1200.000001), reading(6, 1200.000001)]
    trips = recover_trips(spark.createDataFrame(rows, READING)).orderBy("startTime").collect()
    assert [t.readings for t in trips] == [4, 2]
    assert (trips[0].startLatitude, trips[0].endLatitude) == (35.0, 36.0)
    assert trips[0].distanceKm == pytest.approx(math.radians(1) * 6371)
    assert trips[1].distanceKm == 0


def test_a_trip_without_positions_has_no_end_points(spark):
    trip = recover_trips(spark.createDataFrame([reading(1, 0, None, 139.0)], READING)).first()
    assert (trip.readings, trip.startLatitude, trip.endLongitude, trip.distanceKm) == (1, None, None, 0)


def _apart(a, b):
    la, lo, lb, lp = map(math.radians, (a[3], a[4], b[3], b[4]))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1.0)))


@pytest.mark.parametrize("latitude, longitude", [
    (0.0, 0.0), (35.0, 180.0), (-60.0, -180.0), (89.99, 20.0), (-90.0, 0.0), (89.95, 179.0)])
def test_footage_equals_comparing_all_pairs(spark, latitude, longitude):
    draw = random.Random(7)
    rows = []
    for i in range(150):
        lat = max(-90.0, min(90.0, latitude + draw.uniform(-0.03, 0.03)))
        width = 180.0 if abs(latitude) > 89 else 0.04
        lon = (longitude + draw.uniform(-width, width) + 180) % 360 - 180
        rows.append(reading(i, draw.randrange(0, 2400), lat, lon, device=i % 5,
                            snapshot="frame" if i % 2 else " ", incident="Fire" if i % 3 == 0 else None))
    expected = {(a[0], b[0]) for a in rows for b in rows
                if a[8] and b[7] == "frame" and abs(a[2] - b[2]) <= timedelta(minutes=10)
                and _apart(a, b) <= 2000}
    found = incident_footage(spark.createDataFrame(rows + rows[:20], READING)).collect()
    assert len(found) == len(expected) > 0
    assert {(r.incidentObsId, r.frameObsId) for r in found} == expected


@pytest.mark.parametrize("latitude, longitude, spread", [
    (0.0, 180.0, 0.05), (89.9, 0.0, 0.2), (10.0, 20.0, 170.0)])
def test_nearest_vehicles_equal_comparing_all_devices(spark, latitude, longitude, spread):
    draw = random.Random(11)
    rows = [reading(i, draw.randrange(0, 9000), max(-90.0, min(90.0, latitude + draw.uniform(-spread, spread))),
                    (longitude + draw.uniform(-spread, spread) + 180) % 360 - 180, device=draw.randrange(12),
                    incident="Fire" if i % 4 == 0 else " ") for i in range(160)]
    expected = {}
    for at in rows:
        latest = {}
        for other in sorted(rows, key=lambda r: (r[2], r[0])):
            if other[1] != at[1] and timedelta() <= at[2] - other[2]:
                latest[other[1]] = other
        near = sorted((_apart(at, r), r[1]) for r in latest.values() if at[2] - r[2] <= timedelta(hours=1))
        if at[8] == "Fire":
            expected |= {(at[0], rank): device for rank, (_, device) in enumerate(near[:3], 1)}
    found = nearest_vehicles(spark.createDataFrame(rows + rows[:20], READING)).collect()
    assert len(found) == len(expected) and {(r.incidentObsId, r.rank): r.deviceId for r in found} == expected


def test_late_readings_correct_reported_trips(spark, scratch, monkeypatch):
    monkeypatch.setattr(trips_stream, "MOST_PARTS", 2)
    source, table = f"{scratch}/in", f"{scratch}/trips"

    def arrive(*rows):
        if rows:
            spark.createDataFrame(rows, READING).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(READING).parquet(source)
        trips_stream.keep_trips(stream, table, f"{scratch}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()
        return sorted((r.deviceId, (r.startTime.replace(tzinfo=timezone.utc) - START).seconds, r.readings,
                       r.latitude, r.incidents, r.lastIncident) for r in trips_stream.read_trips(spark, table).collect())

    # The hour ends after 600 seconds.
    assert arrive(reading(1, 300), reading(2, 840, incident="Fire")) == [(1, 300, 1, 35.0, 0, None)]
    ended = arrive(reading(3, 2000, device=2))
    assert ended == [(1, 300, 1, 35.0, 0, None), (1, 840, 1, 35.0, 1, "Fire")]
    assert arrive() == ended
    assert arrive(reading(4, 580, 36.0), reading(2, 840, incident="Fire")) == [(1, 300, 3, 35.0, 1, "Fire")]
    assert arrive(reading(5, 900, 36.0), reading(6, 950, None)) == [(1, 300, 5, 36.0, 1, None)]
    assert arrive(reading(7, 9000, device=3))[-1] == (2, 2000, 1, 35.0, 0, None)


def test_status_goes_on_after_a_stop_and_ignores_late_readings(spark, scratch):
    source, table, checkpoint = (f"{scratch}/{name}" for name in ("in", "status", "checkpoint"))
    devices = spark.createDataFrame(
        [(1, "AB-1", "Make", "Model", 2020)],
        "deviceId bigint, controlPlate string, deviceType string, model string, year int")

    def arrive(*rows):
        spark.createDataFrame(rows, READING).write.mode("append").parquet(source)
        stream = spark.readStream.schema(READING).parquet(source)
        keep_status(stream, devices, table, checkpoint, AVAILABLE_NOW).awaitTermination()
        return {r.deviceId: r for r in read_status(spark, table).collect()}

    first = arrive(reading(1, 60, speed=-1.0), reading(2, 0, device=2, incident="Fire"))
    assert first[1].speed is None and first[1].controlPlate == "AB-1"
    assert first[2].incidentType == "Fire" and first[2].controlPlate is None
    late = arrive(reading(3, 30, speed=99.0))
    assert late == first
    later = arrive(reading(4, 90, None, None, speed=5.0))
    assert later[1].speed == 5.0 and later[1].lastSeen > later[1].positionTime == first[1].positionTime
    assert later[2] == first[2]


def test_a_new_checkpoint_over_an_old_status_table_is_refused(spark, small_tables, scratch):
    devices = spark.read.parquet(f"{small_tables}/devices.parquet")
    readings = spark.createDataFrame([reading(1, 0)], READING)
    readings.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(READING).parquet(f"{scratch}/in")
    keep_status(stream, devices, f"{scratch}/status", f"{scratch}/first", AVAILABLE_NOW).awaitTermination()
    with pytest.raises(LandingRefused):
        keep_status(stream, devices, f"{scratch}/status", f"{scratch}/second", AVAILABLE_NOW)


def test_readers_see_the_newest_complete_version(spark, scratch):
    table = f"{scratch}/numbers"
    one, two = spark.range(1), spark.range(2)
    assert read_newest(spark, table, one.schema).count() == 0
    write_version(one, table, 4)
    write_version(two, table, 4)
    assert read_newest(spark, table, one.schema).count() == 1
    write_version(two, table)
    assert read_newest(spark, table, one.schema).count() == 2
    os.makedirs(f"{table}/000000000009-unfinished")
    assert newest_version(spark, table)[0] == 5
