import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from compare import assert_same_rows, duckdb_rows, rows_of
from fleetstream.operators.tracks import accumulate_track, waypoints
from fleetstream.plans import routes

TRIP_SCHEMA = ("tripId bigint, deviceId bigint, startTime timestamp, startLatitude double, "
               "startLongitude double, endLatitude double, endLongitude double, steps int")
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _trips(spark):
    # Made-up trip plans: normal, zero, negative and null steps, equal ends, null end point.
    rows = [
        (1, 7, START, 35.1234, 136.5678, 36.4321, 139.8765, 10),
        (2, None, START, 36.4321, 139.8765, 35.1234, 136.5678, 3),
        (3, 7, START, 1.0, 2.0, 1.0, 2.0, 4),
        (4, 8, START, 1.0, 2.0, None, None, 2),
        (5, 8, START, 1.0, 2.0, 3.0, 4.0, 0),
        (6, 8, START, 1.0, 2.0, 3.0, 4.0, -1),
        (7, 8, START, 1.0, 2.0, 3.0, 4.0, None),
        (8, 9, START, 0.0, 0.0, 1.0, 1.0, 1),
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA), rows


def _expected_waypoints(rows):
    out = []
    for trip, device, _, lat0, lon0, lat1, lon1, steps in rows:
        if steps is None or steps < 1:
            continue
        for k in range(1, steps + 1):
            lat = None if lat1 is None else lat0 + k * ((lat1 - lat0) / steps)
            lon = None if lon1 is None else lon0 + k * ((lon1 - lon0) / steps)
            out.append((trip, device, k, lat, lon))
    return out


def test_waypoints_match_brute_force(spark):
    trips, rows = _trips(spark)
    got = rows_of(waypoints(trips))
    assert_same_rows(got, _expected_waypoints(rows), digits=None)
    last = {r[0]: r for r in got if r[0] == 1 and r[2] == 10}[1]
    assert (round(last[3], 10), round(last[4], 10)) == (36.4321, 139.8765)


def _moves(spark):
    # Made-up moves: a repeated row, a gap, null changes, rows out of order, an orphan trip.
    rows = [
        (1, 3, 0.25, -0.5, 40), (1, 1, 0.5, 0.25, 30), (1, 2, None, 0.125, None),
        (1, 1, 0.5, 0.25, 30), (1, 5, 1.0, 1.0, 60), (1, 6, 0.0625, 0.0, 31),
        (3, 1, 0.001, 0.002, 45), (3, 2, 0.003, -0.004, 50), (3, 3, 0.005, 0.006, 55),
        (99, 1, 1.0, 1.0, 30),
    ]
    return spark.createDataFrame(rows, "tripId bigint, seq bigint, deltaLatitude double, "
                                       "deltaLongitude double, deltaSeconds int"), rows


def _expected_track(trip_rows, move_rows):
    origin = {t[0]: (t[3], t[4], t[2]) for t in trip_rows}
    per_trip = defaultdict(dict)
    for trip, seq, *deltas in move_rows:
        per_trip[trip][seq] = deltas
    out = []
    for trip, moves in per_trip.items():
        if trip not in origin:
            continue
        lat, lon, ts = origin[trip]
        sums = [0.0, 0.0, 0]
        for seq in sorted(moves):
            for i, d in enumerate(moves[seq]):
                sums[i] += d or 0
            out.append((trip, seq, lat + sums[0], lon + sums[1], ts + timedelta(seconds=sums[2])))
    return out


@pytest.mark.parametrize("block_steps", [1, 2, 4096])
def test_track_matches_brute_force_for_any_block_size(spark, block_steps):
    trips, trip_rows = _trips(spark)
    moves, move_rows = _moves(spark)
    got = rows_of(accumulate_track(trips, moves, block_steps=block_steps))
    assert_same_rows(got, _expected_track(trip_rows, move_rows), digits=12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_route_jobs_match_sql(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    expected = duckdb_rows(tables_dir, routes.ROUTE_WAYPOINTS_SQL, ["trips"])
    assert_same_rows(rows_of(routes.route_waypoints(spark, tables_dir)), expected)
    assert_same_rows(rows_of(routes.route_waypoints_stream(spark, tables_dir)), expected)
    track = duckdb_rows(tables_dir, routes.ACCUMULATED_TRACK_SQL, ["trips", "moves"])
    assert_same_rows(rows_of(routes.accumulate_track(spark, tables_dir)), track, digits=9)


def test_track_plan_shuffles_moves_once(spark, small_tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = routes.accumulate_track(spark, small_tables)
        plan.collect()
        final = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "isFinalPlan=true" in final
    assert final.count("REPARTITION_BY_COL") == 2, final
    assert "ReusedExchange" in final, final


def _haversine(lat1, lon1, lat2, lon2):
    import math
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, a)))


def test_track_deviation_matches_brute_force(spark):
    from fleetstream.operators.tracks import track_deviation
    trips, trip_rows = _trips(spark)
    moves, move_rows = _moves(spark)
    planned = {(t, s): (lat, lon) for t, _, s, lat, lon in _expected_waypoints(trip_rows)}
    expected = []
    for trip, seq, lat, lon, _ in _expected_track(trip_rows, move_rows):
        if (trip, seq) not in planned:
            continue
        plat, plon = planned[(trip, seq)]
        dist = None if None in (plat, plon) else _haversine(plat, plon, lat, lon)
        expected.append((trip, seq, plat, plon, lat, lon, dist))
    got = rows_of(track_deviation(trips, moves, block_steps=2))
    assert_same_rows(got, expected, digits=6)


def test_haversine_of_a_known_distance(spark):
    from pyspark.sql import functions as F
    from fleetstream.functions.geo import haversine_meters
    row = spark.range(1).select(haversine_meters(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))
                                .alias("d"), haversine_meters(F.lit(None).cast("double"),
                                F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("n")).first()
    assert abs(row.d - 111195.08) < 0.01 and row.n is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_track_deviation_matches_sql(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    expected = duckdb_rows(tables_dir, routes.TRACK_DEVIATION_SQL, ["trips", "moves"])
    assert_same_rows(rows_of(routes.track_deviation(spark, tables_dir)), expected, digits=6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_distance_matches_sql(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    expected = duckdb_rows(tables_dir, routes.DEVICE_DAILY_DISTANCE_SQL, ["observations"])
    assert_same_rows(rows_of(routes.device_daily_distance(spark, tables_dir)), expected)


def test_daily_distance_is_the_same_for_any_block_size(spark):
    from pyspark.sql import functions as F

    from fleetstream.operators.tracks import daily_distance
    # Made-up readings of one busy device over two days, with a repeat and a missing position.
    rows = [(i, 1, datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=37 * i),
             35 + i / 1000, 136 + i / 500, float(i % 50) - 1.0) for i in range(120)]
    rows += [rows[5], (999, 1, rows[7][2], None, 136.0, 10.0)]
    obs = spark.createDataFrame(rows, "obsId bigint, deviceId bigint, timestamp timestamp, "
                                      "latitude double, longitude double, speed double")
    results = [sorted(rows_of(daily_distance(obs, block_hours=b).orderBy("day")))
               for b in (1, 2, 24)]
    for other in results[1:]:
        assert_same_rows(other, results[0])
    assert sum(r[2] for r in results[0]) == 120
