"""Last records before events, and routes that many trips share."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from compare import assert_same_rows, duckdb_rows, rows_of
from fleetstream.operators.asof import with_last_before
from fleetstream.operators.corridors import frequent_routes
from fleetstream.plans import fleet

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
ROW = "id long, device long, time timestamp"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (fleet.position_before_incident, fleet.POSITION_BEFORE_INCIDENT_SQL),
    (fleet.frequent_routes, fleet.FREQUENT_ROUTES_SQL),
], ids=["position_before_incident", "frequent_routes"])
def test_job_matches_its_sql(spark, data_dir, folder, job, sql):
    tables_dir = os.path.join(data_dir, folder)
    expected = duckdb_rows(tables_dir, sql, ["trips", "observations"])
    assert expected
    assert_same_rows(rows_of(job(spark, tables_dir)), expected, rel=1e-9)


def test_last_before_equals_trying_every_record(spark):
    draw = random.Random(3)

    def rows(count):
        made = [(i, draw.choice([1, 1, 1, 2, 3]), START + timedelta(minutes=draw.randrange(0, 3000, 20)))
                for i in range(count)]
        return [*made, (count, None, START), (count + 1, 1, None), (count + 2, 1, datetime(1969, 1, 1, tzinfo=timezone.utc))]

    events, records = rows(120), rows(60)
    events += events[:5]
    expected = []
    for event in events:
        earlier = [(r[2], r[0]) for r in records
                   if None not in (r[1], r[2], event[2]) and r[1] == event[1] and r[2] < event[2]]
        expected.append((event[0], max(earlier)[1] if earlier else None))
    found = with_last_before(spark.createDataFrame(events, ROW), spark.createDataFrame(records, ROW),
                             "device", "time", "id")
    assert found.columns == ["id", "device", "time", "last"]
    assert_same_rows(rows_of(found.select("id", "last.id")), expected)


def test_a_route_within_a_longer_one_needs_more_trips(spark):
    def trip(number, south, north):
        return number, 1, None, south - 0.1, 10.05, north, 10.05, round((north - south) * 10) + 1

    rows = [trip(1, 0.05, 0.35), trip(2, 0.05, 0.35), trip(3, 0.15, 0.25), trip(4, 5.05, 5.35), (5, 1, None, 0.05, 10.05, None, None, 4)]
    trips = spark.createDataFrame(rows, "tripId long, deviceId long, startTime timestamp, startLatitude double, "
                                        "startLongitude double, endLatitude double, endLongitude double, steps int")
    assert {tuple(r) for r in frequent_routes(trips).collect()} == {("0/100 1/100 2/100 3/100", 4, 2), ("1/100 2/100", 2, 3)}
    assert frequent_routes(trips.limit(0)).collect() == []
