"""Properties over generated inputs: decode undoes encode, one waypoint per step."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.messages import decode_payloads, encode_json
from fleetstream.operators.tracks import waypoints

SCHEMA = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("t", T.TimestampType()),
])

# Few examples each, as every example runs Spark jobs.
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)),
                                     max_size=40))
ints = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
doubles = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))
times = st.one_of(st.none(), st.datetimes(min_value=datetime(1971, 1, 1),
                                          max_value=datetime(2100, 1, 1)).map(
    lambda d: d.replace(tzinfo=timezone.utc)))
records = st.lists(st.tuples(texts, ints, doubles, times), min_size=1, max_size=20)


@SETTINGS
@given(rows=records)
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    wire = df.select(encode_json(F.struct(*df.columns)).alias("value"))
    back = [tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in r)
            for r in decode_payloads(wire, SCHEMA).collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)


trips = st.lists(st.tuples(
    st.integers(min_value=1, max_value=10**9),
    st.one_of(st.none(), st.integers(min_value=-3, max_value=60)),
    st.floats(min_value=-80, max_value=80), st.floats(min_value=-170, max_value=170),
    st.floats(min_value=-80, max_value=80), st.floats(min_value=-170, max_value=170)),
    min_size=1, max_size=15, unique_by=lambda t: t[0])


@SETTINGS
@given(plans=trips)
def test_one_waypoint_per_step_ending_at_the_end(spark, plans):
    rows = [(trip, 1, steps, a, b, c, d) for trip, steps, a, b, c, d in plans]
    df = spark.createDataFrame(rows, "tripId bigint, deviceId bigint, steps int, startLatitude "
                                     "double, startLongitude double, endLatitude double, "
                                     "endLongitude double")
    got = waypoints(df).collect()
    expected = sum(s for _, s, *_ in plans if s is not None and s >= 1)
    assert len(got) == expected
    ends = {trip: (c, d) for trip, steps, _, _, c, d in plans if steps and steps >= 1}
    steps_of = {trip: steps for trip, steps, *_ in plans}
    for row in got:
        if row.step == steps_of[row.tripId]:
            assert abs(row.latitude - ends[row.tripId][0]) < 1e-9
            assert abs(row.longitude - ends[row.tripId][1]) < 1e-9


moves_strategy = st.lists(st.tuples(
    st.integers(min_value=1, max_value=4),                      # trip (4 is not planned)
    st.integers(min_value=1, max_value=40),                     # step
    st.one_of(st.none(), st.integers(min_value=-64, max_value=64)),
    st.one_of(st.none(), st.integers(min_value=-64, max_value=64)),
    st.one_of(st.none(), st.integers(min_value=30, max_value=60))),
    min_size=1, max_size=60)


@SETTINGS
@given(raw=moves_strategy, block_steps=st.integers(min_value=1, max_value=9))
def test_track_equals_running_sums_for_any_blocks(spark, raw, block_steps):
    from fleetstream.operators.tracks import accumulate_track
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    trips = spark.createDataFrame([(t, start, 10.0 * t, 20.0 * t) for t in (1, 2, 3)],
                                  "tripId bigint, startTime timestamp, startLatitude double, "
                                  "startLongitude double")
    # One set of changes per (trip, step): repeated rows are exact copies. Changes are multiples
    # of 1/64, so sums are exact in any order.
    by_key = {}
    for trip, step, dlat, dlon, dsec in raw:
        by_key.setdefault((trip, step), (None if dlat is None else dlat / 64,
                                         None if dlon is None else dlon / 64, dsec))
    rows = [(t, s, *by_key[(t, s)]) for t, s, *_ in raw]
    moves = spark.createDataFrame(rows, "tripId bigint, seq bigint, deltaLatitude double, "
                                        "deltaLongitude double, deltaSeconds int")
    expected = []
    for trip in (1, 2, 3):
        lat, lon, secs = 10.0 * trip, 20.0 * trip, 0
        for step in sorted(s for t, s in by_key if t == trip):
            dlat, dlon, dsec = by_key[(trip, step)]
            lat, lon, secs = lat + (dlat or 0), lon + (dlon or 0), secs + (dsec or 0)
            expected.append((trip, step, lat, lon, start + timedelta(seconds=secs)))
    got = [(r.tripId, r.seq, r.latitude, r.longitude, r.timestamp.replace(tzinfo=timezone.utc))
           for r in accumulate_track(trips, moves, block_steps=block_steps).collect()]
    assert sorted(got) == sorted(expected)


arrivals_strategy = st.lists(st.tuples(
    st.integers(min_value=0, max_value=20),                     # second of arrival
    st.one_of(st.none(), st.integers(min_value=0, max_value=30))),  # minute of event time
    min_size=1, max_size=40)


@SETTINGS
@given(raw=arrivals_strategy, block_seconds=st.integers(min_value=1, max_value=7))
def test_late_messages_equal_a_sequential_scan_for_any_blocks(spark, raw, block_seconds):
    from fleetstream.operators.quality import late_for_watermark
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [("gps", t0 + timedelta(seconds=s), 0, offset,
             None if m is None else t0 + timedelta(minutes=m))
            for offset, (s, m) in enumerate(raw)]
    best, late = None, 0
    for _, _, _, _, event in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        if event is not None:
            late += best is not None and (best - event).total_seconds() > 60
            best = event if best is None else max(best, event)
    df = spark.createDataFrame(rows, "feed string, brokerTime timestamp, partition int, "
                                     "offset bigint, timestamp timestamp")
    row = late_for_watermark(df, ["gps"], block_seconds=block_seconds).first()
    assert (row.messages, row.timed, row.late) == (
        len(rows), sum(1 for r in rows if r[4] is not None), late)
