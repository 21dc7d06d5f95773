import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetstream.sources.feeds import Feed, FleetConfig, join_path
from fleetstream.sources.transport import FileTransport
from fleetstream.streaming.ingest import (FeedFailed, await_feeds, current_watermark_ms, ingest, ingest_all,
                                          read_feed)
from fleetstream.streaming.landing import (AVAILABLE_NOW, LandingRefused, land, read_landed,
                                           sink_batches)
from pyspark.sql import types as T

PROBE = Feed("probe", "probe_data", T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
]))


def _stage(spark, folder, name, payloads, topic="probe_data"):
    """Append one portion (``name``) of made-up broker messages to the log folder."""
    arrival = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(None if p is None else p.encode(), topic, 0, i, arrival)
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp")
    df.coalesce(1).write.mode("append").partitionBy("topic").parquet(folder)


def _run(spark, transport, config, feed=PROBE):
    query = ingest(spark, transport, feed, config, trigger=AVAILABLE_NOW)
    await_feeds({feed.name: query})
    return query


def _wm(query):
    return [p.eventTime.get("watermark") for p in query.recentProgress]


def test_streaming_scenario(spark, scratch):
    log = join_path(scratch, "log")
    transport = FileTransport(log)
    config = FleetConfig(topics={"probe": "probe_data"}, root=join_path(scratch, "root"))
    data = config.data_path(PROBE)

    _stage(spark, log, "a", ['{"id":"A","timestamp":"2026-03-01T08:10:00"}'])
    first = _run(spark, transport, config)
    assert read_landed(spark, data, PROBE.schema).count() == 1
    assert _wm(first) == ["1970-01-01T00:00:00.000Z"]

    _stage(spark, log, "b", ['{"id":"B","timestamp":"2026-03-01T08:20:00"}'])
    second = _run(spark, transport, config)
    assert _wm(second) == ["2026-03-01T08:09:00.000Z"]
    assert read_landed(spark, data, PROBE.schema).count() == 2

    _stage(spark, log, "c", ['{"id":"C","timestamp":"2026-03-01T07:00:00"}',
                             '{"id":"A","timestamp":"2026-03-01T08:10:00"}', "not json", None])
    third = _run(spark, transport, config)
    assert _wm(third) == ["2026-03-01T08:19:00.000Z"]
    landed = read_landed(spark, data, PROBE.schema)
    assert landed.count() == 6
    assert landed.where("id = 'A'").count() == 2
    assert landed.where("id = 'C'").count() == 1
    assert landed.where("id IS NULL AND timestamp IS NULL").count() == 2
    assert current_watermark_ms(third, PROBE.delay) == int(
        datetime(2026, 3, 1, 8, 19, tzinfo=timezone.utc).timestamp() * 1000)

    fourth = _run(spark, transport, config)
    assert fourth.recentProgress == [] or all(p.numInputRows == 0 for p in fourth.recentProgress)
    assert read_landed(spark, data, PROBE.schema).count() == 6

    _stage(spark, log, "d", ['{"id":"D","timestamp":"2026-03-01T08:30:00"}'])
    fresh = join_path(scratch, "root", "checkpoints", "fresh")
    with pytest.raises(LandingRefused):
        land(read_feed(spark, transport, PROBE), data, fresh, trigger=AVAILABLE_NOW)
    assert read_landed(spark, data, PROBE.schema).count() == 6
    assert sink_batches(spark, data) == 3

    _run(spark, transport, config)
    assert read_landed(spark, data, PROBE.schema).where("id = 'D'").count() == 1


def test_a_failed_feed_stops_its_group_and_is_named(spark, scratch):
    log = join_path(scratch, "log")
    _stage(spark, log, "a", ['{"id":"A","timestamp":"2026-03-01T08:10:00"}'])
    transport = FileTransport(log)
    good = land(read_feed(spark, transport, PROBE), join_path(scratch, "good"),
                join_path(scratch, "good_cp"), trigger={"processingTime": "1 second"})
    failing = read_feed(spark, transport, PROBE).select(
        F.raise_error(F.lit("made-up failure")).cast("string").alias("id"), "timestamp")
    bad = land(failing, join_path(scratch, "bad"), join_path(scratch, "bad_cp"),
               trigger={"processingTime": "1 second"})
    with pytest.raises(FeedFailed) as raised:
        await_feeds({"gps": bad, "weather": good}, timeout=120)
    assert raised.value.feed == "gps"
    assert "made-up failure" in str(raised.value)
    assert not good.isActive and not bad.isActive
    assert spark.range(3).count() == 3


def test_await_returns_false_on_timeout_and_leaves_queries_running(spark, scratch):
    log = join_path(scratch, "log")
    _stage(spark, log, "a", ['{"id":"A"}'])
    query = land(read_feed(spark, FileTransport(log), PROBE), join_path(scratch, "d"),
                 join_path(scratch, "cp"), trigger={"processingTime": "1 second"})
    try:
        assert await_feeds({"probe": query}, timeout=2) is False
        assert query.isActive
    finally:
        query.stop()


def test_landing_plan_is_narrow(spark, scratch, capsys):
    log = join_path(scratch, "log")
    _stage(spark, log, "a", ['{"id":"A"}'])
    config = FleetConfig(topics={"probe": "probe_data"}, root=join_path(scratch, "root"))
    query = ingest(spark, FileTransport(log), PROBE, config, trigger=AVAILABLE_NOW)
    await_feeds({"probe": query})
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    # One parse of every message, and one of those with a field that its type cannot hold.
    assert plan.count("from_json") == 2, plan
    assert "Exchange" not in plan and "EvalPython" not in plan, plan
    assert "CollectMetrics" in plan, plan


def test_landings_report_what_they_wrote(spark, data_dir):
    from fleetstream.plans import landing
    from fleetstream.streaming.ingest import landed_metrics
    odd = os.path.join(data_dir, "odd")
    config, queries = landing.land_all(spark, odd, "metrics")
    tables = landing.landed_tables(spark, config)
    for feed, query in queries.items():
        table = tables[feed]
        all_null = table.where(" AND ".join(f"`{c}` IS NULL" for c in table.columns)).count()
        assert landed_metrics(query) == {
            "rows": table.count(), "all_null_rows": all_null,
            "null_timestamp_rows": table.where("timestamp IS NULL").count()}


def test_feed_streams_are_named_after_their_feed(spark, scratch):
    log = join_path(scratch, "log")
    _stage(spark, log, "a", ['{"id":"A","timestamp":"2026-03-01T08:10:00"}'])
    stream = read_feed(spark, FileTransport(log), PROBE)
    assert stream.select("probe.id", "probe.timestamp").columns == ["id", "timestamp"]


def test_landing_by_event_date_prunes_other_days(spark, data_dir, scratch):
    from fleetstream.plans.landing import message_log
    from fleetstream.sources.feeds import FEEDS
    from fleetstream.streaming.ingest import EVENT_DATE
    odd = os.path.join(data_dir, "odd")
    config = FleetConfig(root=join_path(scratch, "root"))
    gps = FEEDS["gps"]
    await_feeds({"gps": ingest(spark, message_log(spark, odd), gps, config, trigger=AVAILABLE_NOW,
                               partition_by_date=True)})
    plain = join_path(scratch, "plain")
    await_feeds({"gps": ingest(spark, message_log(spark, odd), gps, FleetConfig(root=plain),
                               trigger=AVAILABLE_NOW)})
    by_date = spark.read.parquet(config.data_path(gps))
    flat = read_landed(spark, FleetConfig(root=plain).data_path(gps), gps.schema)
    assert by_date.columns == [*gps.schema.names, EVENT_DATE]
    assert by_date.count() == flat.count()
    day = by_date.where(F.col(EVENT_DATE) == F.lit("2026-03-10").cast("date"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(eventDate" in plan
    expected = flat.where(F.to_date(F.date_format(F.col("timestamp"), "yyyy-MM-dd"))
                          == F.lit("2026-03-10").cast("date"))
    assert day.count() == expected.count() > 0


def test_a_feed_that_fails_to_start_is_named(spark, small_tables, scratch):
    config = FleetConfig(root=scratch)
    transport = FileTransport(small_tables, glob="feed_messages.parquet")
    await_feeds(ingest_all(spark, transport, config, trigger=AVAILABLE_NOW))
    lost = FleetConfig(root=scratch)
    os.rename(f"{scratch}/checkpoints/camera_data", f"{scratch}/checkpoints/elsewhere")
    with pytest.raises(FeedFailed, match="camera") as raised:
        ingest_all(spark, transport, lost, trigger=AVAILABLE_NOW)
    assert isinstance(raised.value.cause, LandingRefused)
