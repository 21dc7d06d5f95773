import json
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, rows_of
from fleetstream.plans import publishing
from fleetstream.sources.feeds import FEEDS
from fleetstream.sources.tables import read_table, table_path
from fleetstream.sources.transport import publishing_session


def _parsed(rows):
    return [(topic, bytes(key).decode("utf-8"),
             json.dumps(json.loads(bytes(value)), sort_keys=True))
            for topic, key, value in rows]


def test_publish_then_ingest_round_trip_is_exact(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    got = rows_of(publishing.publish_then_ingest(spark, odd))
    assert_same_rows(got, duckdb_rows(odd, publishing.ROUND_TRIP_SQL, ["observations"]))


def test_delivery_counts_match_observations(spark, small_tables):
    got = rows_of(publishing.publish_delivery_counts(spark, small_tables))
    expected = duckdb_rows(small_tables, publishing.MESSAGES_PER_TOPIC_SQL, ["observations"])
    assert_same_rows(got, expected)


def test_stream_publishes_the_batch_messages(spark, small_tables):
    batch = _parsed(rows_of(publishing.publish_observations(spark, small_tables)))
    stream = _parsed(rows_of(publishing.publish_observations_stream(spark, small_tables)))
    assert_same_rows(stream, batch)
    observations = duckdb_rows(small_tables, "SELECT count(*) FROM observations", ["observations"])
    assert len(batch) == 5 * observations[0][0]


def test_stream_reports_messages_per_topic(spark, small_tables, scratch):
    from fleetstream.operators.records import to_messages
    from fleetstream.sources.feeds import FEEDS, join_path
    from fleetstream.sources.tables import read_table, read_table_stream
    from fleetstream.sources.transport import FileTransport
    from fleetstream.streaming.ingest import await_feeds
    from fleetstream.streaming.landing import AVAILABLE_NOW
    from fleetstream.streaming.publish import delivered_per_topic, publish_stream

    topics = [f.topic for f in FEEDS.values()]
    messages = to_messages(read_table_stream(spark, small_tables, "observations"),
                           read_table(spark, small_tables, "devices"))
    query = publish_stream(messages, FileTransport(join_path(scratch, "out")),
                           join_path(scratch, "cp"), topics, trigger=AVAILABLE_NOW)
    await_feeds({"publish": query})
    rows = read_table(spark, small_tables, "observations").count()
    assert delivered_per_topic(query, topics) == {t: rows for t in topics}


def test_a_replay_publishes_the_same_messages(spark, small_tables):
    first = rows_of(publishing.publish_observations(spark, small_tables))
    second = rows_of(publishing.publish_observations(spark, small_tables))
    assert_same_rows(_parsed(second), _parsed(first))


def test_an_altered_row_is_reported_as_a_mismatch(spark):
    """Records made up for the test."""
    from fleetstream.plans.publishing import landed_digests, round_trip_report
    from fleetstream.sources.feeds import FEEDS

    def camera(*snapshots):
        return spark.createDataFrame([("id", 1, "2", None, text) for text in snapshots],
                                     FEEDS["camera"].schema)

    built = landed_digests({"camera": camera("a", "b", "b", None)})
    for landed, expected in ((camera("b", None, "a", "b"), 0), (camera("a", "b", "c", None), 1),
                             (camera("a", "a", "b", None), 1)):
        rows = round_trip_report({"camera": 4}, landed_digests({"camera": landed}), built).collect()
        assert [tuple(r) for r in rows] == [("camera", 4, 4, expected)]


def test_records_are_dealt_out_by_their_number_before_they_are_matched(spark, monkeypatch):
    """Digests made up for the test."""
    monkeypatch.setattr(publishing, "MATCHED_PER_TASK", 100)
    digests = spark.range(2_000).selectExpr("'camera' AS feed", "unhex(sha2(string(id), 256)) AS digest")
    report = publishing.round_trip_report({"camera": 2_000}, digests, digests)
    plan = report._jdf.queryExecution().executedPlan().toString()
    _, below = re.split(r"Exchange hashpartitioning\(feed#\d+, digest#\d+, 40\)", plan)
    assert "Aggregate" not in below
    assert [tuple(r) for r in report.collect()] == [("camera", 2_000, 2_000, 0)]


def _written_without_a_sort(spark, messages):
    from fleetstream.sources.feeds import FEEDS
    key = "spark.sql.maxConcurrentOutputFileWriters"
    return (int(messages.sparkSession.conf.get(key)) >= len(FEEDS)
            and int(spark.conf.get(key)) == 0)


def test_messages_go_to_their_topics_without_a_sort(spark, small_tables, monkeypatch):
    sent = []
    monkeypatch.setattr(publishing, "publish", lambda messages, *_: sent.append(messages) or {})
    publishing.publish_observations_to(spark, small_tables, "publish_observations")
    assert _written_without_a_sort(spark, sent[0])


def test_a_publishing_session_keeps_the_settings_of_its_origin(spark):
    origin = spark.newSession()
    origin.conf.set("spark.sql.shuffle.partitions", "3")
    origin.conf.set("fs.example.endpoint", "here")
    session = publishing_session(origin)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.get("fs.example.endpoint") == "here"
    assert session.conf.get("parquet.block.size") == str(32 * 1024 * 1024)
    assert origin.conf.get("parquet.block.size", None) is None


def _odd_tables(spark, small_tables, folder):
    """Tables of some observations, made up for the test: repeated, and with hardly anything but their id."""
    observations = read_table(spark, small_tables, "observations").limit(20)
    kept = ("obsId", "deviceId", "timestamp")
    bare = observations.select(*(F.col(c) if c in kept else F.lit(None).cast(t).alias(c)
                                 for c, t in observations.dtypes))
    observations.union(observations).union(bare).write.parquet(table_path(folder, "observations"))
    read_table(spark, small_tables, "devices").write.parquet(table_path(folder, "devices"))
    return folder


def test_observations_are_not_read_again_when_their_records_landed_unchanged(spark, small_tables, scratch):
    report = publishing.publish_then_ingest(spark, _odd_tables(spark, small_tables, scratch))
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()
    assert sorted(rows_of(report)) == [(feed, 60, 60, 0) for feed in sorted(FEEDS)]


def test_without_observations_nothing_lands(spark, small_tables, scratch):
    for name, rows in (("observations", 0), ("devices", 5)):
        read_table(spark, small_tables, name).limit(rows).write.parquet(table_path(scratch, name))
    got = rows_of(publishing.publish_then_ingest(spark, scratch))
    assert sorted(got) == [(feed, 0, 0, 0) for feed in sorted(FEEDS)]


def test_mismatches_are_counted_when_the_checksums_differ(spark):
    """Digests made up for the test."""
    def digests(*texts):
        return spark.createDataFrame([("camera", text) for text in texts], "feed string, text string").selectExpr(
            "feed", "unhex(sha2(text, 256)) AS digest")

    built = digests("a", "b", "b")
    checksum = built.agg(*publishing._checksum()).first().asDict()
    for landed, expected in ((("b", "a", "b"), (3, 0)), (("a", "a", "b"), (3, 1)), (("a", "b"), (2, 0)),
                             (("a", "b", "b", "b"), (4, 1)), (("c", "d", "b"), (3, 2))):
        report = publishing.round_trip_report({"camera": 3}, digests(*landed), built, checksum)
        assert rows_of(report) == [("camera", 3, *expected)]
