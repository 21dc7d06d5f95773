"""The message log as a folder of part files, old files, restarts, and the landing command."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F
from fleetstream import land as land_command
from fleetstream.functions.messages import decode_json
from fleetstream.plans import landing
from fleetstream.sources.feeds import FEEDS, GPS, FleetConfig
from fleetstream.sources.tables import read_table
from fleetstream.sources.transport import KafkaTransport
from fleetstream.streaming.ingest import await_feeds, ingest
from fleetstream.streaming.landing import AVAILABLE_NOW, LandingRefused, read_landed


@pytest.fixture()
def log_folder(spark, small_tables, scratch):
    """The small tables' log written as a folder of part files."""
    read_table(spark, small_tables, "feed_messages").repartition(3).write.parquet(
        f"{scratch}/feed_messages.parquet")
    return scratch


def test_a_missing_log_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        landing.ingest_gps(spark, scratch)


def test_old_files_land_and_outdated_checkpoints_are_refused(spark, log_folder):
    log = f"{log_folder}/feed_messages.parquet"
    config = FleetConfig(root=f"{log_folder}/landed")
    data, checkpoint = config.data_path(GPS), config.checkpoint_path(GPS)

    def land():
        await_feeds({"gps": ingest(spark, landing.message_log(spark, log_folder), GPS, config,
                                   trigger=AVAILABLE_NOW)})
        return read_landed(spark, data, GPS.schema).count()

    once = land()
    os.rename(checkpoint, f"{checkpoint}-first")
    shutil.copytree(f"{checkpoint}-first", checkpoint)
    part = next(name for name in os.listdir(log) if name.startswith("part-"))
    shutil.copy(f"{log}/{part}", f"{log}/part-old.parquet")
    month_ago = time.time() - 30 * 86_400
    os.utime(f"{log}/part-old.parquet", (month_ago, month_ago))
    copied = spark.read.parquet(f"{log}/{part}").where(F.col("topic") == GPS.topic).count()
    assert copied and land() == once + copied

    # A crash after the batch was written, but before the checkpoint recorded its commit.
    for name in ("1", ".1.crc"):
        os.rename(f"{checkpoint}/commits/{name}", f"{log_folder}/commit-{name}")
    assert land() == once + copied
    for outdated in (f"{checkpoint}-first", None):
        os.rename(checkpoint, f"{log_folder}/aside-{outdated is None}")
        if outdated:
            shutil.copytree(outdated, checkpoint)
        with pytest.raises(LandingRefused):
            land()
    assert read_landed(spark, data, GPS.schema).count() == once + copied


def test_a_feed_without_event_times_has_no_watermark(spark, small_tables, scratch):
    log = read_table(spark, small_tables, "feed_messages")
    log.withColumn("value", F.when(F.col("topic") == GPS.topic, F.lit(None)).otherwise(F.col("value"))
                   ).write.parquet(f"{scratch}/feed_messages.parquet")
    feeds = {row.feed for row in landing.feed_watermarks(spark, scratch).collect()}
    assert feeds == set(FEEDS) - {"gps"}


@pytest.mark.parametrize("text, field, value", [
    ('{"timestamp":"10:15:30"}', "timestamp", None),
    ('{"speed":"NaN"}', "speed", None),
    ('{"speed":"Infinity"}', "speed", None),
    ("{'id':'a'}", "id", None),
    ('{"speed":"x","id":"a"}', "id", "a"),
    ('{"timestamp":"2026-03-01T10:15:30+09:00"}', "timestamp", 1772327730),
    ('{"timestamp":"2026-03-01T10:15:30.25"}', "timestamp", 1772360130),
    ('{"timestamp":1772323200}', "timestamp", 1772323200)])
def test_json_that_fields_cannot_hold_is_null(spark, text, field, value):
    """Messages made up for the test."""
    column = decode_json(F.lit(text), GPS.schema)[field]
    column = F.unix_seconds(column) if field == "timestamp" else column
    assert spark.range(1).select(column).first()[0] == value


def test_the_landing_command(spark, log_folder, small_tables):
    arguments = [f"{log_folder}/live", "--log-folder", f"{log_folder}/feed_messages.parquet", "--trigger", "once"]
    for _ in range(2):
        land_command.main(arguments)
    config = FleetConfig(root=f"{log_folder}/live")
    rows = {r.topic: r["count"] for r in
            read_table(spark, small_tables, "feed_messages").groupBy("topic").count().collect()}
    assert {f.topic: t.count() for f, t in zip(FEEDS.values(), landing.landed_tables(spark, config).values())} == rows
    os.rename(f"{log_folder}/live/checkpoints", f"{log_folder}/gone")
    with pytest.raises(SystemExit, match="vehicle"):
        land_command.main(arguments)


def test_broker_settings_reach_the_sink():
    transport = KafkaTransport("b:1", options={"kafka.security.protocol": "SSL", "minPartitions": "9"})
    assert transport.sink_options() == {"kafka.bootstrap.servers": "b:1", "kafka.security.protocol": "SSL"}
    assert transport.source_options(["t"])["minPartitions"] == "9"
