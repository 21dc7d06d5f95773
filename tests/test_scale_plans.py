"""Plan shapes that matter at scale: pruning and pushdown, hot keys, stream recovery."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from fleetstream.operators import records
from fleetstream.operators.devices import with_device
from fleetstream.plans import publishing
from fleetstream.sources.feeds import join_path
from fleetstream.sources.tables import read_table, read_table_stream
from fleetstream.sources.transport import FileTransport
from fleetstream.streaming.ingest import await_feeds
from fleetstream.streaming.landing import AVAILABLE_NOW, land, read_landed
from fleetstream.streaming.publish import publish_stream


def test_hot_device_partitions_are_split_when_the_registry_is_large(spark):
    # Made-up readings: device 1 holds most rows, as a hot device would.
    obs = spark.range(200_000).select(
        F.col("id").alias("obsId"),
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 997).cast("bigint")
        .alias("deviceId"))
    devices = spark.range(1, 997).select(
        F.col("id").alias("deviceId"), F.concat(F.lit("PL-"), F.col("id")).alias("controlPlate"),
        F.lit("Make").alias("deviceType"), F.lit("Model").alias("model"),
        F.lit(2020).alias("year"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = with_device(obs, devices, max_broadcast_bytes=0)
        assert joined.count() == 200_000
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "SortMergeJoin" in final and "AQEShuffleRead skewed" in final, final


def _stage_portions(spark, source, name, portions=3):
    """Split a table into portions that the caller releases one at a time."""
    table = read_table(spark, source, name).withColumn("_portion", F.col("obsId") % portions)
    return [table.where(F.col("_portion") == i).drop("_portion") for i in range(portions)]


def test_streams_resume_after_a_stop_without_loss_or_repeats(spark, small_tables, scratch):
    tables = join_path(scratch, "tables")
    devices = read_table(spark, small_tables, "devices")
    devices.write.parquet(join_path(tables, "devices.parquet"))
    portions = _stage_portions(spark, small_tables, "observations")
    path = join_path(tables, "observations.parquet")
    topics = ["vehicle_data", "gps_data", "camera_data", "weather_data", "emergency_data"]
    out, published = join_path(scratch, "enriched"), FileTransport(join_path(scratch, "messages"))
    for i, portion in enumerate(portions):
        portion.coalesce(1).write.mode("append").parquet(path)
        stream = read_table_stream(spark, tables, "observations")
        await_feeds({"enrich": land(with_device(stream, devices), out, join_path(scratch, "cp1"),
                                    trigger=AVAILABLE_NOW)})
        await_feeds({"publish": publish_stream(records.to_messages(stream, devices), published,
                                               join_path(scratch, "cp2"), topics,
                                               trigger=AVAILABLE_NOW)})
        if i == 0:
            await_feeds({"enrich": land(with_device(stream, devices), out,
                                        join_path(scratch, "cp1"), trigger=AVAILABLE_NOW)})
    obs = read_table(spark, small_tables, "observations")
    expected = with_device(obs, devices)
    assert_same_rows(rows_of(read_landed(spark, out, expected.schema)), rows_of(expected))
    batch = records.to_messages(obs, devices)
    assert_same_rows(rows_of(published.read(spark, topics).select("topic", "key", "value")),
                     rows_of(batch))


def test_publishing_scans_observations_once(spark, small_tables):
    obs = read_table(spark, small_tables, "observations")
    devices = read_table(spark, small_tables, "devices")
    for rows in (records.to_messages(obs, devices), publishing.built_digests(obs, devices)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("observations.parquet") == 1 and plan.count("devices.parquet") == 1
        assert "Union" not in plan


def test_kafka_without_its_connector_fails_clearly(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from fleetstream.sources.transport import KafkaTransport
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        KafkaTransport("localhost:9092").read_stream(spark, ["gps_data"])
