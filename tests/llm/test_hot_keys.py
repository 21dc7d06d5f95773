"""Copies of one very common text, and links of one very common node, are spread over several tasks."""

import pytest
from pyspark.sql import functions as F

from fleetstream.llm import components, exact_dedup, simhash


@pytest.fixture()
def small_partitions(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("operation", [exact_dedup.exact_duplicates, simhash.near_duplicates])
def test_a_very_common_text_is_split(spark, small_partitions, operation):
    # Made up: four of five rows share a text.
    docs = spark.range(0, 20_000, 1, 8).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 5 == 0, F.concat(F.lit("text number "), F.col("id"))).otherwise("the same words").alias("text"))
    assert "SortMergeJoin(skew=true)" in executed_plan(operation(docs))


def test_a_very_common_node_is_split(spark, small_partitions):
    links = spark.range(1, 40_000, 1, 8).select(F.lit(0).cast("long").alias("low"), F.col("id").alias("high"))
    joined = components._stars(links, upward=True)
    assert "SortMergeJoin(skew=true)" in executed_plan(joined)
