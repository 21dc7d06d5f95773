"""Reports over landed feeds and published messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def landing_quality(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: rows landed, all-null rows (bad messages), rows without event time, and rows
    whose non-null record id repeats an earlier one.

    Each feed is one aggregation; the distinct count of ids combines map-side first, so even an
    id repeated across a large share of rows never gathers in one task.
    """
    parts = []
    for feed, table in landed.items():
        all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in table.columns])
        parts.append(table.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(all_null).alias("all_null_rows"),
            F.count_if(F.col("timestamp").isNull()).alias("null_timestamp_rows"),
            (F.count("id") - F.count_distinct("id")).alias("repeated_id_rows"),
        ).select(F.lit(feed).alias("feed"), "rows", "all_null_rows", "null_timestamp_rows",
                 "repeated_id_rows"))
    return reduce(DataFrame.unionByName, parts)


def delivery_counts(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Messages per topic in a message table, with a zero row for a listed topic that has none."""
    topics = list(topics)
    spark: SparkSession = messages.sparkSession
    counted = (messages.where(F.col("topic").isin(topics)).groupBy("topic")
               .agg(F.count(F.lit(1)).alias("messages")))
    listed = spark.createDataFrame([(t,) for t in topics], "topic string")
    return (listed.join(counted, "topic", "left")
            .select("topic", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


def duplicate_deliveries(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Per topic: messages, distinct messages (same key and value count once, nulls included),
    and the extra copies a redelivering producer or broker added.

    Copies are grouped on SHA-256 digests of key and value, so no message body is shuffled; the
    grouping combines map-side, so a message delivered very many times never gathers its copies in
    one task.
    """
    topics = list(topics)
    spark: SparkSession = messages.sparkSession
    copies = (messages.where(F.col("topic").isin(topics))
              .groupBy("topic", F.sha2("key", 256), F.sha2("value", 256)).agg(F.count(F.lit(1)).alias("n")))
    counted = copies.groupBy("topic").agg(F.sum("n").alias("messages"),
                                          F.count(F.lit(1)).alias("distinct_messages"))
    listed = spark.createDataFrame([(t,) for t in topics], "topic string")
    joined = listed.join(counted, "topic", "left")
    messages_col = F.coalesce("messages", F.lit(0)).cast("bigint")
    distinct_col = F.coalesce("distinct_messages", F.lit(0)).cast("bigint")
    return joined.select("topic", messages_col.alias("messages"),
                         distinct_col.alias("distinct_messages"),
                         (messages_col - distinct_col).alias("redelivered"))


# Smallest gap between two ticks of one device, in seconds.
TICK_SPACING_SECONDS = 30


def tick_completeness(records: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Per feed: ticks seen in any feed, ticks this feed reported, ticks it is missing from, and
    its records that cannot be placed in a tick (no device or no event time).

    ``records`` has ``feed, deviceId, timestamp``. Every feed of a tick carries the tick's event
    time, though a time sent as epoch seconds loses its fraction; a device's ticks are at least
    ``TICK_SPACING_SECONDS`` apart, so a tick is one (deviceId, event time to the second) pair.

    One pass: records are grouped once, placed ones by tick (a group holds at most one entry per
    feed) and unplaced ones by feed (a count, combined map-side); each group is then checked
    against every feed in one small aggregation.
    """
    feeds = list(feeds)
    spark: SparkSession = records.sparkSession
    placed = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    groups = (records.select(
        "feed",
        F.when(placed, F.col("deviceId")).alias("deviceId"),
        F.when(placed, F.date_trunc("second", "timestamp")).alias("tick"),
        F.when(~placed, F.col("feed")).alias("unplacedFeed"))
        .groupBy("deviceId", "tick", "unplacedFeed")
        .agg(F.collect_set("feed").alias("present"), F.count(F.lit(1)).alias("records")))
    is_tick = F.col("unplacedFeed").isNull()
    has_feed = F.array_contains("present", F.col("feed"))
    per_feed = (groups.select(F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"),
                              "present", "unplacedFeed", "records")
                .groupBy("feed").agg(
                    F.count_if(is_tick).alias("ticks"),
                    F.count_if(is_tick & has_feed).alias("present"),
                    F.count_if(is_tick & ~has_feed).alias("missing"),
                    F.sum(F.when(F.col("unplacedFeed") == F.col("feed"), F.col("records"))
                          .otherwise(F.lit(0))).alias("unplaced_records")))
    names = spark.createDataFrame([(f,) for f in feeds], "feed string")
    return (names.join(per_feed, "feed", "left")
            .select("feed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("ticks", "present", "missing", "unplaced_records")]))


# Quantiles of message lateness reported per feed, and the rank accuracy of their sketches.
LATENESS_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def feed_lateness(records: DataFrame, feeds: Iterable[str], delay_seconds: float = 60.0
                  ) -> DataFrame:
    """Per feed: how long after its event time each message reached the broker.

    ``records`` has ``feed, brokerTime, timestamp``. Lateness is ``brokerTime - timestamp`` in
    seconds. Reported: messages, messages with an event time, lateness quantiles (mergeable
    sketches, rank error about 1/``QUANTILE_ACCURACY``), the largest lateness, messages later
    than ``delay_seconds`` (the watermark delay) and messages stamped after they arrived.
    """
    feeds = list(feeds)
    spark: SparkSession = records.sparkSession
    seconds = ((F.unix_micros("brokerTime") - F.unix_micros("timestamp")) / F.lit(1e6))
    quantiles = F.percentile_approx(seconds, list(LATENESS_QUANTILES), QUANTILE_ACCURACY)
    stats = (records.groupBy("feed").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("timestamp").alias("timed"),
        quantiles.alias("q"),
        F.max(seconds).alias("max_seconds"),
        F.count_if(seconds > F.lit(delay_seconds)).alias("beyond_delay"),
        F.count_if(seconds < F.lit(0.0)).alias("ahead_of_broker")))
    names = spark.createDataFrame([(f,) for f in feeds], "feed string")
    labels = [f"p{int(q * 100)}_seconds" for q in LATENESS_QUANTILES]
    return names.join(stats, "feed", "left").select(
        "feed",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("timed", F.lit(0)).cast("bigint").alias("timed"),
        *[F.col("q")[i].alias(label) for i, label in enumerate(labels)],
        "max_seconds",
        F.coalesce("beyond_delay", F.lit(0)).cast("bigint").alias("beyond_delay"),
        F.coalesce("ahead_of_broker", F.lit(0)).cast("bigint").alias("ahead_of_broker"))


# Width of the arrival blocks used by ``late_for_watermark``, in seconds of broker time.
ARRIVAL_BLOCK_SECONDS = 1


def late_for_watermark(records: DataFrame, feeds: Iterable[str], delay_seconds: float = 60.0,
                       block_seconds: int = ARRIVAL_BLOCK_SECONDS) -> DataFrame:
    """Per feed: messages a windowed consumer with a watermark of ``delay_seconds`` would drop.

    ``records`` has ``feed, brokerTime, partition, offset, timestamp``. Within a feed, messages
    arrive in the order (brokerTime, partition, offset). A message is late when its event time is
    more than the delay behind the largest event time that arrived before it. Reported: messages,
    messages with an event time, late messages, and the largest lag behind that maximum in
    seconds.

    Plan: arrivals are cut into blocks of ``block_seconds`` of broker time and partitioned once on
    (feed, block). The running maximum inside a block and the block maxima come from that
    partitioning; the maximum over earlier blocks comes from two levels of small tables, blocks
    within a day and days. A task holds at most one feed's arrivals within ``block_seconds``, which the topic's
    append rate bounds, and never a feed's whole history.
    """
    feeds = list(feeds)
    spark: SparkSession = records.sparkSession
    block = F.coalesce(F.floor(F.unix_micros("brokerTime") / F.lit(block_seconds * 1_000_000)),
                       F.lit(0)).alias("block")
    arrivals = (records.select("feed", "brokerTime", "partition", "offset", "timestamp", block)
                .repartition("feed", "block"))
    order = (Window.partitionBy("feed", "block")
             .orderBy("brokerTime", "partition", "offset")
             .rowsBetween(Window.unboundedPreceding, -1))
    within = arrivals.select("feed", "block", "timestamp",
                             F.max("timestamp").over(order).alias("before_in_block"))
    day = F.floor(F.col("block") * F.lit(block_seconds) / F.lit(86_400)).alias("day")
    earlier = (Window.partitionBy("feed", "day").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    earlier_days = (Window.partitionBy("feed").orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    # Block maxima come from the windowed rows (the running value is itself a maximum over the
    # block, so including it changes nothing), which keeps the window in both uses and lets them
    # share one shuffle of the arrivals.
    block_max = F.max(F.greatest("timestamp", "before_in_block")).alias("block_max")
    blocks = (within.groupBy("feed", "block").agg(block_max)
              .select("feed", "block", "block_max", day))
    days = (blocks.groupBy("feed", "day").agg(F.max("block_max").alias("day_max"))
            .select("feed", "day", F.max("day_max").over(earlier_days).alias("before_day")))
    blocks = (blocks.withColumn("before_in_day", F.max("block_max").over(earlier))
              .join(days, ["feed", "day"])
              .select("feed", "block", F.greatest("before_in_day", "before_day").alias("before_block")))
    seen = within.join(blocks, ["feed", "block"])
    before = F.greatest("before_in_block", "before_block")
    lag = (F.unix_micros(before) - F.unix_micros("timestamp")) / F.lit(1e6)
    stats = seen.groupBy("feed").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("timestamp").alias("timed"),
        F.count_if(lag > F.lit(delay_seconds)).alias("late"),
        F.max(lag).alias("max_lag_seconds"))
    names = spark.createDataFrame([(f,) for f in feeds], "feed string")
    return names.join(stats, "feed", "left").select(
        "feed",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("messages", "timed", "late")],
        "max_lag_seconds")
