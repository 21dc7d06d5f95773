"""Publishing jobs: observations out as keyed JSON messages on the five feed topics.

In place of a per-tick producer, the whole ``observations`` table (or stream) becomes five
messages per row in one distributed plan. Messages go to a :class:`FileTransport` folder under
the run folder here; with a :class:`KafkaTransport` the same plan sends them to a broker.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.messages import encode_json
from fleetstream.operators import records
from fleetstream.plans.landing import landed_tables
from fleetstream.plans.sqltext import FEED_VALUES_SQL
from fleetstream.plans.workspace import new_run_folder
from fleetstream.sources.feeds import FEEDS, FleetConfig, join_path
from fleetstream.sources.tables import read_table, read_table_stream, spread
from fleetstream.sources.transport import PUBLISHED_COLUMNS, FileTransport, publishing_session
from fleetstream.streaming.ingest import await_feeds, ingest_all
from fleetstream.streaming.landing import AVAILABLE_NOW
from fleetstream.streaming.publish import publish, publish_stream

# Landed and built records that one task matches, at most about; more records take more tasks.
MATCHED_PER_TASK = 2_000_000


def _messages(spark: SparkSession, tables_dir: str, config: FleetConfig, stream: bool = False,
              digest: Callable[[str, Column], Column] | None = None) -> DataFrame:
    session = publishing_session(spark)
    observations = (read_table_stream(session, tables_dir, "observations")
                    if stream else spread(read_table(session, tables_dir, "observations"), "obsId"))
    devices = read_table(session, tables_dir, "devices")
    return records.to_messages(observations, devices, config.topics, digest=digest)


def publish_observations_to(spark: SparkSession, tables_dir: str, job: str,
                            built: Observation | None = None
                            ) -> tuple[FleetConfig, FileTransport, dict[str, int]]:
    """Publish every observation as five messages into a new message folder. ``built`` takes the
    checksum of the records that the messages are made from."""
    run = new_run_folder(spark, job)
    config = FleetConfig(topics=FleetConfig.from_env().topics, root=run)
    transport = FileTransport(join_path(run, "messages"))
    messages = _messages(spark, tables_dir, config, digest=_digested if built else None)
    if built:
        messages = messages.observe(built, *_checksum("digest.feed", "digest.digest"))
    counts = publish(messages, transport, config.topics.values())
    return config, transport, counts


def publish_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish five keyed JSON messages per observation; returns the messages as published."""
    config, transport, _ = publish_observations_to(spark, tables_dir, "publish_observations")
    return transport.read(spark, config.topics.values()).select(*PUBLISHED_COLUMNS)


def publish_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages written per topic, counted by the write itself."""
    _, _, counts = publish_observations_to(spark, tables_dir, "publish_delivery_counts")
    return spark.createDataFrame(list(counts.items()), "topic string, messages bigint")


def publish_observations_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish observations arriving as a stream, with a checkpoint; returns what was published."""
    run = new_run_folder(spark, "publish_observations_stream")
    config = FleetConfig(topics=FleetConfig.from_env().topics, root=run)
    transport = FileTransport(join_path(run, "messages"))
    query = publish_stream(_messages(spark, tables_dir, config, stream=True), transport,
                           join_path(run, "checkpoints", "publish"), config.topics.values(),
                           trigger=AVAILABLE_NOW)
    await_feeds({"publish": query})
    return transport.read(spark, config.topics.values()).select(*PUBLISHED_COLUMNS)


def _digested(feed: str, record: Column) -> Column:
    """The feed, and a digest of the record in the form in which the feed lands it."""
    fields = [record.getField(f.name).cast(f.dataType).alias(f.name) for f in FEEDS[feed].schema]
    digest = F.unhex(F.sha2(encode_json(F.struct(*fields)), 256))
    return F.struct(F.lit(feed).alias("feed"), digest.alias("digest"))


def _checksum(feed: str = "feed", digest: str = "digest") -> list[Column]:
    """Sums over digested records, the same in any order; other records give other sums."""
    return [F.sum(F.xxhash64(feed, F.substring(digest, start, 16)).cast("decimal(38,0)")).alias(name)
            for name, start in (("left", 1), ("right", 17))]


def built_digests(observations: DataFrame, devices: DataFrame) -> DataFrame:
    """``feed, digest`` of the five records of every observation, from one scan."""
    rows, by_feed = records.records_by_feed(observations, devices)
    return rows.select(F.inline(F.array(*(
        _digested(feed, F.struct(*columns)) for feed, columns in by_feed.items()))))


def landed_digests(landed: dict[str, DataFrame]) -> DataFrame:
    """``feed, digest`` of every landed row."""
    return reduce(DataFrame.unionByName, [
        table.select(_digested(feed, F.struct(*table.columns)).alias("r")).select("r.*")
        for feed, table in landed.items()])


def round_trip_report(published: dict[str, int], landed: DataFrame, built: DataFrame,
                      checksum: dict[str, Decimal | None] | None = None) -> DataFrame:
    """Per feed: messages published, rows landed, and landed rows without a built twin.

    ``landed`` and ``built`` hold the records as ``feed, digest``. They are matched one to one in a
    single aggregation, so no record is shuffled: the landed rows in excess of the built ones with a
    digest are the mismatches.

    Hardly any digest comes twice in what a task reads, so combining them before the shuffle would
    save nothing and hold them all in memory. They are dealt out first instead, over a number of tasks
    that follows the number of messages, and each task holds only its share.

    With ``checksum``, that of the built records, these are read and matched only if the landed
    records have another one. If they have the same, none is left over.
    """
    if checksum is not None:
        sums = landed.groupBy("feed").agg(F.count(F.lit(1)).alias("landed"), *_checksum()).collect()
        if all(sum(row[name] for row in sums) == (total or 0) for name, total in checksum.items()):
            counts = {row.feed: row.landed for row in sums}
            return landed.sparkSession.createDataFrame(
                [(feed, sent, counts.get(feed, 0), 0) for feed, sent in published.items()],
                "feed string, published bigint, landed bigint, mismatched bigint")
    rows = (landed.select("*", F.lit(1).alias("l"), F.lit(0).alias("b"))
            .unionByName(built.select("*", F.lit(0).alias("l"), F.lit(1).alias("b"))))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism,
                ceil(2 * sum(published.values()) / MATCHED_PER_TASK))
    matched = (rows.repartition(tasks, "feed", "digest")
               .groupBy("feed", "digest").agg(F.sum("l").alias("l"), F.sum("b").alias("b"))
               .groupBy("feed").agg(
                   F.sum("l").alias("landed"),
                   F.sum(F.greatest(F.col("l") - F.col("b"), F.lit(0))).alias("mismatched")))
    counts = rows.sparkSession.createDataFrame(
        list(published.items()), "feed string, published bigint")
    return counts.join(matched, "feed", "left").select(
        "feed", "published", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("landed", "mismatched")))


def publish_then_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish observations, land the five topics, and check the landed records against the
    built ones; ``mismatched`` is 0 when the JSON round trip keeps every value."""
    checksum = Observation("built")
    config, transport, counts = publish_observations_to(spark, tables_dir, "publish_then_ingest", checksum)
    await_feeds(ingest_all(spark, transport, config, trigger=AVAILABLE_NOW))
    built = built_digests(spread(read_table(spark, tables_dir, "observations"), "obsId"),
                          read_table(spark, tables_dir, "devices"))
    published = {name: counts[config.topic(name)] for name in FEEDS}
    return round_trip_report(published, landed_digests(landed_tables(spark, config)), built, checksum.get)


# Reference SQL (DuckDB, over the input tables as views named after them): what the jobs
# above return, for tests.

MESSAGES_PER_TOPIC_SQL = f"""
SELECT f.topic, (SELECT count(*) FROM observations) AS messages
FROM (VALUES {FEED_VALUES_SQL}) f(feed, topic)
"""

ROUND_TRIP_SQL = f"""
SELECT f.feed, (SELECT count(*) FROM observations) AS published,
       (SELECT count(*) FROM observations) AS landed, 0 AS mismatched
FROM (VALUES {FEED_VALUES_SQL}) f(feed, topic)
"""
