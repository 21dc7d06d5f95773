"""Landing jobs: the recorded message log of the five feed topics into five Parquet tables.

Every job reads ``<tables_dir>/feed_messages.parquet`` (a broker log of envelope rows) as a
stream through :class:`FileTransport`, runs until the log is drained (``availableNow``) and
returns what it landed, read back through the sink log. Against a live broker the same code runs
with a :class:`KafkaTransport` and a processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.operators.quality import landing_quality
from fleetstream.plans.sqltext import FEED_VALUES_SQL
from fleetstream.plans.workspace import new_run_folder
from fleetstream.sources.feeds import (FEEDS, GPS, VEHICLE, VEHICLE_WITH_POSITION_SCHEMA, Feed,
                                       FleetConfig)
from fleetstream.sources.files import exists, is_file
from fleetstream.sources.tables import table_path
from fleetstream.sources.transport import FileTransport
from fleetstream.streaming.ingest import (await_feeds, current_watermark_ms, ingest, ingest_all,
                                          read_feed)
from fleetstream.streaming.landing import (AVAILABLE_NOW, LandingRefused, checkpoint_batches,
                                           land, read_landed, sink_batches)

MESSAGE_LOG = "feed_messages"


# Log files per micro-batch when a landing drains a recorded log: a backlog of many files is
# landed in several committed batches, so a failure repeats one batch, not the whole backlog.
LOG_FILES_PER_BATCH = 1000


def message_log(spark: SparkSession, tables_dir: str) -> FileTransport:
    """The recorded broker log kept as ``feed_messages.parquet`` in ``tables_dir``.

    The log is one Parquet file or a folder of them; without either this raises.
    """
    path = table_path(tables_dir, MESSAGE_LOG)
    if is_file(spark, path):
        return FileTransport(tables_dir, glob=f"{MESSAGE_LOG}.parquet",
                             max_files_per_trigger=LOG_FILES_PER_BATCH)
    if not exists(spark, path):
        raise FileNotFoundError(f"no message log at {path}")
    return FileTransport(path, max_files_per_trigger=LOG_FILES_PER_BATCH)


def land_feed(spark: SparkSession, tables_dir: str, feed: Feed, job: str,
              schema: T.StructType | None = None, time_zone: str = "UTC") -> DataFrame:
    """Land one feed from the log until it is drained; returns the landed table."""
    config = FleetConfig(root=new_run_folder(spark, job))
    query = ingest(spark, message_log(spark, tables_dir), feed, config, trigger=AVAILABLE_NOW,
                   schema=schema, time_zone=time_zone)
    await_feeds({feed.name: query})
    return read_landed(spark, config.data_path(feed), schema or feed.schema)


def ingest_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle identity records, seven columns; the position the messages carry is not kept."""
    return land_feed(spark, tables_dir, FEEDS["vehicle"], "ingest_vehicle")


def ingest_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, speed, heading and fix quality; ``accuracy`` stays text such as ``+-4m``."""
    return land_feed(spark, tables_dir, FEEDS["gps"], "ingest_gps")


def ingest_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera snapshot records; the numeric camera id lands as text."""
    return land_feed(spark, tables_dir, FEEDS["camera"], "ingest_camera")


def ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located weather readings, text kept as sent."""
    return land_feed(spark, tables_dir, FEEDS["weather"], "ingest_weather")


def ingest_emergency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident status records; rows without an incident keep the text ``None``."""
    return land_feed(spark, tables_dir, FEEDS["emergency"], "ingest_emergency")


def ingest_vehicle_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle topic landed with the wider message layout that keeps latitude and longitude."""
    return land_feed(spark, tables_dir, VEHICLE, "ingest_vehicle_with_position",
                     schema=VEHICLE_WITH_POSITION_SCHEMA)


def ingest_gps_producer_zone(spark: SparkSession, tables_dir: str,
                             producer_zone: str = "+09:00") -> DataFrame:
    """The gps topic landed with the producers' zone, so offset-less times become true instants."""
    return land_feed(spark, tables_dir, GPS, "ingest_gps_producer_zone", time_zone=producer_zone)


def land_all(spark: SparkSession, tables_dir: str, job: str,
             config: FleetConfig | None = None) -> tuple[FleetConfig, dict]:
    """Land the five feeds at once from the log, watch them until drained."""
    config = config or FleetConfig()
    config = FleetConfig(config.bootstrap_servers, config.topics, new_run_folder(spark, job))
    queries = ingest_all(spark, message_log(spark, tables_dir), config, trigger=AVAILABLE_NOW)
    await_feeds(queries)
    return config, queries


def landed_tables(spark: SparkSession, config: FleetConfig) -> dict[str, DataFrame]:
    return {name: read_landed(spark, config.data_path(feed), feed.schema)
            for name, feed in FEEDS.items()}


def landed_row_counts(spark: SparkSession, config: FleetConfig) -> DataFrame:
    """One row per feed: feed, topic, rows landed."""
    parts = [table.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("feed"), F.lit(config.topic(name)).alias("topic"), "rows")
             for name, table in landed_tables(spark, config).items()]
    return reduce(DataFrame.unionByName, parts)


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all five feeds in one session and report rows landed per feed."""
    config, _ = land_all(spark, tables_dir, "ingest_all_feeds", FleetConfig.from_env())
    return landed_row_counts(spark, config)


def land_live_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the live landing (``fleetstream/land.py``) holds once it has read the whole log: per
    feed its topic, the rows landed and the latest event time."""
    config, _ = land_all(spark, tables_dir, "land_live_topics", FleetConfig.from_env())
    parts = [table.agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("latest"))
             .select(F.lit(name).alias("feed"), F.lit(config.topic(name)).alias("topic"), "rows", "latest")
             for name, table in landed_tables(spark, config).items()]
    return reduce(DataFrame.unionByName, parts)


def feed_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's event-time watermark once its landing has processed the whole log."""
    _, queries = land_all(spark, tables_dir, "feed_watermarks", FleetConfig.from_env())
    rows = [(name, ms) for name, query in queries.items()
            if (ms := current_watermark_ms(query, FEEDS[name].delay)) is not None]
    report = spark.createDataFrame(rows, "feed string, watermark_ms bigint")
    return report.select("feed", F.timestamp_millis("watermark_ms").alias("watermark"))


def ingest_refuse_new_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the gps feed, then try again into the same folder with a new checkpoint.

    The second start is refused instead of silently skipping data. The report gives the feed,
    the committed log entries of its folder and of each checkpoint, whether the restart was
    refused, why, and the rows in the folder afterwards (unchanged by the refused start).
    """
    feed = GPS
    config = FleetConfig(root=new_run_folder(spark, "ingest_refuse_new_checkpoint"))
    data, first = config.data_path(feed), config.checkpoint_path(feed)
    await_feeds({feed.name: ingest(spark, message_log(spark, tables_dir), feed, config,
                                   trigger=AVAILABLE_NOW)})
    fresh = f"{first}_new"
    refused, reason = False, None
    try:
        query = land(read_feed(spark, message_log(spark, tables_dir), feed), data, fresh,
                     trigger=AVAILABLE_NOW)
        await_feeds({feed.name: query})
    except LandingRefused as err:
        refused, reason = True, str(err)
    landed_rows = read_landed(spark, data, feed.schema).count()
    row = (feed.name, sink_batches(spark, data), checkpoint_batches(spark, first),
           checkpoint_batches(spark, fresh), refused, reason, landed_rows)
    return spark.createDataFrame(
        [row], "feed string, data_batches bigint, checkpoint_batches bigint, "
               "new_checkpoint_batches bigint, refused boolean, reason string, rows bigint")


def landing_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the five feeds, then count per feed the rows, all-null rows (bad messages), rows
    without event time and rows repeating a record id; the landed tables stay as they are."""
    config, _ = land_all(spark, tables_dir, "landing_quality_counts", FleetConfig.from_env())
    return landing_quality(landed_tables(spark, config))


# Reference SQL (DuckDB, over the input tables as views named after them): what the jobs
# above return, for tests.

LANDED_ROWS_PER_FEED_SQL = f"""
SELECT f.feed, f.topic, count(m.topic) AS rows
FROM (VALUES {FEED_VALUES_SQL}) f(feed, topic) LEFT JOIN feed_messages m ON m.topic = f.topic
GROUP BY f.feed, f.topic
"""
