"""Message transports: where feed messages are read from and published to.

Both transports speak the same envelope, the row shape of a message broker's log:
``key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``. Landing jobs use only ``value``; publishing writes ``topic, key, value``.

* :class:`KafkaTransport` subscribes to and publishes on a Kafka cluster through Spark's Kafka
  connector (``org.apache.spark:spark-sql-kafka-0-10_2.13`` must be on the classpath).
* :class:`FileTransport` keeps the log as Parquet files in a folder on any Hadoop file system.
  It serves replays and backfills of a recorded log, and environments without a broker.
  Published messages are laid out as ``topic=<name>/`` folders, so that reading one topic
  prunes the others, as a topic subscription would. Build the messages in a
  :func:`publishing_session`, or each task sorts all of its messages by topic before it writes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.sources.files import ANY_AGE

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PUBLISHED_COLUMNS = ("topic", "key", "value")

# Topics that a task writes side by side, each to its own file; with more, it sorts the rest by topic.
MAX_OPEN_TOPICS = 16
# Bytes of a topic's messages that a task holds back until it writes them.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def publishing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which tasks write messages to their topics' files
    as they come.

    A message is many times as large as what it is made from, so sorting a task's messages by topic
    first, as Spark does by default, takes memory that grows with the task's input. The setting
    belongs to the session that the messages are built in, and a stream needs it for as long as it
    runs, hence a session of its own: other writes in ``spark`` stay as they are.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_TOPICS)
    session.conf.set("parquet.block.size", ROW_GROUP_BYTES)
    return session


def _topic_filter(topics: Iterable[str]) -> Column:
    return F.col("topic").isin(list(topics))


@dataclass(frozen=True)
class FileTransport:
    """A message log stored as Parquet files of envelope rows under ``folder``.

    ``glob`` restricts the log to matching file names, for a folder that holds other files too.
    ``max_files_per_trigger`` bounds the size of each micro-batch when the log is streamed.
    """

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def _reader(self, reader):
        reader = reader.schema(ENVELOPE_SCHEMA)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        return reader

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        """Batch read of every message on ``topics``."""
        return self._reader(spark.read).parquet(self.folder).where(_topic_filter(topics))

    def read_stream(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        """Stream of every message on ``topics``, from the start of the log on first run."""
        reader = self._reader(spark.readStream).option("maxFileAge", ANY_AGE)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder).where(_topic_filter(topics))

    def write(self, envelope: DataFrame) -> None:
        """Append messages (``topic, key, value``); a failed task fails the whole write."""
        (_with_publish_time(envelope).write.mode("append").partitionBy("topic")
         .parquet(self.folder))

    def write_stream(self, envelope: DataFrame, checkpoint: str, trigger: Mapping | None = None,
                     query_name: str | None = None) -> StreamingQuery:
        """Publish a stream of messages with a checkpoint; the file sink commits each batch once."""
        writer = (_with_publish_time(envelope).writeStream.format("parquet")
                  .option("checkpointLocation", checkpoint)
                  .partitionBy("topic").outputMode("append"))
        if query_name:
            writer = writer.queryName(query_name)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(self.folder)


def _with_publish_time(envelope: DataFrame) -> DataFrame:
    return envelope.select("topic", "key", "value", F.current_timestamp().alias("timestamp"))


@dataclass(frozen=True)
class KafkaTransport:
    """Kafka cluster at ``bootstrap_servers``, through Spark's Kafka connector.

    A first start reads from ``starting_offsets``; later starts resume from the checkpoint.
    ``fail_on_data_loss=False`` lets a landing skip offsets that expired from the log instead of
    failing. ``options`` passes further connector settings, such as ``minPartitions`` or
    ``maxOffsetsPerTrigger`` to bound micro-batches.
    """

    bootstrap_servers: str
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, topics: Iterable[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **{k: str(v) for k, v in self.options.items()},
        }

    def sink_options(self) -> dict[str, str]:
        """The broker and every ``kafka.`` setting in ``options``, security included."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers,
                **{k: str(v) for k, v in self.options.items() if k.startswith("kafka.")}}

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        return spark.read.format("kafka").options(**self.source_options(topics)).load()

    def read_stream(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.source_options(topics)).load()

    def write(self, envelope: DataFrame) -> None:
        """Send messages; each row goes to the topic named in its ``topic`` column."""
        (envelope.select(*PUBLISHED_COLUMNS).write.format("kafka")
         .options(**self.sink_options()).save())

    def write_stream(self, envelope: DataFrame, checkpoint: str, trigger: Mapping | None = None,
                     query_name: str | None = None) -> StreamingQuery:
        writer = (envelope.select(*PUBLISHED_COLUMNS).writeStream.format("kafka")
                  .options(**self.sink_options())
                  .option("checkpointLocation", checkpoint).outputMode("append"))
        if query_name:
            writer = writer.queryName(query_name)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()


Transport = FileTransport | KafkaTransport
