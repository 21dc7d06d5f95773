"""Clean feed tables kept up to date with the messages that arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.operators.curation import CURATED_SCHEMA, POSITION, QUARANTINE, curated
from fleetstream.operators.decode import WIDE_COLUMNS
from fleetstream.sources.parts import newest_parts, read_parts, replace_parts
from fleetstream.streaming.ingest import EVENT_DATE
from fleetstream.streaming.landing import check_progress

_SCHEMA = T.StructType([T.StructField("brokerTime", T.TimestampType()), *CURATED_SCHEMA.fields])
_RECORD = ["topic", "id"]


def keep_curated(log: DataFrame, table: str, checkpoint: str, topics: Mapping[str, str] | None = None,
                 time_zone: str = "+09:00", trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Bring ``table`` up to date with a stream of messages, to what ``curated`` gives for all of them.

    The checkpoint records which messages have been read, so a run reads new ones only. A run that
    broke off is repeated as a whole and replaces what it left. A checkpoint that has not started the
    table's newest update is refused.
    """
    newest, _ = newest_parts(log.sparkSession, table)
    if newest >= 0:
        check_progress(log.sparkSession, newest, table, checkpoint)
    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda messages, batch: add_messages(messages, table, batch, topics, time_zone))
    return (writer.trigger(**trigger) if trigger else writer).start()


def add_messages(log: DataFrame, table: str, number: int, topics: Mapping[str, str] | None = None,
                 time_zone: str = "+09:00") -> None:
    """Update ``number`` of ``table``: adds the messages of ``log``, none of which it has yet.

    A new message replaces the kept one of the same record if it reached the broker earlier. Days of a
    feed that gain or lose a record are written again; all others stay as they are, as does the
    quarantine, which only grows. Of the records kept so far, only ids and positions are read, to find
    those that the new messages repeat.
    """
    spark = log.sparkSession
    newest, parts = newest_parts(spark, table)
    if number <= newest:
        return
    arrival = F.struct("brokerTime", "partition", "offset")
    fresh = curated(log, topics, time_zone, carry=("brokerTime",)).persist()
    fresh.count()  # With the cache filled, the joins are planned for the real number of messages.
    records = [part for part in parts if f"/feed={QUARANTINE}/" not in part]
    kept = (read_parts(spark, table, records, _SCHEMA)
            .select(*_RECORD, arrival.alias("kept"), F.col(EVENT_DATE).alias("keptDate")))
    repeated = (fresh.where(F.col("feed") != QUARANTINE).select("feed", *_RECORD, arrival.alias("arrival"))
                .join(kept, _RECORD)
                .select("feed", *_RECORD, "keptDate", (F.col("arrival") < F.col("kept")).alias("earlier")).persist())
    replaced = repeated.where("earlier")
    lost = replaced.select("feed", F.col("keptDate").alias("day")).distinct().collect()
    added = fresh.join(repeated.where("not earlier"), ["feed", *_RECORD], "left_anti")
    gained = added.select("feed", F.col(EVENT_DATE).alias("day")).distinct().collect()

    changed = {f"feed={row.feed}/{EVENT_DATE}={row.day}" for row in [*lost, *gained]}
    touched = [part for part in records if part.split("/", 1)[1] in changed]
    stay = read_parts(spark, table, touched, _SCHEMA).join(replaced, _RECORD, "left_anti")
    rows = stay.select(*_SCHEMA.names).unionByName(added.select(*_SCHEMA.names))
    replace_parts(rows.hint("rebalance", "feed", EVENT_DATE), table, number, ("feed", EVENT_DATE),
                  sorted(set(parts) - set(touched)))
    repeated.unpersist()
    fresh.unpersist()


def read_kept_records(spark: SparkSession, table: str) -> DataFrame:
    """The clean records of all feeds in one wide table; columns of other feeds are null."""
    parts = [part for part in newest_parts(spark, table)[1] if f"/feed={QUARANTINE}/" not in part]
    return read_parts(spark, table, parts, _SCHEMA).select(*POSITION, *WIDE_COLUMNS)


def read_kept_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The unusable messages: their position, unchanged value and missing fields."""
    parts = [part for part in newest_parts(spark, table)[1] if f"/feed={QUARANTINE}/" in part]
    return read_parts(spark, table, parts, _SCHEMA).select(*POSITION, "value", "missing")
