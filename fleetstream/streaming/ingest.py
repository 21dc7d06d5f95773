"""Feed ingestion: subscribe to a topic, decode its JSON, declare event time, land as Parquet.

Each feed runs as its own streaming query, with its own data folder and checkpoint under one
storage root (``data/<feed>_data`` and ``checkpoints/<feed>_data``), as five independent
subscriptions would. The plan is narrow: no shuffle, no state, one JSON parse per message.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.functions.messages import decode_payloads
from fleetstream.sources.feeds import FEEDS, Feed, FleetConfig
from fleetstream.sources.transport import Transport
from fleetstream.streaming.landing import land, with_event_time


class FeedFailed(RuntimeError):
    """A landing query failed; all queries of the group were stopped."""

    def __init__(self, feed: str, cause: BaseException | object):
        super().__init__(f"feed {feed!r} failed: {cause}")
        self.feed = feed
        self.cause = cause


def read_feed(
    spark: SparkSession,
    transport: Transport,
    feed: Feed,
    topic: str | None = None,
    schema: T.StructType | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Streaming records of one feed, decoded with its schema, event time declared.

    ``schema`` widens or narrows what is kept (the vehicle messages carry a position that the
    vehicle schema leaves out). ``time_zone`` is the zone of timestamps sent without an offset.
    The result is aliased with the feed name, so that ``gps.speed`` resolves in later joins.
    """
    envelope = transport.read_stream(spark, [topic or feed.topic])
    records = decode_payloads(envelope, schema or feed.schema, time_zone)
    return with_event_time(records, feed.event_time, feed.delay).alias(feed.name)


def _query_name(feed: Feed) -> str:
    return f"land_{feed.name}_{uuid.uuid4().hex[:8]}"


# Name of the per-batch metrics every landing reports in its progress (the Parquet sink itself
# reports no output row count).
LANDING_METRICS = "landed"


def with_landing_metrics(records: DataFrame, event_time: str = "timestamp") -> DataFrame:
    """Count, per micro-batch, the rows landed, the all-null rows and the rows without event time.

    The counts appear in each batch's progress under ``observedMetrics["landed"]``; they are
    computed by the tasks that write, so a failed batch reports nothing.
    """
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in records.columns])
    return records.observe(
        LANDING_METRICS,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(all_null).alias("all_null_rows"),
        F.count_if(F.col(event_time).isNull()).alias("null_timestamp_rows"),
        F.max(F.unix_millis(F.col(event_time))).alias("latest_ms"))


def landed_metrics(query: StreamingQuery) -> dict[str, int]:
    """Totals of the landing metrics over the latest batches: those the query still holds in its
    progress (``spark.sql.streaming.numRecentProgressUpdates``, 100 by default). For totals since
    the first start, count the landed table."""
    totals = {"rows": 0, "all_null_rows": 0, "null_timestamp_rows": 0}
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(LANDING_METRICS)
        if metrics is not None:
            for key in totals:
                totals[key] += int(metrics[key] or 0)
    return totals


# Partition column added when a landing is partitioned by event date.
EVENT_DATE = "eventDate"


def event_date(column: str = "timestamp") -> F.Column:
    """The UTC calendar date of an event time, whatever the session's time zone."""
    days = F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def ingest(
    spark: SparkSession,
    transport: Transport,
    feed: Feed | str,
    config: FleetConfig,
    root: str | None = None,
    trigger: Mapping[str, object] | None = None,
    schema: T.StructType | None = None,
    time_zone: str = "UTC",
    partition_by_date: bool = False,
) -> StreamingQuery:
    """Start landing one feed from its configured topic into its folder under the root.

    With ``partition_by_date`` the feed lands in ``eventDate=<UTC date>`` folders, with that
    column added, so that readers filtering on event date skip the other days' files; rows
    without an event time land in the default partition. Off by default: the landed table then
    has exactly the feed's columns.
    """
    feed = feed if isinstance(feed, Feed) else FEEDS[feed]
    records = with_landing_metrics(
        read_feed(spark, transport, feed, config.topic(feed), schema, time_zone), feed.event_time)
    partitions: tuple[str, ...] = ()
    if partition_by_date:
        records = records.withColumn(EVENT_DATE, event_date(feed.event_time))
        partitions = (EVENT_DATE,)
    return land(records, config.data_path(feed, root), config.checkpoint_path(feed, root),
                trigger=trigger, query_name=_query_name(feed), partition_by=partitions)


def ingest_all(
    spark: SparkSession,
    transport: Transport,
    config: FleetConfig,
    root: str | None = None,
    feeds: Iterable[str] = tuple(FEEDS),
    trigger: Mapping[str, object] | None = None,
    time_zone: str = "UTC",
    partition_by_date: bool = False,
) -> dict[str, StreamingQuery]:
    """Start one landing query per feed in the same session; returns them by feed name.

    If one fails to start, the ones already started are stopped and :class:`FeedFailed` names it.
    """
    started: dict[str, StreamingQuery] = {}
    try:
        for name in feeds:
            started[name] = ingest(spark, transport, name, config, root, trigger,
                                   time_zone=time_zone, partition_by_date=partition_by_date)
    except Exception as error:
        for query in started.values():
            query.stop()
        raise FeedFailed(name, error) from error
    return started


def await_feeds(queries: Mapping[str, StreamingQuery], timeout: float | None = None,
                poll_seconds: float = 0.5) -> bool:
    """Watch a group of landing queries until all have stopped or ``timeout`` seconds pass.

    When any query fails, every query of the group is stopped and :class:`FeedFailed` names the
    failed feed. Only the group's own queries are touched; the session and its other queries
    keep running. Returns True when all queries have stopped, False on timeout.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    while True:
        for name, query in queries.items():
            error = query.exception()
            if error is not None:
                for other in queries.values():
                    other.stop()
                raise FeedFailed(name, error)
        active = [q for q in queries.values() if q.isActive]
        if not active:
            return True
        if deadline is not None and time.monotonic() >= deadline:
            return False
        try:
            active[0].awaitTermination(poll_seconds)
        except StreamingQueryException:
            continue  # reported with its feed name on the next pass


def _iso_ms(text: str) -> int:
    return int(datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1000)


_UNIT_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000,
            "day": 86_400_000, "week": 604_800_000}


def delay_ms(delay: str) -> int:
    """Milliseconds in a watermark delay such as ``"1 minute"`` or ``"2 hours 30 minutes"``."""
    words = delay.lower().replace("interval", "").split()
    if len(words) % 2:
        raise ValueError(f"cannot read delay {delay!r}")
    total = 0
    for amount, unit in zip(words[::2], words[1::2]):
        total += int(float(amount) * _UNIT_MS[unit.rstrip("s")])
    return total


def current_watermark_ms(query: StreamingQuery, delay: str) -> int | None:
    """The event-time watermark a landing query holds after its last finished batch, in ms.

    Each progress report gives the watermark in force during its batch and, among the landing
    metrics, the largest event time the batch saw. The watermark after a batch is the larger of the one in force and that
    largest time minus the delay; the one in force already carries every earlier batch, across
    restarts too. None while the query has never seen a non-null event time.
    """
    lag = delay_ms(delay)
    best: int | None = None
    for progress in query.recentProgress:
        event_time = progress.eventTime or {}
        candidates = []
        if event_time.get("watermark") and _iso_ms(event_time["watermark"]) > 0:
            candidates.append(_iso_ms(event_time["watermark"]))
        metrics = (progress.observedMetrics or {}).get(LANDING_METRICS)
        # Spark's own maximum counts a missing event time as 1970, so the observed one goes first.
        if metrics is not None:
            if metrics["latest_ms"] is not None:
                candidates.append(metrics["latest_ms"] - lag)
        elif event_time.get("max"):
            candidates.append(_iso_ms(event_time["max"]) - lag)
        for value in candidates:
            best = value if best is None else max(best, value)
    return best
