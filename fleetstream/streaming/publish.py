"""Publishing keyed messages to the feed topics, as a batch or as a stream.

Messages are counted per topic while they are written, with ``observe``: the counts come from
the same tasks that write, so a failed task fails the write and is never counted. This replaces
one printed delivery line per message.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetstream.sources.transport import Transport


def _topic_counts(topics: Iterable[str]) -> list[F.Column]:
    return [F.count_if(F.col("topic") == F.lit(t)).alias(t) for t in topics]


def publish(messages: DataFrame, transport: Transport, topics: Iterable[str]) -> dict[str, int]:
    """Write ``topic, key, value`` rows to their topics; returns the messages written per topic.

    Delivery is at least once: a retried task may send its messages again.
    """
    topics = list(topics)
    observation = Observation("delivery")
    transport.write(messages.observe(observation, *_topic_counts(topics)))
    counts = observation.get
    return {t: int(counts.get(t, 0) or 0) for t in topics}


def publish_stream(messages: DataFrame, transport: Transport, checkpoint: str,
                   topics: Iterable[str], trigger: Mapping[str, object] | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Publish a stream of messages with a checkpoint; counts per topic appear in each batch's
    progress under ``observedMetrics["delivery"]``.

    After a stop, the stream resumes from the checkpoint: nothing is lost, and a batch that was
    cut short may be sent again (at least once).
    """
    observed = messages.observe("delivery", *_topic_counts(topics))
    return transport.write_stream(observed, checkpoint, trigger, query_name)


def delivered_per_topic(query: StreamingQuery, topics: Iterable[str]) -> dict[str, int]:
    """Messages a publishing stream reported per topic, over its latest batches: those it still
    holds in its progress. For totals since the first start, count the topics' messages."""
    totals = {t: 0 for t in topics}
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get("delivery")
        if metrics is None:
            continue
        for t in totals:
            totals[t] += int(metrics[t] or 0)
    return totals
