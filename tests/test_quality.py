import os

import pyarrow.parquet as pq
from pyspark.sql import types as T

from compare import assert_same_rows, duckdb_rows, rows_of
from fleetstream.operators.quality import delivery_counts, landing_quality
from fleetstream.plans import landing
from fleetstream.sources.feeds import FEEDS
from plain_decoder import KIND, decode

SCHEMA = T.StructType([T.StructField("id", T.StringType()),
                       T.StructField("timestamp", T.TimestampType()),
                       T.StructField("x", T.IntegerType())])


def test_landing_quality_counts_each_kind_of_row(spark):
    from datetime import datetime
    t = datetime(2026, 3, 1)
    # Made-up landed rows: two bad messages, a row without time, ids repeated in exact text.
    rows = [(None, None, None), (None, None, None), ("a", None, 1), ("a", t, 2), ("a", t, 3),
            ("A", t, 4), (" a", t, 5), (None, t, 6)]
    vehicle = spark.createDataFrame(rows, SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    got = sorted(rows_of(landing_quality({"vehicle": vehicle, "gps": empty})))
    assert got == [("gps", 0, 0, 0, 0), ("vehicle", 8, 2, 3, 2)]


def test_delivery_counts_lists_every_topic(spark):
    messages = spark.createDataFrame([("a", b"k", b"v"), ("a", b"k", b"v"), ("zzz", None, None)],
                                     "topic string, key binary, value binary")
    got = sorted(rows_of(delivery_counts(messages, ["a", "b"])))
    assert got == [("a", 2), ("b", 0)]


def test_landing_quality_job_counts_what_a_plain_decoder_finds(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    log = pq.read_table(f"{odd}/feed_messages.parquet", columns=["topic", "value"]).to_pylist()
    expected = []
    for feed in FEEDS.values():
        fields = [(f.name, KIND[f.dataType]) for f in feed.schema]
        rows = [dict(zip(feed.schema.names, decode(m["value"], fields)))
                for m in log if m["topic"] == feed.topic]
        ids = [r["id"] for r in rows if r["id"] is not None]
        expected.append((feed.name, len(rows), sum(set(r.values()) == {None} for r in rows),
                         sum(r["timestamp"] is None for r in rows), len(ids) - len(set(ids))))
    assert_same_rows(rows_of(landing.landing_quality_counts(spark, odd)), expected)


def test_landing_jobs_land_every_message(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    expected = duckdb_rows(odd, landing.LANDED_ROWS_PER_FEED_SQL, ["feed_messages"])
    assert_same_rows(rows_of(landing.ingest_all_feeds(spark, odd)), expected)
