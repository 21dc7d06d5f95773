import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import types as T

from compare import  rows_of
from fleetstream.operators.quality import duplicate_deliveries, tick_completeness
from plain_decoder import decode

KIND = {T.StringType(): "string", T.IntegerType(): "int", T.DoubleType(): "double",
        T.TimestampType(): "timestamp"}


def _log(data_dir):
    return pq.read_table(os.path.join(data_dir, "odd", "feed_messages.parquet")).to_pylist()


def test_duplicate_deliveries_treat_nulls_as_equal(spark):
    # Made-up messages: two null-valued copies, an exact copy, a same-key different value.
    rows = [("t", b"k", None), ("t", b"k", None), ("t", b"k", b"v"), ("t", b"k", b"v"),
            ("t", b"k", b"w"), ("t", None, b"v")]
    df = spark.createDataFrame(rows, "topic string, key binary, value binary")
    assert rows_of(duplicate_deliveries(df, ["t", "u"])) in (
        [("t", 6, 4, 2), ("u", 0, 0, 0)], [("u", 0, 0, 0), ("t", 6, 4, 2)])


def test_tick_completeness_places_each_feed_once(spark):
    from datetime import datetime
    t = datetime(2026, 3, 1, 0, 0, 5, 250000)
    # Made-up records: one tick with gps twice and camera sent in whole seconds; one device-less.
    rows = [("gps", 1, t), ("gps", 1, t), ("camera", 1, t.replace(microsecond=0)),
            ("vehicle", None, t), ("vehicle", 2, t)]
    df = spark.createDataFrame(rows, "feed string, deviceId int, timestamp timestamp")
    got = sorted(rows_of(tick_completeness(df, ["gps", "camera", "vehicle"])))
    assert got == [("camera", 2, 1, 1, 0), ("gps", 2, 1, 1, 0), ("vehicle", 2, 1, 1, 1)]


def test_late_for_watermark_blocks_do_not_change_the_answer(spark):
    from datetime import datetime, timedelta

    from fleetstream.operators.quality import late_for_watermark
    t0 = datetime(2026, 3, 1)
    # Made-up arrivals (second of arrival, minutes of event time): times jump ahead, one message
    # arrives 5 minutes behind, two arrive exactly 1 minute behind, one has no event time.
    arrivals = [(0, 0), (1, 10), (2, 9), (3, 5), (4, 11), (5, None), (7, 10)]
    rows = [("gps", t0 + timedelta(seconds=s), 0, s,
             None if m is None else t0 + timedelta(minutes=m)) for s, m in arrivals]
    df = spark.createDataFrame(
        rows, "feed string, brokerTime timestamp, partition int, offset bigint, "
              "timestamp timestamp")
    answers = {tuple(late_for_watermark(df, ["gps"], block_seconds=b).first())
               for b in (1, 2, 3600)}
    assert answers == {("gps", 7, 6, 1, 300.0)}
