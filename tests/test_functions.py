import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.ids import (RECORD_KINDS, RECORD_NAMESPACE, record_id_python,
                                       uuid5_from_digest, name_digest, record_name,
                                       with_record_ids)
from fleetstream.functions.messages import decode_json, decode_payloads, encode_json, payload_text

PROBE_SCHEMA = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("t", T.TimestampType()),
])


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def test_payload_text_replaces_each_invalid_sequence(spark):
    # Made-up payloads, some with deliberately invalid UTF-8.
    values = [b'{"s":"a\xff","i":1}', b"ab\xe2\x82", b"x\xc3(y", b"\xff\xfe", "né".encode(),
              b"", None]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r.text for r in df.select(payload_text("value").alias("text")).collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in values]


# Made-up payloads, several deliberately broken, one per parsing rule: (payload, expected s, i,
# d, t).
PARSE_CASES = [
    (b'{"s":2,"i":1}', ("2", 1, None, None)),
    (b'{"s":"a","x":5}', ("a", None, None, None)),
    (b'{"s":"a","I":1}', ("a", None, None, None)),
    (b'{"s":"a","i":"1","d":2}', ("a", None, 2.0, None)),
    (b'{"s":"a","i":1.5,"d":2}', ("a", None, 2.0, None)),
    (b'{"s":"a","i":3000000000,"d":2}', ("a", None, 2.0, None)),
    (b'{"s":"a","d":"2.5"}', ("a", None, None, None)),
    (b'{"s":"a","s":"b"}', ("b", None, None, None)),
    (b'{"s":"None"}', ("None", None, None, None)),
    (b'{"s":"a","t":"2024-01-01T08:00:00"}', ("a", None, None, _utc(2024, 1, 1, 8))),
    (b'{"s":"a","t":"2024-01-01T08:00:00.123456"}',
     ("a", None, None, _utc(2024, 1, 1, 8, 0, 0, 123456))),
    (b'{"s":"a","t":"2024-01-01T08:00:00+07:00"}', ("a", None, None, _utc(2024, 1, 1, 1))),
    (b'{"s":"a","t":1704096000}', ("a", None, None, _utc(2024, 1, 1, 8))),
    (b'{"s":"a","t":"bad","i":1}', ("a", 1, None, None)),
    (b'{"t":"2026-03-01T10:15"}', (None, None, None, _utc(2026, 3, 1, 10, 15))),
    (b'{"t":"2026-03-01T10:15+0900","i":"x"}', (None, None, None, _utc(2026, 3, 1, 1, 15))),
    (b'{"t":"2026-03-01T10:15:30.123456789"}', (None, None, None, _utc(2026, 3, 1, 10, 15, 30, 123456))),
    (b'{"t":"2026-02-30T10:15","s":"a"}', ("a", None, None, None)),
    (b'{"t":"10:15","s":"a"}', ("a", None, None, None)),
    (b'{"t":1772323200.5}', (None, None, None, _utc(2026, 3, 1, 0, 0, 0, 500000))),
    (b'{"s":1.50}', ("1.50", None, None, None)),
    (b'{"s":"1.5","n":{"s":1.50},"d":"x"}', ("1.5", None, None, None)),
    (b'{"s":1e5,"i":1,"i":"x"}', ("1e5", None, None, None)),
    (b'{"i":1,"i":null,"d":1,"d":[2]}', (None, None, None, None)),
    (b'{"t":1704096000,"t":"later","d":35.1234}', (None, None, 35.1234, None)),
    (b'{"s":"a\xff","i":1}', ("a�", 1, None, None)),
    (b'{"s":"a","i":null}', ("a", None, None, None)),
    (b'{"s":"a","n":{"deep":[1,2]},"i":4}', ("a", 4, None, None)),
    (b"nope", (None, None, None, None)),
    (b'{"s":"a","i":1', (None, None, None, None)),
    (b'[{"s":"a"}]', (None, None, None, None)),
    (b"{}", (None, None, None, None)),
    (b"", (None, None, None, None)),
    (None, (None, None, None, None)),
]


def test_decode_json_parses_each_field_on_its_own(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PARSE_CASES)],
                               "n int, value binary")
    decoded = decode_payloads(df.orderBy("n"), PROBE_SCHEMA)
    got = [tuple(r) for r in decoded.collect()]
    for (payload, expected), row in zip(PARSE_CASES, got):
        row = tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in row)
        assert row == expected, payload


def test_decode_json_reads_offsetless_times_in_the_given_zone(spark):
    df = spark.createDataFrame(
        [('{"t":"2026-03-01T09:00:00"}',), ('{"t":"2026-03-01T09:00:00Z"}',)], "value string")
    decoded = df.select(decode_json("value", PROBE_SCHEMA, "+09:00").alias("d")).select("d.t")
    got = [r.t.replace(tzinfo=timezone.utc) for r in decoded.collect()]
    assert got == [_utc(2026, 3, 1, 0), _utc(2026, 3, 1, 9)]


def test_encode_then_decode_gives_the_record_back(spark):
    # Made-up records covering nulls, quotes, tabs, non-ASCII text and microsecond times.
    rows = [
        ("a\"b\tc", 1, 2.5, _utc(2026, 3, 1, 0, 0, 0, 123456)),
        (None, None, None, None),
        ("ünï ☃", -7, 1e-300, _utc(2026, 3, 31, 23, 59, 59)),
        ("", 2147483647, -0.0, _utc(1999, 12, 31, 23, 59, 59, 1)),
    ]
    df = spark.createDataFrame(rows, PROBE_SCHEMA)
    wire = df.select(encode_json(F.struct(*df.columns)).alias("value"))
    back = decode_payloads(wire, PROBE_SCHEMA)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert [tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in r)
            for r in got] == sorted(rows, key=repr)
    text = wire.select(F.col("value").cast("string").alias("v")).collect()
    assert all('"s":null' in r.v or '"s":"' in r.v for r in text)
    assert any("2026-03-01T00:00:00.123456" in r.v for r in text)


def test_record_ids_are_version_5_uuids(spark):
    keys = [0, 1, 42, -5, 2**62, None]
    df = spark.createDataFrame([(k,) for k in keys], "obsId bigint")
    got = with_record_ids(df, {"gid": "gps", "iid": "incident"}).collect()
    for row in got:
        if row.obsId is None:
            assert row.gid is None and row.iid is None
            continue
        assert row.gid == str(uuid.uuid5(RECORD_NAMESPACE, f"gps:{row.obsId}"))
        assert row.iid == record_id_python("incident", row.obsId)
        assert uuid.UUID(row.gid).version == 5 and uuid.UUID(row.gid).variant == uuid.RFC_4122


def test_record_ids_differ_across_kinds_and_keys(spark):
    df = spark.range(2000).withColumnRenamed("id", "obsId")
    ids = df.select(*[
        uuid5_from_digest(name_digest(record_name(kind, "obsId"))).alias(kind)
        for kind in RECORD_KINDS])
    flat = ids.select(F.explode(F.array(*RECORD_KINDS)).alias("id"))
    assert flat.distinct().count() == 2000 * len(RECORD_KINDS)
    assert flat.where(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-[89ab][0-9a-f]{3}-"
                                         "[0-9a-f]{12}$")).count() == 0


def test_random_ids_are_version_4_and_distinct(spark):
    from fleetstream.functions.ids import with_random_id
    ids = [r.id for r in with_random_id(spark.range(500)).collect()]
    assert len(set(ids)) == 500 and all(uuid.UUID(i).version == 4 for i in ids)
