"""Column functions that turn message bytes into typed records and back.

All of them are built-in Spark expressions, so they run inside the JVM and work the same on a
batch table and on a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# to_json settings that keep what a record carries: microsecond wall time without an offset,
# and null fields written as null instead of being left out.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# What counts as a timestamp: fraction and offset may be absent.
PARSED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    ``cast`` alone keeps invalid bytes inside the string, which later readers treat differently;
    ``make_valid_utf8`` fixes the text once. A null value stays null, an empty one stays empty.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


# Field that holds the text of a record of which not every field could be read.
_UNREAD = "__unread"

# An ISO 8601 time with a date: up to the minute, the seconds, the offset's hours and its minutes.
_ISO_TIME = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(?:\.\d+)?)?(?:Z|([+-]\d\d)(?::?(\d\d))?)?$"

# Epoch seconds of the years 1 to 9999.
_EARLIEST, _LATEST = -62_135_596_800, 253_402_300_799


def decode_json(text: Column | str, schema: T.StructType, time_zone: str = "UTC") -> Column:
    """Parse JSON text into a struct of ``schema``, permissively.

    Unknown fields are ignored; a field that is missing or cannot be held by its type is null on
    its own; a repeated field has its last value; a JSON number read into a text field keeps its
    text; text that is not one JSON object gives a struct of nulls. Timestamps without an offset are
    wall time in ``time_zone``, with an offset name their own instant, and JSON numbers are epoch
    seconds; a time of day without a date is null.

    Records are parsed once. Only those with a field that its type can't hold are looked at again,
    with each value in the kind that the JSON gives it.
    """
    col = F.col(text) if isinstance(text, str) else text
    options = {"mode": "PERMISSIVE", "timeZone": time_zone, "timestampFormat": PARSED_TIMESTAMP_FORMAT,
               "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    parsed = F.from_json(col, T.StructType([*schema, T.StructField(_UNREAD, T.StringType())]),
                         {**options, "columnNameOfCorruptRecord": _UNREAD})
    kinds = T.StructType([T.StructField(f.name, T.VariantType()) for f in schema])

    def once(record: Column) -> Column:
        # A text that looks like a fraction may be a number, of which the parser keeps only the value.
        fractions = [record[f.name].rlike(r"^-?\d+\.\d+(E-?\d+)?$")
                     for f in schema if isinstance(f.dataType, T.StringType)]
        plain = reduce(lambda a, b: a & ~F.coalesce(b, F.lit(False)), fractions, record[_UNREAD].isNull())
        again = _bound(F.from_json(col, kinds, options), lambda kind: F.struct(
            *[json_value_as(kind[f.name], f, time_zone, col).alias(f.name) for f in schema]))
        return F.when(plain, F.struct(*[record[f.name].alias(f.name) for f in schema])).otherwise(again)

    return _bound(parsed, once)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_value_as(value: Column, field: T.StructField, time_zone: str, text: Column) -> Column:
    """A field's JSON value, null if the field's type can't hold a value of its kind."""
    kind, wanted = F.schema_of_variant(value), field.dataType
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    as_text = F.try_variant_get(value, "$", "string")
    if isinstance(wanted, T.TimestampType):
        return F.when(number, _from_epoch(F.try_variant_get(value, "$", "decimal(38,6)"))).when(
            kind == "STRING", _from_iso(as_text, time_zone))
    if isinstance(wanted, T.StringType):
        return F.when(number, F.coalesce(_as_sent(as_text, field.name, text), as_text)).otherwise(as_text)
    accepted = number if isinstance(wanted, (T.DoubleType, T.FloatType)) else kind == (
        "BOOLEAN" if isinstance(wanted, T.BooleanType) else "BIGINT")
    return F.when(accepted, F.try_variant_get(value, "$", wanted.simpleString()))


def _as_sent(value: Column, name: str, text: Column) -> Column:
    """The digits of a field's number as they stand in ``text``, such as ``1.50``."""
    sent = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?\d[\d.eE+-]*)'))
    same = F.filter(sent, lambda number: number.try_cast("double") == value.try_cast("double"))
    return F.try_element_at(same, F.lit(-1))


def _from_epoch(seconds: Column) -> Column:
    return F.when(seconds.between(_EARLIEST, _LATEST),
                  F.timestamp_micros((seconds * 1_000_000).cast("bigint")))


def _from_iso(text: Column, time_zone: str) -> Column:
    time, seconds, hours, minutes = (F.regexp_extract(text, _ISO_TIME, part) for part in range(1, 5))
    zone = F.when(text.endswith("Z"), "Z").when(hours == "", time_zone).otherwise(
        F.concat(hours, F.lit(":"), F.when(minutes == "", "00").otherwise(minutes)))
    return F.try_to_timestamp(F.concat(time, F.when(seconds == "", ":00").otherwise(seconds), zone))


def flatten(df: DataFrame, column: str = "data") -> DataFrame:
    """Promote the fields of a struct column to top-level columns, in schema order."""
    return df.select(f"{column}.*")


def decode_payloads(envelope: DataFrame, schema: T.StructType, time_zone: str = "UTC") -> DataFrame:
    """Envelope rows to records of ``schema``: one row per message, bad ones as all-null rows."""
    data = decode_json(payload_text("value"), schema, time_zone)
    return flatten(envelope.select(data.alias("data")))


def encode_json(record: Column, time_zone: str = "UTC") -> Column:
    """A record struct as UTF-8 JSON bytes, every field present, timestamps with microseconds."""
    return F.to_json(record, {
        "timestampFormat": WIRE_TIMESTAMP_FORMAT,
        "ignoreNullFields": "false",
        "timeZone": time_zone,
    }).cast("binary")
