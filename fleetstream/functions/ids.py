"""Stable, UUID-shaped record ids computed inside Spark.

Each id is a name-based UUID, version 5 of RFC 4122: the SHA-1 of a namespace UUID followed by
the name ``<kind>:<key>``, with the version and variant bits set. The same (kind, key) gives the
same id in every run and on every executor, so a replay publishes the same ids, and Python's
``uuid.uuid5(namespace, f"{kind}:{key}")`` gives the same text.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Namespace of all record ids made by this library.
RECORD_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:fleetstream:record")

# Record kinds that get ids: the five feeds, and the incident named by an emergency record.
RECORD_KINDS = ("vehicle", "gps", "camera", "weather", "emergency", "incident")


def name_digest(name: Column, namespace: uuid.UUID = RECORD_NAMESPACE) -> Column:
    """SHA-1 hex digest of the namespace bytes followed by the UTF-8 name."""
    return F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))


def uuid5_from_digest(digest: Column) -> Column:
    """Version 5 UUID text (8-4-4-4-12 lower-case hex) from a name digest; null gives null.

    The version nibble becomes 5; the variant nibble keeps its two low bits under the bits 10,
    which maps each hex digit to one of 8, 9, a, b.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(digest, start, length)

    variant = F.translate(part(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(part(1, 8), F.lit("-"), part(9, 4), F.lit("-5"), part(14, 3), F.lit("-"),
                    variant, part(18, 3), F.lit("-"), part(21, 12))


def record_name(kind: str | Column, key: Column | str) -> Column:
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    key_col = F.col(key) if isinstance(key, str) else key
    return F.concat(kind_col, F.lit(":"), key_col.cast("string"))


def with_record_ids(df: DataFrame, ids: Mapping[str, str], key: str = "obsId",
                    namespace: uuid.UUID = RECORD_NAMESPACE) -> DataFrame:
    """``df`` plus one id column per entry of ``ids`` (output column name to record kind).

    Digests are computed in their own projection, so each one is hashed once per row even though
    the text is cut from it in several places.
    """
    digests = {out: f"__digest_{i}" for i, out in enumerate(ids)}
    hashed = df.select("*", *[name_digest(record_name(kind, key), namespace).alias(digests[out])
                              for out, kind in ids.items()])
    return hashed.select(*[F.col(f"`{c}`") for c in df.columns],
                         *[uuid5_from_digest(F.col(digests[out])).alias(out) for out in ids])


def with_random_id(df: DataFrame, column: str = "id") -> DataFrame:
    """``df`` plus a random version-4 UUID per row, for rows that have no key to derive one from.

    Unlike :func:`with_record_ids`, a replay gives new ids.
    """
    return df.withColumn(column, F.uuid())


def record_id_python(kind: str, key: object, namespace: uuid.UUID = RECORD_NAMESPACE) -> str:
    """The same id computed in plain Python, for checks and for callers outside Spark."""
    return str(uuid.uuid5(namespace, f"{kind}:{key}"))
