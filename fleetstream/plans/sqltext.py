"""Pieces of SQL text shared by the reference statements of the jobs (DuckDB dialect)."""

from __future__ import annotations

from fleetstream.functions.ids import RECORD_KINDS, RECORD_NAMESPACE
from fleetstream.sources.feeds import FEEDS


def uuid5_sql(kind_sql: str, key_sql: str) -> str:
    """The record id of a kind and key, as the library computes it (version 5 UUID text)."""
    digest = (f"sha1(unhex('{RECORD_NAMESPACE.hex}') || "
              f"encode({kind_sql} || ':' || CAST({key_sql} AS VARCHAR)))")
    return (f"(substr({digest}, 1, 8) || '-' || substr({digest}, 9, 4) || '-5' || "
            f"substr({digest}, 14, 3) || '-' || "
            f"translate(substr({digest}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || "
            f"substr({digest}, 18, 3) || '-' || substr({digest}, 21, 12))")


def record_id_sql(kind: str) -> str:
    """The id of the ``kind`` record of an observation."""
    return uuid5_sql(f"'{kind}'", "obsId")


# Positions rounded half to even to 4 decimals.
POSITION_SQL = "round_even(latitude, 4) AS latitude, round_even(longitude, 4) AS longitude"

# The record kinds, the five feeds and the five topics as VALUES lists.
KIND_VALUES_SQL = ", ".join(f"('{k}')" for k in RECORD_KINDS)

FEED_VALUES_SQL = ", ".join(f"('{f.name}', '{f.topic}')" for f in FEEDS.values())

TOPIC_VALUES_SQL = ", ".join(f"('{f.topic}')" for f in FEEDS.values())
