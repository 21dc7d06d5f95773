"""A plain-Python decoder of feed messages, written from the parsing rules, for brute-force checks.

Rules: bytes are UTF-8 with each invalid sequence replaced by U+FFFD; the text must be one JSON
object, else every field is null; field names match exactly and a repeated name keeps its last
value; a field that is missing, null, or of a kind its column cannot hold is null on its own; a
JSON number in a text column keeps its text; an integer column takes only JSON integers within
32 bits; a timestamp is ISO 8601 text (wall time in the given zone when it has no offset) or a
JSON integer of epoch seconds.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import types as T

# Kinds of fields, as `decode` takes them.
KIND = {T.StringType(): "string", T.IntegerType(): "int", T.DoubleType(): "double",
        T.TimestampType(): "timestamp"}


class _Number(str):
    """A JSON number kept as its source text."""


def _hook(text: str) -> _Number:
    return _Number(text)


def _loads(text: str):
    return json.loads(text, parse_int=lambda t: _Number(t), parse_float=_hook,
                      parse_constant=lambda t: (_ for _ in ()).throw(ValueError(t)))


def _string(value):
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def _int(value):
    if isinstance(value, _Number) and value.lstrip("-").isdigit():
        number = int(value)
        if -2**31 <= number < 2**31:
            return number
    return None


def _double(value):
    if isinstance(value, _Number):
        return float(value)
    return None


def _timestamp(value, zone: timezone):
    if isinstance(value, _Number):
        if value.lstrip("-").isdigit():
            return datetime.fromtimestamp(int(value), tz=timezone.utc)
        return None
    if isinstance(value, str) and not isinstance(value, _Number):
        try:
            parsed = datetime.fromisoformat(value)
        except ValueError:
            return None
        if "T" not in value:
            return None
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=zone)
        return parsed.astimezone(timezone.utc)
    return None


def decode(value: bytes | None, fields: list[tuple[str, str]], zone: timezone = timezone.utc):
    """One record as a tuple in field order; ``fields`` are (name, kind) with kind one of
    string, int, double, timestamp."""
    nothing = tuple(None for _ in fields)
    if value is None:
        return nothing
    try:
        obj = _loads(value.decode("utf-8", "replace"))
    except ValueError:
        return nothing
    if not isinstance(obj, dict):
        return nothing
    out = []
    for name, kind in fields:
        raw = obj.get(name)
        if raw is None:
            out.append(None)
        elif kind == "string":
            out.append(_string(raw))
        elif kind == "int":
            out.append(_int(raw))
        elif kind == "double":
            out.append(_double(raw))
        else:
            out.append(_timestamp(raw, zone))
    return tuple(out)


def zone_of(offset: str) -> timezone:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return timezone(sign * timedelta(hours=int(hours), minutes=int(minutes)))
