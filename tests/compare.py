"""Helpers that compare Spark results with expected rows as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb


def _norm(value, digits: int | None):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if digits is not None else value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def as_multiset(rows, digits: int | None = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _sort_key(row):
    """Orders rows by their exact values, with floats cut to 6 significant digits."""
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            out.append((1, float(f"{v:.6g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual, expected, digits: int | None = 9, rel: float = 1e-10):
    """Equal as multisets; floats compare within a relative tolerance of ``rel``."""
    a = sorted((tuple(_norm(v, None) for v in row) for row in actual), key=_sort_key)
    e = sorted((tuple(_norm(v, None) for v in row) for row in expected), key=_sort_key)
    if len(a) == len(e) and all(len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
                                for x, y in zip(a, e)):
        return
    am, em = as_multiset(actual, digits), as_multiset(expected, digits)
    missing, extra = em - am, am - em
    raise AssertionError(
        f"{len(a)} rows against {len(e)} expected; {sum(missing.values())} expected rows "
        f"missing, e.g. {list(missing)[:3]}; {sum(extra.values())} unexpected rows, "
        f"e.g. {list(extra)[:3]}")


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = f"{tables_dir}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
