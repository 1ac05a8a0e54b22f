"""Compare a job's DataFrame with an independent SQL statement of its result.

The SQL runs in DuckDB over the same Parquet tables, each registered as a view
under its table name.  Rows are compared as multisets after normalising types
(timestamps to naive UTC, floats to 9 significant digits, nested values to
tuples), so neither row order nor container types matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "gateway_frames",
    "stt_replies",
    "audio_files",
    "recording_files",
    "blob_feed",
    "capacity_limits",
    "watch_terms",
    "live_replies",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-7 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Cancel rows that differ only in the last digits of floating-point values."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def _show(rows: Counter) -> str:
    return "\n".join(repr(r) for r in sorted(rows.elements(), key=repr)[:8])


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> int:
    """Assert the job and the SQL give the same multiset of rows; return the row count."""
    columns = df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(duck_rows(folder, sql, columns))
    missing = want - got
    extra = got - want
    missing, extra = _pair_close(missing, extra)
    if missing or extra:
        raise AssertionError(
            f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected "
            f"(of {sum(want.values())} expected)\nmissing:\n{_show(missing)}\nunexpected:\n{_show(extra)}"
        )
    return sum(want.values())
