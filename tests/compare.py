"""Comparing Spark results with reference results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalise(value, digits: int = 9):
    """A hashable, order-free form of a cell: UTC instants, ISO dates, rounded floats."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return normalise(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def diff(actual_rows, expected_rows, digits: int = 9, show: int = 5) -> str:
    """Empty string when equal, else a short description of the differences."""
    a, b = multiset(actual_rows, digits), multiset(expected_rows, digits)
    if a == b:
        return ""
    extra, missing = a - b, b - a
    lines = [f"actual {sum(a.values())} rows, expected {sum(b.values())} rows; "
             f"{sum(extra.values())} unexpected, {sum(missing.values())} missing"]
    lines += [f"  unexpected: {r}" for r in list(extra)[:show]]
    lines += [f"  missing:    {r}" for r in list(missing)[:show]]
    return "\n".join(lines)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]):
    """Run ``sql`` in DuckDB with each table registered as a view under its own name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
