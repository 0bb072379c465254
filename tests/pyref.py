"""Plain-Python statements of the record, envelope and delimited-file rules.

These are brute-force references for the tests: they apply the rules one row
at a time with Python's own ``json``, ``datetime.fromisoformat``, ``float``
and ``csv`` and are compared with the Spark jobs on small tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math


def keep(record) -> bool:
    return not (isinstance(record, dict) and "is_valid" in record and not record["is_valid"])


def _json_text(value):
    """Strings as they are, other JSON values as compact JSON text."""
    return value if isinstance(value, str) or value is None else \
        json.dumps(value, separators=(",", ":"))


def parse_timestamp(value):
    """(ok, text, date, hour) as the record transform derives them."""
    if not isinstance(value, str):
        return False, None if value is None else _json_text(value), None, None
    try:
        parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return False, value, None, None
    return True, parsed.isoformat(), parsed.date(), parsed.hour


def convert_value(value):
    """(ok, number) as Python's float() converts it."""
    try:
        return True, float(value)
    except (ValueError, TypeError):
        return False, None


def category(number: float) -> str:
    if number < 20:
        return "low"
    if number < 50:
        return "medium"
    if number < 80:
        return "high"
    return "very_high"


def transform(raw_json: str, as_of=None):
    """The transformed record for one raw JSON text, or None when dropped."""
    record = json.loads(raw_json)
    if not isinstance(record, dict):
        record = {}
    if not keep(record):
        return None
    out = {"id": record["id"] if type(record.get("id")) is int else None,
           "timestamp": None, "date": None, "hour": None, "value": None, "value_raw": None,
           "was_capped": None, "value_category": None,
           "type": _json_text(record.get("type")), "processed_at": as_of}
    if "timestamp" in record:
        _, out["timestamp"], out["date"], out["hour"] = parse_timestamp(record["timestamp"])
    if "value" in record:
        ok, number = convert_value(record["value"])
        if ok:
            if number > 100:
                number, out["was_capped"] = 100.0, True
            out["value"], out["value_category"] = number, category(number)
        else:
            out["value_category"] = "unknown"
            out["value_raw"] = _json_text(record["value"])
    return out


def checks(raw_json: str) -> dict:
    """Per-record flags: keep, timestamp and value failures, id and date."""
    record = json.loads(raw_json)
    if not isinstance(record, dict):
        record = {}
    ts_ok, _, date, _ = parse_timestamp(record.get("timestamp"))
    value_ok, _ = convert_value(record.get("value"))
    return {
        "id": record["id"] if type(record.get("id")) is int else None,
        "keep": keep(record),
        "ts_failed": "timestamp" in record and not ts_ok,
        "value_failed": "value" in record and not value_ok,
        "date": date,
    }


def valid_daily_summary(raw_jsons):
    days = {}
    for raw in raw_jsons:
        rec = transform(raw)
        if rec is None:
            continue
        d = days.setdefault(rec["date"], [0, 0, 0, []])
        d[0] += 1
        d[1] += rec["type"] == "type1"
        d[2] += rec["type"] == "type2"
        if rec["value"] is not None:
            d[3].append(rec["value"])
    rows = []
    for date, (n, t1, t2, values) in days.items():
        if values:
            nan = any(math.isnan(v) for v in values)
            avg = math.nan if nan else math.fsum(values) / len(values)
            lo = min(v for v in values if not math.isnan(v)) if not all(
                math.isnan(v) for v in values) else math.nan
            hi = math.nan if nan else max(values)
        else:
            avg = lo = hi = None
        rows.append((date, n, t1, t2, avg, lo, hi))
    return rows


def envelope(body, ok: bool = True):
    """Record rows ``(position, id, timestamp, type, error)`` of one response body."""
    if not ok:
        return [(None, None, None, None, "http_error")]
    try:
        def strict(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError("repeated key")
            return dict(pairs)

        def no_constants(name):
            raise ValueError(name)
        doc = json.loads(body, object_pairs_hook=strict, parse_constant=no_constants)
    except (ValueError, TypeError):
        return [(None, None, None, None, "malformed")]
    if isinstance(doc, list):
        items = doc
    elif isinstance(doc, dict) and ("data" in doc or "results" in doc):
        items = doc["data"] if "data" in doc else doc["results"]
        if not isinstance(items, list):
            return [(None, None, None, None, "not_a_list")]
    else:
        items = [doc]
    rows = []
    for pos, item in enumerate(items):
        rec = item if isinstance(item, dict) else {}
        ident = rec.get("id") if type(rec.get("id")) is int else None
        ts = rec.get("timestamp")
        ts = ts if isinstance(ts, str) else (
            json.dumps(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None)
        typ = rec.get("type") if isinstance(rec.get("type"), str) else None
        rows.append((pos, ident, ts, typ, None))
    return rows


def delimited(text: str, delimiter: str, width: int = 5):
    """Rows ``(row_number, cells..., error)`` of a delimited text with a header line."""
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    lines = [line[:-1] if line.endswith("\r") else line for line in lines]
    rows = []
    for number, line in enumerate(lines[1:], start=1):
        cells = next(csv.reader(io.StringIO(line), delimiter=delimiter), [])
        if line == "":
            cells = [""]
        if len(cells) != width:
            rows.append((number, *([None] * width), "bad_row"))
        else:
            rows.append((number, *[c if c != "" else None for c in cells], None))
    return rows
