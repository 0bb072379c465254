"""Field changes, restated days, the quarantine's backlog and workflow runs against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

import pyref
from compare import diff
from tidewater.operators import corrections, logs
from tidewater.plans import log_jobs, record_jobs


@pytest.fixture(scope="module")
def tables(spark, small, odd):
    """Landed records of the small and of the odd tables, by folder."""
    return {folder: spark.read.parquet(f"{folder}/source_records.parquet").where("id IS NOT NULL").collect() for folder in (small, odd)}


def by_id(rows) -> dict:
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.ingested_at, r.raw_json.encode())):
        found[r.id].append(r)
    return found


def versions_of(deliveries) -> list:
    """``text, from, to`` of each version."""
    starts = [r for i, r in enumerate(deliveries) if not i or r.raw_json != deliveries[i - 1].raw_json]
    return [(r.raw_json, r.ingested_at, n.ingested_at if n else None) for r, n in zip(starts, [*starts[1:], None])]


def test_changes_of_made_up_versions(spark):
    texts = ['{"a": 100, "b": [1, {"x": 1, "y": 2}], "c": null, "d": "1"}', '{"a": 1e2, "b": [1.0, {"y": 2, "x": 1}], "d": 1}', "[1]",
             '{"a": 1, "a": 2}', '{"a": true, "b": [2], "d": 1.0, "\\ud800é": 0.10}', '{"a": NaN}', '{"a": 1, "b": [2], "d": 1}']
    rows = [(7, i + 1, t) for i, t in enumerate(texts)] + [(8, 1, "{"), (9, 1, "{}")]
    got = corrections.field_changes(spark.createDataFrame(rows, "id long, version int, raw_json string")).collect()
    assert diff(got, [
        (7, 2, "c", "removed", "null", None), (7, 2, "d", "changed", '"1"', "1"), (7, 3, None, "unreadable", None, None),
        (7, 4, None, "unreadable", None, None), (7, 5, "a", "changed", "1E+2", "true"),
        (7, 5, "b", "changed", '[1.0, {"y": 2, "x": 1}]', "[2]"), (7, 5, "?é", "added", None, "0.10"),
        (7, 6, None, "unreadable", None, None), (7, 7, "a", "changed", "true", "1"), (7, 7, "?é", "removed", "0.10", None),
        (8, 1, None, "unreadable", None, None)]) == ""


def test_workflow_runs(spark, small, monkeypatch):
    app = {(r.stream, r.byte_offset): r for r in log_jobs.app_log_table(spark, small).collect()}
    runs, number = {}, defaultdict(lambda: 1)
    for (stream, _), r in sorted(app.items()):
        try:
            entry = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(entry, dict) or not isinstance(entry.get("workflow"), str):
            continue
        key = stream, entry["workflow"]
        run = runs.setdefault((*key, number[key]), [[], False, 0, 0])
        run[0] += [r.ts] if r.ts else []
        run[2] += 1
        run[3] += (r.level or "").lower() in ("error", "exception", "critical", "fatal")
        if (r.message or "").startswith("Workflow run finished"):
            run[1], number[key] = True, number[key] + 1
    want = [(*key, min(ts, default=None), max(ts, default=None), *rest) for key, (ts, *rest) in runs.items()]
    assert any(w[5] for w in want) and max(w[2] for w in want) > 1
    for size in (logs.RUN_PART_BYTES, 5000):
        monkeypatch.setattr(logs, "RUN_PART_BYTES", size)
        assert diff(log_jobs.workflow_run_history(spark, small).collect(), want) == ""
