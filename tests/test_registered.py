"""Sources read by their specs, the record workflow over them, record history and field inventory."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
import pyref
from compare import diff
from tidewater.operators import history, records
from tidewater.plans import warehouse_jobs

# Made-up specs, one for every reader and every way to fail.
REGISTRY = [
    (1, "api", '{"url": "https://a.invalid"}'), (2, None, '{"url": "https://b.invalid"}'), (3, "api", "{}"),
    (4, "file", '{"path": "in/"}'), (5, "file", '{"path": "in/x", "format": "csv", "delimiter": ";", "encoding": "latin-1"}'),
    (6, "file", '{"path": "nowhere/"}'), (7, "file", '{"format": "json"}'), (8, "file", '{"path": "in/", "format": null}'),
    (9, "file", "no json"), (10, "ftp", "{}"), (11, "mock", '{"count": 3}'), (12, "mock", '{"count": 0}'),
    (13, "database", '{"query": "q"}'), (14, "file", '{"path": "p", "format": "parquet"}'), (15, "mock", "[]"), (16, "mock", "{}"),
]
RESPONSES = [(100, 1, 200, '[{"id": 1, "timestamp": 5, "type": "type1"}, 7]'), (101, 1, 500, None), (102, 2, 200, "{"), (103, 3, 200, "[]")]
HEADER = "id;timestamp;value;type;is_valid\n"
OBJECTS = [("in/a.json", b'{"data": [{"id": 2}]}'), ("in/x1", (HEADER + '3;"2024-01-01";1;ty\xe9;true\nx;;;;maybe\n1;2\n').encode("latin-1")),
           ("in/x2", b"id,timestamp\n1,2\n"), ("in/x3", b""), ("IN/a", b"[]")]
RECORDS = [(13, '{"id": 8, "is_valid": false}'), (13, '{"id": 9, "type": "type2"}'), (14, '{"id": 10}'), (1, '{"id": 0}')]


def test_records_that_do_not_parse_as_a_whole(spark):
    """Python's reader takes the last of repeated keys, and NaN."""
    texts = ['{"id": 1, "id": 2, "is_valid": false}', '{"id": 1, "id": 2, "value": 5}', '{"id": 3, "value": NaN}',
             '{"value": NaN, "is_valid": null}', '{"id": 4, "type": "a", "type": "b", "timestamp": "2024-01-15"}']
    got = records.transform_records(spark.createDataFrame([(t,) for t in texts], "raw_json string"), "2024-04-01").collect()
    assert [(r.id, r.type, r.value_category) for r in got] == [(2, None, "low"), (3, None, "very_high"), (4, "b", None)]


def test_history_does_not_depend_on_runs(spark, tmp_path):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.choice([1, 2, 3, None]), f'{{"v": {rng.randint(0, 2)}}}', start + dt.timedelta(hours=rng.randint(0, 30)), i // 15)
            for i in range(120)]
    frame = spark.createDataFrame(rows, "id long, raw_json string, ingested_at timestamp, batch_id long")
    results = []
    for name, runs in {"once": ["true"], "each": [f"batch_id = {b}" for b in range(8)],
                       "again": ["batch_id < 5", "batch_id >= 3", "batch_id < 2"]}.items():
        for run in runs:
            history.apply_batches(frame.where(run), f"{tmp_path}/{name}")
        results.append(history.read_history(spark, f"{tmp_path}/{name}").collect())
    want = []
    for ident in (1, 2, 3):
        versions = []
        for _, text, at, _ in sorted((r for r in rows if r[0] == ident), key=lambda r: (r[2], r[1])):
            if versions and versions[-1][0] == text:
                versions[-1][2] += 1
            else:
                versions.append([text, at, 1])
        ends = [v[1] for v in versions[1:]] + [None]
        want += [(ident, i + 1, text, at, end, i + 1 == len(versions), n)
                 for i, ((text, at, n), end) in enumerate(zip(versions, ends))]
    assert all(diff(result, want) == "" for result in results)


def fields(value, path=""):
    names = {str: "text", bool: "boolean", type(None): "null", list: "list", dict: "object"}
    for key, item in value.items():
        yield path + key, names.get(type(item), "number")
        if isinstance(item, dict):
            yield from fields(item, f"{path}{key}.")


def test_models_are_replaced_whole(spark, small):
    first = warehouse_jobs.materialize_models(spark, small, "models_replaced").collect()
    again = warehouse_jobs.materialize_models(spark, small, "models_replaced").collect()
    assert diff(first, again) == "" and {r.model for r in first} == {"staged_data", "summary_table", "my_model"}
    staged = spark.table("models_replaced.staged_data")
    assert [(r.column, r.type) for r in first if r.model == "staged_data"][:2] == [("id", "BIGINT"), ("timestamp", "TIMESTAMP_NTZ")]
    assert {r.column: r.null_count for r in first if r.model == "staged_data"}["id"] == staged.where("id IS NULL").count()
    broken = staged.selectExpr("id", "raise_error('made up for the test') AS timestamp")
    with pytest.raises(Exception, match="made up"):
        from tidewater.sinks.tables import materialize_model
        materialize_model(broken, "models_replaced", "staged_data")
    assert spark.table("models_replaced.staged_data").count() == staged.count() > 0
