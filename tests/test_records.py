"""Record transform and run statistics against the plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

import pyref
from compare import diff
from tidewater.operators import records, warehouse
from tidewater.plans import record_jobs
from tidewater.sources.tables import read_table

AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
COLUMNS = ["id", "timestamp", "date", "hour", "value", "value_raw", "was_capped",
           "value_category", "type"]


def spark_transform(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw_json string")
    return records.transform_records(df, AS_OF).select(*COLUMNS).collect()


def python_transform(raws):
    out = []
    for raw in raws:
        rec = pyref.transform(raw)
        if rec is not None:
            out.append(tuple(rec[c] for c in COLUMNS))
    return out


# Made-up records covering the validity, timestamp and value rules.
EDGE_RECORDS = [
    {"id": 1, "is_valid": True}, {"id": 2}, {"id": 3, "is_valid": 1},
    {"id": 4, "is_valid": "false"}, {"id": 5, "is_valid": False}, {"id": 6, "is_valid": None},
    {"id": 7, "is_valid": 0}, {"id": 8, "is_valid": ""}, {"id": 9, "is_valid": []},
    {"id": 10, "is_valid": {}}, {"id": 11, "is_valid": 0.0}, {"id": 12, "is_valid": [0]},
    {"timestamp": "2024-01-15T10:30:00Z"}, {"timestamp": "2024-01-15T23:30:00-05:00"},
    {"timestamp": "2024-01-15T10:30:00+0530"}, {"timestamp": "2024-01-15"},
    {"timestamp": "2024-W03-1"}, {"timestamp": "2024W031"}, {"timestamp": "2024-W03"},
    {"timestamp": "2024-01-15 10:30"}, {"timestamp": "20240115T103000"},
    {"timestamp": "2024-01-15T10:30:00.000"}, {"timestamp": "2024-01-15T10:30:00.123456789"},
    {"timestamp": "2024-01-15T10:30:00,5"}, {"timestamp": "2024"}, {"timestamp": "2024-1-5"},
    {"timestamp": "2024-02-30"}, {"timestamp": None}, {"timestamp": 1705315800},
    {"timestamp": " 2024-01-15"}, {"timestamp": "2024-01-15T24:00:00"},
    {"timestamp": "2024-01-15T10:30:60"}, {"timestamp": "0000-01-01T00:00:00"},
    {"timestamp": "2020-W53-1"}, {"timestamp": "2024-W53-1"}, {"timestamp": "2024-01-15x10:30"},
    {"timestamp": "2024-01-15T10:30:00+05:99"}, {"timestamp": "2024-01-15T10:30:00-00:00"},
    {"timestamp": "2024-01-15T103000123"}, {"timestamp": "2024-01-15T10.5"},
    {"timestamp": "2024-01-15 10:30:00+05:30:15"}, {"timestamp": "2024-01-15T10:30:00."},
    {"timestamp": ""}, {"timestamp": "yesterday"}, {"timestamp": [1]},
    {"value": -5}, {"value": 19.99}, {"value": True}, {"value": False}, {"value": 20},
    {"value": 49.99}, {"value": " 42 "}, {"value": 50}, {"value": 80}, {"value": 100},
    {"value": "1e2"}, {"value": 100.01}, {"value": "1_000"}, {"value": "inf"},
    {"value": "-inf"}, {"value": "nan"}, {"value": "NaN"}, {"value": None}, {"value": ""},
    {"value": "12d"}, {"value": "0x1p3"}, {"value": "1,5"}, {"value": "٣"},
    {"value": "−3"}, {"value": " 7.5 "}, {"value": "1__0"}, {"value": "+.5"},
    {"value": "5."}, {"value": [1]}, {"value": {"a": 1}}, {"value": "Infinity"},
    {"id": "12"}, {"id": 12.5}, {"type": 7}, {"type": None},
]


def test_edge_records(spark):
    raws = [json.dumps(r) for r in EDGE_RECORDS]
    assert diff(spark_transform(spark, raws), python_transform(raws)) == ""


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_landed_records(spark, request, tables):
    root = request.getfixturevalue(tables)
    raws = [r.raw_json for r in read_table(spark, root, "source_records")
            .select("raw_json").collect()]
    assert diff(spark_transform(spark, raws), python_transform(raws)) == ""


def random_timestamps(seed: int, count: int) -> list[str]:
    """ISO-like texts from calendar, compact and week dates, times, offsets and noise."""
    rnd = random.Random(seed)

    def date():
        year = rnd.choice([0, 1, 2020, 2024, 9999, rnd.randrange(10000)])
        kind = rnd.randrange(3)
        if kind == 0:
            return f"{year:04d}-{rnd.randrange(14):02d}-{rnd.randrange(33):02d}"
        if kind == 1:
            return f"{year:04d}{rnd.randrange(14):02d}{rnd.randrange(33):02d}"
        dash = "-" if rnd.random() < .5 else ""
        day = rnd.choice(["", f"{dash}{rnd.randrange(9)}"])
        return f"{year:04d}{dash}W{rnd.randrange(55):02d}{day}"

    def clock():
        if rnd.random() < .2:
            return ""
        return "".join(rnd.choice(options) for options in (
            ["T", " ", "x", "é", "-", "1"], ["00", "10", "23", "24", "7"],
            ["", ":30", "30", ":60", ":5"], ["", ":00", "59", ":60"],
            ["", ".5", ",25", ".123456789", ".", "123"],
            ["", "Z", "+05:30", "-0700", "+05", "+24:00", "-00:00", "+05:30:15", "Zx", "+5"]))

    def noise(text):
        chars = list(text)
        for _ in range(rnd.choice([0, 0, 1, 2])):
            i = rnd.randrange(len(chars) + 1)
            ch = rnd.choice("0123456789:.,+-ZTWx é")
            op = rnd.randrange(3)
            if op == 0:
                chars.insert(i, ch)
            elif i < len(chars):
                if op == 1:
                    chars[i] = ch
                else:
                    del chars[i]
        return "".join(chars)

    return sorted({noise(date() + clock()) for _ in range(count)})


@pytest.mark.parametrize("seed", [7, 11])
def test_timestamps_follow_fromisoformat(spark, seed):
    raws = [json.dumps({"timestamp": t}) for t in random_timestamps(seed, 4000)]
    assert diff(spark_transform(spark, raws), python_transform(raws)) == ""


def test_values_follow_python_float(spark):
    rnd = random.Random(5)
    texts = [repr(rnd.uniform(-1e3, 1e3)) for _ in range(300)]
    texts += [repr(rnd.choice([1e-300, 1e300, 5e-324, 1.7976931348623157e308])) for _ in range(20)]
    texts += ["".join(rnd.choice("0123456789._-+eE inaf٣ \u2003") for _ in range(rnd.randrange(1, 8)))
              for _ in range(2000)]
    raws = [json.dumps({"value": t}) for t in texts]
    assert diff(spark_transform(spark, raws), python_transform(raws)) == ""


def _python_checks(spark, root):
    rows = read_table(spark, root, "source_records").select("batch_id", "raw_json").collect()
    return [(r.batch_id, pyref.checks(r.raw_json)) for r in rows]


def test_batch_stats(spark, small):
    got = record_jobs.batch_stats(spark, small).collect()
    flags = [c for _, c in _python_checks(spark, small)]
    kept = [c for c in flags if c["keep"]]
    want = [(len(flags), len(kept), len(flags) - len(kept),
             sum(c["ts_failed"] for c in kept), sum(c["value_failed"] for c in kept))]
    assert diff(got, want) == ""


def test_error_threshold_alert(spark, small):
    got = record_jobs.error_threshold_alert(spark, small, threshold=3).collect()
    per_batch = Counter()
    batches = set()
    for batch, c in _python_checks(spark, small):
        batches.add(batch)
        per_batch[batch] += (not c["keep"]) + (c["keep"] and c["ts_failed"]) + \
            (c["keep"] and c["value_failed"])
    want = [(b, per_batch[b], per_batch[b] > 3) for b in batches]
    assert diff(got, want) == ""


def test_quarantine_partitions_input(spark, odd):
    got = record_jobs.quarantine_bad_records(spark, odd).collect()
    rows = read_table(spark, odd, "source_records").select("raw_json", "ingested_at").collect()
    want = []
    clean = 0
    for r in rows:
        c = pyref.checks(r.raw_json)
        reason = ("missing_id" if c["id"] is None else "invalid" if not c["keep"] else
                  "bad_timestamp" if c["ts_failed"] else "bad_value" if c["value_failed"] else None)
        if reason:
            want.append((c["id"], r.raw_json, r.ingested_at, reason))
        else:
            clean += 1
    assert diff(got, want) == ""
    assert clean + len(got) == len(rows)


def test_daily_valid_summary(spark, odd):
    got = record_jobs.daily_valid_summary(spark, odd).collect()
    raws = [r.raw_json for r in read_table(spark, odd, "source_records")
            .select("raw_json").collect()]
    assert diff(got, pyref.valid_daily_summary(raws)) == ""
    dates = [r.date for r in got]
    assert dates[-1] is None or None not in dates
    assert [d for d in dates if d] == sorted([d for d in dates if d], reverse=True)


def test_daily_run_metrics_and_kpis(spark, odd):
    got = record_jobs.daily_run_metrics(spark, odd).collect()
    per_day = {}
    for _, c in _python_checks(spark, odd):
        d = per_day.setdefault(c["date"], [0, 0])
        d[0] += 1
        d[1] += c["keep"]
    want = []
    for date, (n, ok) in per_day.items():
        rate = (Decimal(ok) * 100 / Decimal(n)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        want.append((date, n, ok, n - ok, float(rate)))
    assert diff(got, want) == ""
    kpis = warehouse.run_kpis(record_jobs.daily_run_metrics(spark, odd)).collect()
    assert kpis[0].total_records_processed == sum(w[1] for w in want)
    assert math.isclose(kpis[0].mean_success_rate, sum(w[4] for w in want) / len(want))


def test_transform_is_one_narrow_stage(spark, small):
    """No shuffle and no Python in the record transform: it stays in generated code."""
    plan = records.transform_records(read_table(spark, small, "source_records"), AS_OF) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_transform_reads_only_raw_json(spark, small):
    plan = records.transform_records(read_table(spark, small, "source_records"), AS_OF) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<raw_json:string>" in plan


def test_summary_has_one_shuffle(spark, small):
    summary = warehouse.daily_summary(
        warehouse.staged_data(read_table(spark, small, "source_records"), AS_OF), AS_OF)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_type_counts_treats_null_as_other(spark):
    df = spark.createDataFrame([("type1",), ("type2",), (None,), ("Type1",), ("type1",)],
                               "type string")
    row = records.type_counts(df).first()
    assert (row.total, row.type1_count, row.type2_count, row.other_count) == (5, 2, 1, 2)


def test_drop_duplicates_compares_maps(spark):
    df = spark.createDataFrame([(1, {"a": "x"}), (1, {"a": "x"}), (1, {"a": "y"}), (None, None),
                                (None, None)], "k int, m map<string,string>")
    assert records.drop_duplicates(df).count() == 3


def test_processed_at_is_the_given_instant(spark):
    df = spark.createDataFrame([('{"id": 1}',)], "raw_json string")
    row = records.transform_records(df, AS_OF).select(F.unix_seconds("processed_at")).first()
    assert row[0] == int(AS_OF.timestamp())
