"""Tables kept as merged runs: any order of copies, repeated batches, and writes that died."""

from __future__ import annotations

import datetime as dt
import os
import random

from compare import diff
from tidewater.operators import records
from tidewater.sinks import runs

SCHEMA = "id long, raw_json string, source_id long, batch_id long, ingested_at timestamp"


def test_widest_runs():
    assert runs.widest([(0, 0), (1, 1), (0, 7), (8, 8), (9, 9), (0, 63), (64, 64), (70, 70)]) == [(0, 63), (64, 64), (70, 70)]
    assert runs.widest([]) == []


def test_latest_versions_survive_repeats_and_died_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FANOUT", 2)
    rng, target = random.Random(3), str(tmp_path / "current")
    rows = [(rng.choice([None, *range(12)]), f'{{"v": {i}}}', 1, i // 10, dt.datetime(2024, 1, 1, rng.randrange(24))) for i in range(70)]
    rows = [r for r in rows if r[3] != 5]
    for number in (0, 1, 1, 2, 3, 4, 6):
        batch = spark.createDataFrame([r for r in rows if r[3] == number], SCHEMA)
        runs.add_run(batch, number, target, records.latest_versions)
        if number == 1:
            before = {f: os.path.getmtime(f"{target}/0-1/{f}") for f in os.listdir(f"{target}/0-1")}
    want = {}
    for row in rows:
        if row[0] is not None:
            want[row[0]] = max(want.get(row[0], row), row, key=lambda r: (r[4], r[1]))
    assert diff(runs.read_runs(spark, target, SCHEMA, records.latest_versions).collect(), want.values()) == ""
    # Later batches leave the files of earlier runs as they were.
    assert before == {f: os.path.getmtime(f"{target}/0-1/{f}") for f in os.listdir(f"{target}/0-1")}
    assert runs.widest(runs.complete_runs(spark, target)) == [(0, 3), (4, 4), (6, 6)]
    # A merged run whose write died has no success mark; the runs that it would replace still count.
    os.rename(f"{target}/0-3/_SUCCESS", f"{target}/0-3/_unfinished")
    assert diff(runs.read_runs(spark, target, SCHEMA, records.latest_versions).collect(), want.values()) == ""
