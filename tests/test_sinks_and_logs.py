"""Table and file sinks, row rewrites, and the log label rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import diff
from tidewater.functions import logfields as L
from tidewater.operators import logs
from tidewater.plans import record_jobs
from tidewater.sinks.files import read_partitioned, write_partitioned
from tidewater.sinks.multi import write_everywhere
from tidewater.sinks.tables import (create_database, delete_rows, replace_with_version,
                                    update_rows, write_table)


def test_table_write_modes(spark, tmp_path):
    db = create_database(spark, "modes_test", str(tmp_path / "db"))
    table = f"{db}.t"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_table(rows, table, "fail")
    with pytest.raises(AnalysisException):
        write_table(rows, table, "fail")
    assert spark.table(table).count() == 2
    write_table(rows, table, "append")
    write_table(rows, table, "replace")
    write_table(rows, table, "append")
    assert sorted(spark.table(table).collect()) == sorted(rows.collect() * 2)
    with pytest.raises(ValueError):
        write_table(rows, table, "merge")


def test_update_reads_old_row_and_keeps_null_conditions(spark):
    df = spark.createDataFrame([(1, " Garden ", "rake"), (2, "garden", "hoe"), (3, None, "x"),
                                (4, "Toys", "ball")], "id int, category string, item string")
    cat = F.col("category")
    out = update_rows(df, F.lower(F.trim(cat)) == "garden",
                      {"category": F.lit("Garden"), "item": F.concat(cat, F.lit(": "), "item")})
    assert sorted(out.collect()) == sorted([(1, "Garden", " Garden : rake"),
                                            (2, "Garden", "garden: hoe"), (3, None, "x"),
                                            (4, "Toys", "ball")])


def test_delete_keeps_null_conditions(spark):
    df = spark.createDataFrame([(1, -1.0), (2, None), (3, 5.0)], "id int, sales double")
    assert sorted(r.id for r in delete_rows(df, F.col("sales") < 0).collect()) == [2, 3]


def test_versioned_rewrite_switches_location(spark, tmp_path):
    db = create_database(spark, "versions_test", str(tmp_path / "db"))
    first = str(tmp_path / "v0")
    spark.createDataFrame([(1,), (2,)], "k int").write.parquet(first)
    spark.sql(f"CREATE TABLE {db}.t USING parquet LOCATION '{first}'")
    new = delete_rows(spark.table(f"{db}.t"), F.col("k") == 1)
    location = replace_with_version(spark, f"{db}.t", new, str(tmp_path / "versions"))
    assert [r.k for r in spark.table(f"{db}.t").collect()] == [2]
    assert spark.read.parquet(first).count() == 2
    assert location.startswith(str(tmp_path / "versions"))


def test_partitioned_rerun_replaces_only_its_dates(spark, tmp_path):
    schema = "id int, date date"
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    path = str(tmp_path / "by_date")
    write_partitioned(spark.createDataFrame([(i, d) for i, d in enumerate(days)] + [(9, None)],
                                            schema), path)
    write_partitioned(spark.createDataFrame([(7, days[1]), (8, days[1])], schema), path)
    got = read_partitioned(spark, path, spark.createDataFrame([], schema).schema).collect()
    assert sorted(got, key=lambda r: r.id) == [(0, days[0]), (2, days[2]), (7, days[1]),
                                              (8, days[1]), (9, None)]


def test_multi_destination_reports_failures(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "k int")
    good = str(tmp_path / "good")

    def broken(df):
        raise OSError("destination offline")
    outcomes = write_everywhere(rows, {"good": lambda d: d.write.parquet(good), "bad": broken})
    assert [(o.destination, o.ok) for o in outcomes] == [("good", True), ("bad", False)]
    assert spark.read.parquet(good).count() == 2


def test_multi_destination_job(spark, small):
    out = record_jobs.multi_destination_write(spark, small)
    summary = record_jobs.daily_valid_summary(spark, small).collect()
    for dest in ("primary_db", "backup_storage"):
        got = out.where(F.col("destination") == dest).drop("destination").collect()
        assert diff(got, summary) == ""


def test_table_sink_and_partitioned_jobs(spark, small):
    transformed = record_jobs.record_etl_run(spark, small).collect()
    assert diff(record_jobs.table_sink_modes(spark, small).collect(), transformed * 2) == ""
    assert diff(record_jobs.partitioned_file_sink(spark, small).collect(), transformed) == ""


def test_template_routes_exact_types(spark, small):
    import json
    from tidewater.sources.tables import read_table
    got = record_jobs.template_asset_run(spark, small).collect()
    want = []
    for r in read_table(spark, small, "source_records").select("raw_json").collect():
        rec = json.loads(r.raw_json)
        table = {"type1": "output_table_1", "type2": "output_table_2"}.get(rec.get("type")) \
            if isinstance(rec.get("type"), str) else None
        if table:
            ident = rec.get("id") if type(rec.get("id")) is int else None
            want.append((table, ident, r.raw_json, "2023-01-01T00:00:00Z"))
    assert diff(got, want) == ""


def test_severity_and_component_rules(spark):
    # Made-up log lines covering level spellings and component derivation.
    lines = [
        '{"level": "WARN", "logger": "wfkit.cli.config"}',
        '{"level": "exception", "logger": "wfkit.cli", "component": "api"}',
        '{"level": "fatal", "logger": "workflow.assets"}',
        '{"level": "trace", "logger": "wfkit"}',
        '{"level": "success", "logger": "wfkit..x"}',
        '{"level": "notice", "component": null, "logger": "wfkit.api"}',
        '{"level": "verbose", "component": 5}',
        '{"logger": "wfkit.api.requests"}',
        'plain text line',
    ]
    df = spark.createDataFrame([("s", i, dt.datetime(2024, 1, 1), "wfapp", None, line)
                                for i, line in enumerate(lines)],
                               "stream string, byte_offset long, collected_at timestamp, "
                               "job string, docker_meta map<string,string>, line string")
    app = logs.app_logs(df, keep=("_is_object", "_component_present", "_component_plain"))
    got = sorted(logs.severity_and_component(app).collect())
    assert [(r.severity, r.component) for r in got] == [
        ("WARNING", "cli"), ("ERROR", "api"), ("CRITICAL", None), ("DEBUG", None),
        ("INFO", ""), ("INFO", None), ("INFO", "5"), ("INFO", "api")]


def test_threshold_ranks():
    assert L.threshold_rank("warning") == 2
    assert L.threshold_rank("CRITICAL") == 4
    assert L.threshold_rank("loud") == L.threshold_rank("info") == 1
    assert L.threshold_rank(None) == 1


def test_rfc3339_instants(spark):
    texts = ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00.123456789+02:00",
             "2024-01-01T10:00:00+00:00", "2024-13-45T99:00:00Z", "2024-01-01 10:00:00Z",
             "2024-01-01T24:00:00Z", "2024-01-01T10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(L.rfc3339_instant(F.col("t")))).collect()]
    base = int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base - 7_200_000_000 + 123456, base, None, None, None, None, None]


def test_trace_ids_are_case_sensitive(spark):
    df = spark.createDataFrame([("a trace_id=ab_12 x trace_id=zz",), ("TRACE_ID=abc",),
                                ("trace_id=",), ("trace_id=é1",)], "line string")
    got = [r[0] for r in df.select(L.trace_id(F.col("line"))).collect()]
    assert got == ["ab_12", None, None, None]


def test_materialize_model_replaces(spark, tmp_path):
    from tidewater.sinks.tables import materialize_model
    first = spark.createDataFrame([(1,)], "k int")
    table = materialize_model(first, "models_test", "my_model", str(tmp_path / "models"))
    materialize_model(spark.createDataFrame([(2,), (3,)], "k int"), "models_test", "my_model")
    assert sorted(r.k for r in spark.table(table).collect()) == [2, 3]


def _app_rows(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, level string, errors long")


def test_last_value_per_series(spark):
    t = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    points = spark.createDataFrame([("a", t[0], 1), ("a", t[2], 5), ("a", t[3], None),
                                    ("b", t[1], 7)], "series string, bucket timestamp, v long")
    got = sorted(logs.last_value_per_series(points, ["series"], "bucket", "v").collect())
    assert got == [("a", t[2], 5), ("b", t[1], 7)]


def test_sliding_rate_counts_each_covering_window(spark):
    base = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(base + dt.timedelta(minutes=m), "info", None) for m in (0, 10, 40)]
    got = logs.sliding_rate(_app_rows(spark, rows), "level", 3600, 1800).collect()
    counts = {r.window_start: round(r.lines_per_second * 3600) for r in got}
    assert counts == {base - dt.timedelta(minutes=30): 2, base: 3,
                      base + dt.timedelta(minutes=30): 1}


def test_summary_pages(spark, small):
    from tidewater.operators import warehouse
    from tidewater.sources.tables import read_table
    summary = warehouse.daily_summary(
        warehouse.staged_data(read_table(spark, small, "source_records")))
    pages = [warehouse.summary_page(summary, p).collect() for p in (1, 2)]
    assert [r.position for r in pages[0]] == [1, 2, 3, 4, 5]
    assert [r.position for r in pages[1]] == [6, 7, 8, 9, 10]


def test_reshipped_copies_report(spark):
    rows = [("s", 0, dt.datetime(2024, 1, 1, 0, m), "wfapp", None, "x") for m in (0, 5)] + \
        [("s", 1, dt.datetime(2024, 1, 1), "wfapp", None, "y")]
    df = spark.createDataFrame(rows, "stream string, byte_offset long, collected_at timestamp, "
                                     "job string, docker_meta map<string,string>, line string")
    report = logs.reshipped_copies(df).first()
    assert (report.lines_in, report.lines_out, report.copies_dropped) == (3, 2, 1)
    first = logs.first_shipments(df).collect()
    assert sorted((r.byte_offset, r.collected_at) for r in first) == [
        (0, dt.datetime(2024, 1, 1, 0, 0)), (1, dt.datetime(2024, 1, 1))]


def test_stream_tables_read_empty_before_first_batch(spark, tmp_path):
    from tidewater.streaming import jobs
    missing = str(tmp_path / "never-written")
    assert jobs.live_log_counts(spark, missing).count() == 0
    assert jobs.daily_summary_view(spark, missing).count() == 0
    assert jobs.read_summary(spark, missing).count() == 0
    assert jobs.read_current_state(spark, missing).count() == 0
    assert jobs.read_record_table(spark, missing).count() == 0
