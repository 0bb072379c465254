"""Inputs beyond the common case: late log lines, long quoted cells, line breaks, large offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import isotime, logfields
from tidewater.operators import sales
from tidewater.schemas import LOG_LINES
from tidewater.sources import http
from tidewater.streaming import jobs


def test_backlog_and_late_copies_land_once(spark, tmp_path):
    day, start = dt.timedelta(days=1), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # One made-up line per file: new, a month-old backlog, then after a restart a month-late copy and a new one.
    shipments = [(1, start), (2, start - 31 * day), (1, start + 31 * day), (3, start + 32 * day)]
    line = '{"event": "e", "level": "info", "timestamp": "2024-02-01T00:00:00Z"}'
    for number, (offset, collected) in enumerate(shipments):
        row = {"stream": "/logs/a", "byte_offset": offset, "collected_at": collected, "job": "wfapp", "line": line}
        spark.createDataFrame([tuple(row.get(f) for f in LOG_LINES.fieldNames())], LOG_LINES) \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        if number % 2:
            query = jobs.start_app_log_ingest(jobs.landing_stream(spark, f"{tmp_path}/landing", LOG_LINES, 1),
                                              f"{tmp_path}/logs", f"{tmp_path}/checkpoint")
            query.awaitTermination()
    assert sorted(r.byte_offset for r in jobs.read_app_logs(spark, f"{tmp_path}/logs").collect()) == [1, 2, 3]
    assert [r.lines for r in jobs.live_log_counts(spark, f"{tmp_path}/logs").collect()] == [3]


def test_a_final_line_break_is_part_of_the_value(spark):
    times = spark.createDataFrame([("2024-01-15T10:30:00\n",), ("2024-01-15\n",), ("20240115T103000\n",)], "t string")
    assert not any(r.x_ok for r in isotime.with_python_isoformat(times, "t", "x").collect())
    assert times.where(isotime.sql_timestamp(F.col("t")).isNotNull()).count() == 0
    words = spark.createDataFrame([("Garden\n",)], "w string")
    assert words.where(sales.like(F.col("w"), "Garden") | logfields.whole_match(F.col("w"), "Garden")).count() == 0


def test_offsets_of_up_to_a_day(spark):
    texts = ["2024-01-15T10:30:00+19:00", "2024-01-15T10:30:00.5-23:59", "2024-01-15T10:30:00+24:00", "2024-01-15T10:30:00Z\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select(F.unix_micros(logfields.rfc3339_instant(F.col("t"))).alias("us")).collect()
    want = [int(dt.datetime.fromisoformat(t).timestamp() * 1_000_000) for t in texts[:2]]
    assert [r.us for r in rows] == [*want, None, None]


def test_small_sales_add_up(spark):
    day = dt.datetime(2024, 1, 2)
    orders = spark.createDataFrame([("a", day, 0.004)] * 3, "category string, order_datetime timestamp_ntz, sales double")
    assert abs(sales.monthly_sales_by_category(orders).first().sales_usd - 0.012) < 1e-12


def test_malformed_urls_are_reported(spark):
    rows = spark.createDataFrame([("http://a b/", "GET"), ("nothing", "GET")], "url string, method string")
    requests = rows.withColumns({"headers": F.lit(None).cast("map<string,string>"), "params": F.lit(None).cast("map<string,string>")})
    got = http.fetch(requests, retries=0, delay_seconds=0.0).collect()
    assert all(r.error and r.status_code is None for r in got)
