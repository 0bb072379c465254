"""Every job that reference SQL can state, compared with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from tidewater.plans import (log_jobs, log_oracles, sales_jobs, sales_oracles,
                             )

TABLES = ["source_registry", "source_records", "fetch_log", "stored_objects", "log_lines",
          "sales_orders"]


@pytest.mark.parametrize("pattern", [("Vintage_Maps", "2021"), ("100% Wool", "202_"),
                                     ("Hats\\Caps", "%"), ("garden", "%"), ("%", "19__")])
def test_orders_by_category_patterns(spark, odd, pattern):
    category, year = pattern
    sql = sales_oracles.MONTHLY_SALES_BY_CATEGORY.replace(
        "category LIKE '%'", "category LIKE $c").replace(
        "LIKE '%'", "LIKE $y")
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sales_orders AS SELECT * FROM read_parquet('{odd}/sales_orders.parquet')")
    want = con.execute(sql, {"c": category, "y": year}).fetchall()
    got = sales_jobs.orders_by_category(spark, odd, category, year).collect()
    assert diff(got, want) == ""


def test_first_row_of_missing_category_is_empty(spark, odd):
    assert sales_jobs.sql_first_row_job(spark, odd, "No Such Category").count() == 0


def test_min_level_threshold_text_means_info(spark, small):
    loud = log_jobs.min_level_filter(spark, small, "loud").collect()
    info = log_jobs.min_level_filter(spark, small, "INFO").collect()
    assert diff(loud, info) == ""
    assert all(r.severity != "DEBUG" for r in loud)


def test_request_latency_quantiles_are_close(spark, odd):
    got = {r.path: r for r in log_jobs.request_latency_quantiles(spark, odd).collect()}
    exact = duckdb_rows(log_oracles.WITH_PARSED + """
        , latencies AS (
            SELECT try(obj ->> '$.path') AS path,
                   CAST(try(obj ->> '$.process_time_ms') AS DOUBLE) AS ms
            FROM timed WHERE is_object AND logger = 'wfkit.api.requests'
              AND try(json_type(obj, '$.process_time_ms')) = 'VARCHAR'
              AND regexp_full_match(try(obj ->> '$.process_time_ms'),
                                    '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
        )
        SELECT path, count(*), quantile_disc(ms, 0.5), quantile_disc(ms, 0.95),
               quantile_disc(ms, 0.99)
        FROM latencies GROUP BY path""", odd, TABLES)
    assert set(got) == {row[0] for row in exact}
    for path, n, p50, p95, p99 in exact:
        assert got[path].requests == n
        for approx, want in ((got[path].p50_ms, p50), (got[path].p95_ms, p95),
                             (got[path].p99_ms, p99)):
            assert abs(approx - want) <= 0.05 * abs(want) + 1e-9


def test_distinct_trace_estimates_are_close(spark, medium):
    got = {r.bucket_start: r.distinct_traces
           for r in log_jobs.distinct_trace_estimate(spark, medium).collect()}
    exact = duckdb_rows(log_oracles.WITH_PARSED + f"""
        SELECT {log_oracles.HOUR_BUCKET} AS bucket_start,
               count(DISTINCT regexp_extract(line, 'trace_id=([A-Za-z0-9_]+)', 1))
        FROM timed WHERE ts IS NOT NULL AND regexp_matches(line, 'trace_id=[A-Za-z0-9_]')
        GROUP BY ALL""", medium, TABLES)
    assert len(got) == len(exact)
    for bucket, n in exact:
        estimate = got[bucket.replace(tzinfo=None)] if bucket.tzinfo else got[bucket]
        assert abs(estimate - n) <= 0.05 * n
