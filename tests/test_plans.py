"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tidewater.plans import log_jobs, record_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tail_and_top_k_limit_groups_before_the_shuffle(spark, small):
    for df in (log_jobs.service_log_tail(spark, small), log_jobs.top_loggers(spark, small)):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_log_jobs_push_the_job_filter_into_the_scan(spark, small):
    plan = plan_of(log_jobs.app_log_table(spark, small))
    assert "PushedFilters: [IsNotNull(job), EqualTo(job,wfapp)]" in plan
    assert "ReadSchema: struct<stream:string,byte_offset:bigint,collected_at:timestamp," \
           "job:string,line:string>" in plan


@pytest.mark.parametrize("job", [
    log_jobs.log_rate_by_level, log_jobs.log_rate_by_component, log_jobs.error_count_series,
    log_jobs.top_loggers, log_jobs.log_selector, log_jobs.cli_error_logs,
    log_jobs.distinct_trace_estimate, record_jobs.daily_valid_summary])
def test_filters_do_not_parse_json_again(spark, small, job):
    optimized = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"parse_?json\(", optimized, re.IGNORECASE)) == 1


def test_latest_logs_is_a_top_k_not_a_full_sort(spark, small):
    assert "TakeOrderedAndProject" in plan_of(log_jobs.latest_logs(spark, small))


def test_spread_follows_the_session_setting(spark):
    from tidewater.sources.tables import PARSE_PARTITIONS, spread
    one = spark.range(1000).coalesce(1)
    assert spread(one) is one
    spark.conf.set(PARSE_PARTITIONS, "7")
    try:
        assert spread(one).rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset(PARSE_PARTITIONS)
