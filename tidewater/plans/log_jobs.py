"""Log jobs: landing collected lines and the dashboards' log queries."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import logs
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

log = logging.getLogger("tidewater.logs")

# The dashboards' default window for the log panels: the first quarter of 2024, UTC.
SELECT_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SELECT_END = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
SELECT_LEVELS = "error|warning"


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The collected lines.  Every log job keeps one copy per file position first,
    and that shuffle already spreads the lines over all tasks before parsing."""
    return read_table(spark, root, "log_lines")


def app_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Parsed application log lines, one per file position (batch form of the ingest)."""
    return logs.app_logs(log_lines(spark, root))


CONTAINER_LOG_SCHEMA = ("stream string, byte_offset bigint, container string, service string, "
                        "project string, ts timestamp, level string, logger string, "
                        "message string, line string")


def container_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land container log lines with container, service and project labels; read them back."""
    out = f"{run_folder(spark, 'container_log_ingest')}/container_logs"
    logs.container_logs(log_lines(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.schema(CONTAINER_LOG_SCHEMA).parquet(out)


def error_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Message patterns of the application's error lines, to see which errors are new or frequent."""
    return logs.error_patterns(app_log_table(spark, root))


def workflow_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every run of every workflow as its log lines tell it: start, end, outcome and errors."""
    return logs.workflow_runs(log_lines(spark, root))


def system_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """System log lines labelled with job and file name."""
    return logs.system_logs(log_lines(spark, root))


def log_severity_component(spark: SparkSession, root: str) -> DataFrame:
    """Severity and component of each application JSON log entry."""
    app = logs.app_logs(log_lines(spark, root),
                        keep=("_is_object", "_component_present", "_component_plain"))
    return logs.severity_and_component(app)


def min_level_filter(spark: SparkSession, root: str, threshold: str = "warning") -> DataFrame:
    """Application log entries at or above the threshold severity."""
    return logs.at_least(log_severity_component(spark, root), threshold)


def trace_link_extract(spark: SparkSession, root: str) -> DataFrame:
    """Trace ids of all log lines that carry one."""
    return logs.trace_links(log_lines(spark, root))


def log_selector(spark: SparkSession, root: str) -> DataFrame:
    """Application entries at level error or warning in the dashboards' time range."""
    selected = logs.select_logs(app_log_table(spark, root), SELECT_LEVELS, SELECT_START,
                                SELECT_END)
    return selected.select("stream", "byte_offset", "ts", "level", "line")


def latest_logs(spark: SparkSession, root: str) -> DataFrame:
    """The logs panel: the newest 1,000 selected entries."""
    return logs.latest_entries(log_selector(spark, root), 1000)


def service_log_tail(spark: SparkSession, root: str) -> DataFrame:
    """Last 100 lines of every container service."""
    return logs.tail_per_service(log_lines(spark, root), 100)


LOG_LINE_SCHEMA = ("stream string, byte_offset bigint, collected_at timestamp, job string, "
                   "docker_meta map<string,string>, line string")


def log_reship_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Land every line once (its first shipment), report the copies dropped, read it back."""
    out = f"{run_folder(spark, 'log_reship_dedup')}/log_lines"
    land_deduplicated(log_lines(spark, root), out)
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(out)


def land_deduplicated(lines: DataFrame, path: str) -> int:
    """Write the first shipment of every line and return how many copies were dropped."""
    obs_in, obs_out = Observation("lines_in"), Observation("lines_out")
    first = logs.first_shipments(lines.observe(obs_in, F.count(F.lit(1)).alias("n")))
    first.observe(obs_out, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    dropped = obs_in.get["n"] - obs_out.get["n"]
    log.info("dropped %d re-shipped copies", dropped)
    return dropped


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Application lines collected more than an hour after their own time."""
    return logs.late_lines(logs.app_logs(log_lines(spark, root), keep=("collected_at",)))


def log_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Lines per second by level (as written, NULL its own series) in each UTC hour."""
    return logs.rate_by(app_log_table(spark, root), "level")


def log_rate_by_component(spark: SparkSession, root: str) -> DataFrame:
    """Lines per second by the line's own component in each UTC hour."""
    return logs.rate_by(app_log_table(spark, root), "component")


def error_count_series(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines at level exactly ``error`` in each non-empty UTC hour."""
    return logs.error_counts(app_log_table(spark, root))


def total_errors_stat(spark: SparkSession, root: str) -> DataFrame:
    """The error stat: the most recent non-empty hour of the error series."""
    return logs.last_point(error_count_series(spark, root))


def top_components(spark: SparkSession, root: str) -> DataFrame:
    """The five components with most lines in each UTC hour (ties by name, NULL first)."""
    return logs.top_per_bucket(app_log_table(spark, root), "component", 5)


def top_loggers(spark: SparkSession, root: str, component: str | None = None) -> DataFrame:
    """The five loggers with most lines in each UTC hour; ``component`` narrows to one component."""
    return logs.top_per_bucket(app_log_table(spark, root), "logger", 5, component=component)


def cli_error_logs(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose own component is ``cli`` and level is ``error``, as the CLI panel shows."""
    return logs.cli_errors(app_log_table(spark, root))


def request_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request lines with their client (4xx) and server (5xx) error counts."""
    return logs.request_error_rate(logs.request_lines(log_lines(spark, root)))


def request_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile processing time per API path."""
    return logs.latency_quantiles(logs.request_lines(log_lines(spark, root)))


def distinct_trace_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct trace ids per UTC hour."""
    return logs.distinct_traces(log_lines(spark, root))
