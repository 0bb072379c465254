"""Log analytics: landing collected log lines and the dashboards' queries over them.

Collected lines are keyed by ``(stream, byte_offset)``; the collector may ship a
line twice, so every job first keeps one copy per position (the earliest
``collected_at``).  Application lines are JSON objects whose ``timestamp`` is
RFC 3339 event time; other lines keep NULL parsed fields.

All queries are DataFrame plans: a partial-then-final aggregate for counts and
rates, ``row_number`` windows (with Spark's per-partition group limit before
the shuffle) for top-k and tail, and ``approx_count_distinct`` and
``percentile_approx`` sketches for distinct traces and latency quantiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import jsonfields as J
from tidewater.functions import logfields as L
from tidewater.functions.staging import Scratch, computed_once

APP_JOB, CONTAINER_JOB, SYSTEM_JOB = "wfapp", "containers", "varlogs"
REQUEST_LOGGER = "wfkit.api.requests"

# Compose metadata keys attached to container streams by the collector.
CONTAINER_NAME_KEY = "__meta_docker_container_name"
SERVICE_KEY = "__meta_docker_container_label_com_docker_compose_service"
PROJECT_KEY = "__meta_docker_container_label_com_docker_compose_project"

KEY = ["stream", "byte_offset"]
APP_COLUMNS = ["stream", "byte_offset", "ts", "level", "component", "logger", "severity",
               "message", "line"]


def first_shipments(df: DataFrame) -> DataFrame:
    """One row per ``(stream, byte_offset)``: the copy with the earliest ``collected_at``.

    The aggregate only has to carry the first copy; partial aggregation drops
    re-shipped copies before the shuffle.
    """
    others = [c for c in df.columns if c not in KEY + ["collected_at"]]
    agg = [F.min("collected_at").alias("collected_at")]
    if others:
        # Copies collected at the same instant are told apart by line, then job, then
        # the richer metadata, then its text, so the choice never depends on task order.
        order = [F.col("collected_at")]
        order += [F.col(c) for c in ("line", "job") if c in others]
        if "docker_meta" in others:
            meta = F.col("docker_meta")
            order.append(F.when(meta.isNotNull(), -F.size(meta)).otherwise(0))
            order.append(F.when(meta.isNotNull(), F.to_json(F.map_from_entries(F.array_sort(F.map_entries(meta))))))
        agg.append(F.min_by(F.struct(*others), F.struct(*order)).alias("_first"))
    out = df.groupBy(*KEY).agg(*agg)
    if others:
        out = out.select(*KEY, "collected_at", *[F.col(f"_first.{c}").alias(c) for c in others])
    return out.select(*df.columns)


def reshipped_copies(df: DataFrame) -> DataFrame:
    """One-row report: lines in, distinct positions out and copies dropped."""
    return df.agg(F.count(F.lit(1)).alias("lines_in"),
                  F.count_distinct(*KEY).alias("lines_out")) \
        .withColumn("copies_dropped", F.col("lines_in") - F.col("lines_out"))


def parse_json_line(df: DataFrame, text_keys: tuple[str, ...] = (),
                    plain_keys: tuple[str, ...] = (), int_keys: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``line`` as a JSON object once and add the standard log fields.

    Adds ``ts`` (RFC 3339 ``timestamp`` as a UTC instant), ``level``,
    ``component``, ``logger``, ``severity`` and ``message`` (``event``) as
    their JSON text values, and ``_is_object``.  ``text_keys`` adds more keys
    as text (strings only), ``plain_keys`` as text of any JSON type (with
    ``_<key>_present`` flags), ``int_keys`` as JSON integers.  Lines that are
    not JSON objects get NULL fields.
    """
    c = Scratch("__log_")
    doc = F.col(c("doc"))
    df = df.withColumn(c("doc"), J.parse(F.col("line")))
    df = df.withColumn("_is_object", F.coalesce(J.kind(doc).startswith("OBJECT"), F.lit(False)))
    names = {"level": "level", "component": "component", "logger": "logger",
             "severity": "severity", "message": "event", "_ts_text": "timestamp"}
    names.update({k: k for k in text_keys})
    fields = {out: F.when(F.col("_is_object"), J.as_text(J.field(doc, key)))
              for out, key in names.items()}
    for key in plain_keys:
        value = J.field(doc, key)
        fields[f"_{key}_present"] = F.col("_is_object") & value.isNotNull()
        fields[f"_{key}_plain"] = F.when(F.col("_is_object"), J.as_plain_text(value))
    for key in int_keys:
        fields[key] = F.when(F.col("_is_object"), J.as_integer(J.field(doc, key)))
    df = df.withColumns(fields)
    df = df.withColumn("ts", L.rfc3339_instant(F.col("_ts_text")))
    return c.drop(df).drop("_ts_text")


def app_logs(log_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Application log table: one row per position of ``wfapp`` lines, parsed.

    ``keep`` names extra internal columns to retain (``collected_at``,
    ``_is_object``, ``_component_present``, ``_component_plain``).
    """
    lines = first_shipments(log_lines.where(F.col("job") == APP_JOB)
                            .select("stream", "byte_offset", "collected_at", "line"))
    parsed = parse_json_line(lines, plain_keys=("component",))
    raw = [*KEY, "collected_at", "line"]
    return computed_once(parsed.select(*APP_COLUMNS, *keep), [c for c in (*APP_COLUMNS, *keep) if c not in raw])


def container_logs(log_lines: DataFrame) -> DataFrame:
    """Container log table with labels from the compose metadata."""
    lines = first_shipments(log_lines.where(F.col("job") == CONTAINER_JOB)
                            .select("stream", "byte_offset", "collected_at", "docker_meta", "line"))
    meta = F.col("docker_meta")
    labelled = lines.select(
        *KEY,
        F.when(F.try_element_at(meta, F.lit(CONTAINER_NAME_KEY)).startswith("/"),
               F.try_element_at(meta, F.lit(CONTAINER_NAME_KEY)).substr(F.lit(2), F.lit(1 << 30)))
        .alias("container"),
        F.try_element_at(meta, F.lit(SERVICE_KEY)).alias("service"),
        F.try_element_at(meta, F.lit(PROJECT_KEY)).alias("project"),
        "line")
    parsed = parse_json_line(labelled)
    return parsed.select(*KEY, "container", "service", "project", "ts", "level", "logger",
                         "message", "line")


def system_logs(log_lines: DataFrame) -> DataFrame:
    """Plain system log lines, labelled with their job and file and not parsed."""
    lines = first_shipments(log_lines.where(F.col("job") == SYSTEM_JOB)
                            .select("stream", "byte_offset", "collected_at", "job", "line"))
    return lines.select(*KEY, "job", F.col("stream").alias("filename"), "line")


def severity_and_component(app: DataFrame, prefix: str = L.APP_LOGGER_PREFIX) -> DataFrame:
    """Severity from the level, and component as written or derived from the logger.

    Needs ``app_logs(..., keep=("_is_object", "_component_present", "_component_plain"))``.
    """
    return app.where(F.col("_is_object")).select(
        *KEY,
        L.severity(F.col("level")).alias("severity"),
        F.when(F.col("_component_present"), F.col("_component_plain"))
        .otherwise(L.component_from_logger(F.col("logger"), prefix)).alias("component"))


def at_least(severities: DataFrame, threshold: str) -> DataFrame:
    """Entries at or above ``threshold`` (DEBUG < INFO < WARNING < ERROR < CRITICAL).

    Any threshold that is not one of those names, in any case, means INFO.
    """
    return severities.where(L.severity_rank(F.col("severity")) >= L.threshold_rank(threshold)) \
        .select(*KEY, "severity")


def trace_links(log_lines: DataFrame) -> DataFrame:
    """``(stream, byte_offset, trace_id)`` for every line that carries a trace id."""
    lines = first_shipments(log_lines.select("stream", "byte_offset", "collected_at", "line"))
    return lines.select(*KEY, L.trace_id(F.col("line")).alias("trace_id")) \
        .where(F.col("trace_id").isNotNull())


def select_logs(app: DataFrame, level_pattern: str | None = "error|warning",
                start: dt.datetime | None = None, end: dt.datetime | None = None,
                labels: dict[str, str] | None = None) -> DataFrame:
    """Label selector: equality on ``labels``, whole-value regex on level, ``[start, end)`` on ts."""
    cond = F.lit(True)
    for name, value in (labels or {}).items():
        cond = cond & (F.col(name) == F.lit(value))
    if level_pattern is not None:
        cond = cond & L.whole_match(F.col("level"), level_pattern)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end))
    return app.where(cond)


def latest_entries(selected: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` entries, newest first, numbered from 1 (a top-k, not a sort of all rows)."""
    order = [F.col("ts").desc(), F.col("line").asc(), F.col("stream").asc(),
             F.col("byte_offset").asc()]
    top = selected.select(*KEY, "ts", "level", "line").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      *KEY, "ts", "level", "line")


def tail_per_service(log_lines: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` container lines of every compose service, newest first.

    ``row_number() <= n`` lets Spark cut each service to ``n`` rows inside every
    map task before the shuffle, so a service holding most of the lines still
    moves only ``n`` rows per task.
    """
    lines = first_shipments(log_lines.where(F.col("job") == CONTAINER_JOB)
                            .select("stream", "byte_offset", "collected_at", "docker_meta", "line"))
    svc = lines.select(F.try_element_at(F.col("docker_meta"), F.lit(SERVICE_KEY)).alias("service"),
                       *KEY, "collected_at", "line").where(F.col("service").isNotNull())
    w = Window.partitionBy("service").orderBy(F.col("collected_at").desc(), F.col("stream").asc(),
                                              F.col("byte_offset").desc())
    return svc.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n) \
        .select("service", "position", *KEY, "collected_at", "line")


def late_lines(app: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Lines collected more than ``max_delay_seconds`` after their own timestamp.

    Needs ``app_logs(..., keep=("collected_at",))``.
    """
    delay = (F.unix_micros(F.col("collected_at")) - F.unix_micros(F.col("ts"))) / 1_000_000
    return app.where(F.col("ts").isNotNull()) \
        .select(*KEY, "ts", "collected_at", delay.alias("delay_seconds")) \
        .where(F.col("delay_seconds") > max_delay_seconds)


def rate_by(app: DataFrame, label: str, bucket_seconds: int = 3600) -> DataFrame:
    """Lines per second for each label value (NULL its own series) in each time bucket."""
    return app.where(F.col("ts").isNotNull()) \
        .groupBy(L.time_bucket(F.col("ts"), bucket_seconds).alias("bucket_start"), label) \
        .agg((F.count(F.lit(1)) / bucket_seconds).alias("lines_per_second"))


def count_by(app: DataFrame, label: str, bucket_seconds: int = 3600) -> DataFrame:
    """Line counts for each label value in each time bucket."""
    return app.where(F.col("ts").isNotNull()) \
        .groupBy(L.time_bucket(F.col("ts"), bucket_seconds).alias("bucket_start"), label) \
        .agg(F.count(F.lit(1)).alias("lines"))


def error_counts(app: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Number of lines at level exactly ``error`` in each non-empty bucket."""
    return app.where(F.col("ts").isNotNull() & (F.col("level") == "error")) \
        .groupBy(L.time_bucket(F.col("ts"), bucket_seconds).alias("bucket_start")) \
        .agg(F.count(F.lit(1)).alias("errors"))


def last_point(series: DataFrame, time_col: str = "bucket_start") -> DataFrame:
    """The most recent point of a series (one row, or none for an empty series)."""
    return series.orderBy(F.col(time_col).desc()).limit(1)


def top_per_bucket(app: DataFrame, label: str, k: int = 5, bucket_seconds: int = 3600,
                   component: str | None = None) -> DataFrame:
    """The ``k`` label values with most lines in each bucket; ties by label, NULL first."""
    rows = app if component is None else app.where(F.col("component") == component)
    counts = count_by(rows, label, bucket_seconds)
    w = Window.partitionBy("bucket_start").orderBy(F.col("lines").desc(),
                                                   F.col(label).asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("bucket_start", "rank", label, "lines")


def cli_errors(app: DataFrame, component: str = "cli", level: str = "error") -> DataFrame:
    """Entries whose own component and level are exactly the given values."""
    return app.where((F.col("component") == component) & (F.col("level") == level)) \
        .select(*KEY, "ts", "logger", "message")


def request_lines(log_lines: DataFrame, logger: str = REQUEST_LOGGER) -> DataFrame:
    """Request log lines of any job: one per position, with path, status and processing time."""
    lines = first_shipments(log_lines.select("stream", "byte_offset", "collected_at", "line"))
    parsed = parse_json_line(lines, text_keys=("path",), plain_keys=("process_time_ms",),
                             int_keys=("status_code",))
    return parsed.where(F.col("_is_object") & (F.col("logger") == logger))


def request_error_rate(requests: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Requests, client errors (4xx) and server errors (5xx) per time bucket."""
    status = F.col("status_code")
    return requests.where(F.col("ts").isNotNull()) \
        .groupBy(L.time_bucket(F.col("ts"), bucket_seconds).alias("bucket_start")) \
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count_if(status.between(400, 499)).alias("client_errors"),
             F.count_if(status.between(500, 599)).alias("server_errors"))


DECIMAL_TEXT = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)\\z"


def latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 processing time per path, with exact request counts.

    ``percentile_approx`` keeps a mergeable sketch per path, so a path that
    holds most requests is summarised map-side and never gathered in one task.
    """
    ms = F.col("_process_time_ms_plain")
    timed = requests.where(ms.rlike(DECIMAL_TEXT)).withColumn("_ms", ms.cast("double"))
    q = F.percentile_approx("_ms", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("path").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")) \
        .select("path", "requests", F.col("_q")[0].alias("p50_ms"),
                F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def distinct_traces(log_lines: DataFrame, bucket_seconds: int = 3600,
                    rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trace ids per bucket (HyperLogLog++, relative error ``rsd``)."""
    lines = first_shipments(log_lines.select("stream", "byte_offset", "collected_at", "line"))
    # The trace id comes from the raw line, so lines without one are dropped before
    # their JSON is parsed.
    traced = lines.withColumn("trace_id", L.trace_id(F.col("line"))) \
        .where(F.col("trace_id").isNotNull())
    parsed = computed_once(parse_json_line(traced).select("ts", "trace_id"), ["ts"])
    return parsed.where(F.col("ts").isNotNull()) \
        .groupBy(L.time_bucket(F.col("ts"), bucket_seconds).alias("bucket_start")) \
        .agg(F.approx_count_distinct("trace_id", rsd).alias("distinct_traces"))


def last_value_per_series(points: DataFrame, series: list[str], time_col: str,
                          value_col: str) -> DataFrame:
    """Each series reduced to its latest point with a non-NULL value.

    ``max_by`` keeps one candidate per series in every task before the shuffle.
    """
    return points.where(F.col(value_col).isNotNull()).groupBy(*series).agg(
        F.max(time_col).alias(time_col), F.max_by(value_col, time_col).alias(value_col))


def sliding_rate(app: DataFrame, label: str, range_seconds: int, step_seconds: int
                 ) -> DataFrame:
    """Lines per second by label over ``range_seconds`` windows every ``step_seconds``.

    Windows are epoch-aligned ``[start, start + range)``; each line counts in
    every window that covers it, as a range query evaluated at each step does.
    """
    window = F.window("ts", f"{range_seconds} seconds", f"{step_seconds} seconds")
    return app.where(F.col("ts").isNotNull()).groupBy(window.alias("w"), label) \
        .agg((F.count(F.lit(1)) / range_seconds).alias("lines_per_second")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                label, "lines_per_second")


def error_patterns(app: DataFrame) -> DataFrame:
    """Per logger and message pattern of error lines: lines, distinct traces, first and last time.

    A pattern is the message without its trace ids and with ``#`` for every
    number.  Lines are first counted by trace, so a pattern that most lines share
    is no hot key.
    """
    pattern = F.regexp_replace(F.regexp_replace("message", " *trace_id=[A-Za-z0-9_]+", ""), "[0-9]+", "#")
    errors = app.where(F.col("message").isNotNull() & L.severity(F.col("level")).isin("ERROR", "CRITICAL"))
    by_trace = errors.groupBy("logger", pattern.alias("pattern"), L.trace_id(F.col("line")).alias("trace")) \
        .agg(F.count("*").alias("lines"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    return by_trace.groupBy("logger", "pattern").agg(
        F.sum("lines").alias("lines"), F.count("trace").alias("traces"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


RUN_FINISHED = "Workflow run finished"
#: Lines of a stream are numbered by runs in parts of so many bytes, so that a long stream is no single task.
RUN_PART_BYTES = 16 << 20


def workflow_runs(log_lines: DataFrame) -> DataFrame:
    """Per stream, workflow and run: when it started and ended, whether it finished, its lines and errors.

    A run's lines reach up to and including the one that says it finished, in
    the order of the file.  Each part of a stream is first reduced to one row for
    every run in it; a run's number then follows from the runs finished before.
    """
    lines = first_shipments(log_lines.where(F.col("job") == APP_JOB).select(*KEY, "collected_at", "line"))
    parsed = parse_json_line(lines, text_keys=("workflow",)).select(
        *KEY, "workflow", "ts", L.severity(F.col("level")).isin("ERROR", "CRITICAL").alias("is_error"),
        F.coalesce(F.col("message").startswith(RUN_FINISHED), F.lit(False)).cast("long").alias("finished"))
    parsed = computed_once(parsed, [c for c in parsed.columns if c not in KEY]).where(F.col("workflow").isNotNull())

    def run_number(w: Window) -> Column:
        return F.coalesce(F.sum("finished").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1

    part = F.floor(F.col("byte_offset") / RUN_PART_BYTES)
    in_part = Window.partitionBy("stream", "workflow", "part").orderBy("byte_offset")
    pieces = parsed.withColumn("part", part).withColumn("piece", run_number(in_part)) \
        .groupBy("stream", "workflow", "part", "piece").agg(
            F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.sum("finished").alias("finished"),
            F.count(F.lit(1)).alias("lines"), F.count_if("is_error").alias("errors"))
    in_stream = Window.partitionBy("stream", "workflow").orderBy("part", "piece")
    return pieces.withColumn("run", run_number(in_stream)).groupBy("stream", "workflow", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), (F.sum("finished") > 0).alias("finished"),
        F.sum("lines").alias("lines"), F.sum("errors").alias("errors"))
