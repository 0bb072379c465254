"""Reference SQL (DuckDB dialect) stating what the log jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names; tests run it in DuckDB and compare with the Spark job.
The shared common table expressions restate the ingest rules: one row per
``(stream, byte_offset)`` with the earliest ``collected_at``; JSON object
lines give their text fields; ``timestamp`` is RFC 3339 turned into a UTC
instant.
"""

FIRST_SHIPMENTS = """
first_shipments AS (
    SELECT stream, byte_offset, min(collected_at) AS collected_at,
           arg_min_null(job, (collected_at, encode(line), job)) AS job,
           arg_min_null(docker_meta, (collected_at, encode(line), job,
                                 -CAST(coalesce(cardinality(docker_meta), 0) AS BIGINT), docker_meta IS NOT NULL,
               coalesce(CAST(list_sort(map_entries(docker_meta)) AS VARCHAR), ''))) AS docker_meta,
           arg_min_null(line, (collected_at, encode(line), job,
                          -CAST(coalesce(cardinality(docker_meta), 0) AS BIGINT), docker_meta IS NOT NULL,
               coalesce(CAST(list_sort(map_entries(docker_meta)) AS VARCHAR), ''))) AS line
    FROM log_lines GROUP BY stream, byte_offset
)"""

# Jobs that read one collector job select its rows first, then keep one copy per position.
JOB_SHIPMENTS = """
job_shipments AS (
    SELECT stream, byte_offset, job, min(collected_at) AS collected_at,
           arg_min_null(docker_meta, (collected_at, encode(line),
                                 -CAST(coalesce(cardinality(docker_meta), 0) AS BIGINT), docker_meta IS NOT NULL,
               coalesce(CAST(list_sort(map_entries(docker_meta)) AS VARCHAR), ''))) AS docker_meta,
           arg_min_null(line, (collected_at, encode(line), -CAST(coalesce(cardinality(docker_meta), 0) AS BIGINT), docker_meta IS NOT NULL,
               coalesce(CAST(list_sort(map_entries(docker_meta)) AS VARCHAR), '')))
               AS line
    FROM log_lines GROUP BY stream, byte_offset, job
)"""

PARSED = """
parsed AS (
    SELECT f.*,
           coalesce(try(json_type(line)) = 'OBJECT', false) AS is_object,
           CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS obj
    FROM {source} f
),
fields AS (
    SELECT p.*,
           CASE WHEN try(json_type(obj, '$.level')) = 'VARCHAR' THEN try(obj ->> '$.level') END AS level,
           CASE WHEN try(json_type(obj, '$.component')) = 'VARCHAR' THEN try(obj ->> '$.component') END
               AS component,
           CASE WHEN try(json_type(obj, '$.logger')) = 'VARCHAR' THEN try(obj ->> '$.logger') END AS logger,
           CASE WHEN try(json_type(obj, '$.severity')) = 'VARCHAR' THEN try(obj ->> '$.severity') END
               AS severity,
           CASE WHEN try(json_type(obj, '$.event')) = 'VARCHAR' THEN try(obj ->> '$.event') END AS message,
           CASE WHEN try(json_type(obj, '$.timestamp')) = 'VARCHAR' THEN try(obj ->> '$.timestamp') END
               AS ts_text,
           try(json_type(obj, '$.status_code')) AS status_type,
           try(obj ->> '$.status_code') AS status_text,
           try(json_type(obj, '$.component')) AS component_type,
           try(CAST(json_extract(obj, '$.component') AS VARCHAR)) AS component_json
    FROM parsed p
),
timed AS (
    SELECT f.*,
           CASE WHEN regexp_full_match(ts_text,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
           THEN try_cast(
               substr(ts_text, 1, 10) || ' ' || substr(ts_text, 12, 8) || '.' ||
               rpad(substr(coalesce(regexp_extract(ts_text, '\\.([0-9]+)', 1), ''), 1, 6), 6, '0') ||
               replace(regexp_extract(ts_text, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 'Z', '+00:00')
               AS TIMESTAMPTZ) END AS ts
    FROM fields f
)"""

APP = """
app AS (SELECT * FROM timed WHERE job = 'wfapp')"""

WITH_APP = ("WITH " + JOB_SHIPMENTS + "," + PARSED.replace("{source}", "job_shipments") + ","
            + APP + "\n")
WITH_PARSED = "WITH " + FIRST_SHIPMENTS + "," + PARSED.replace("{source}", "first_shipments") + "\n"
WITH_JOB_PARSED = ("WITH " + JOB_SHIPMENTS + "," + PARSED.replace("{source}", "job_shipments")
                   + "\n")

HOUR_BUCKET = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"

PARSED_APP_LOGS = WITH_APP + """
SELECT stream, byte_offset, ts, level, component, logger, severity, message, line FROM app
"""

FIRST_LOG_SHIPMENTS = "WITH " + FIRST_SHIPMENTS + """
SELECT stream, byte_offset, collected_at, job, docker_meta, line FROM first_shipments
"""

SYSTEM_LOG_LINES = "WITH " + JOB_SHIPMENTS + """
SELECT stream, byte_offset, job, stream AS filename, line FROM job_shipments
WHERE job = 'varlogs'
"""

CONTAINER_LOG_LINES = WITH_JOB_PARSED + """
SELECT stream, byte_offset,
       CASE WHEN starts_with(docker_meta['__meta_docker_container_name'], '/')
            THEN substr(docker_meta['__meta_docker_container_name'], 2) END AS container,
       docker_meta['__meta_docker_container_label_com_docker_compose_service'] AS service,
       docker_meta['__meta_docker_container_label_com_docker_compose_project'] AS project,
       ts, level, logger, message, line
FROM timed WHERE job = 'containers'
"""

LOG_TRACE_IDS = "WITH " + FIRST_SHIPMENTS + """
SELECT stream, byte_offset, regexp_extract(line, 'trace_id=([A-Za-z0-9_]+)', 1) AS trace_id
FROM first_shipments WHERE regexp_matches(line, 'trace_id=[A-Za-z0-9_]')
"""

SELECTED_ERROR_WARNING_LOGS = WITH_APP + """
SELECT stream, byte_offset, ts, level, line FROM app
WHERE level IN ('error', 'warning')
  AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

NEWEST_SELECTED_LOGS = WITH_APP + """
, selected AS (
    SELECT stream, byte_offset, ts, level, line FROM app
    WHERE level IN ('error', 'warning')
      AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, encode(line) ASC, stream ASC, byte_offset ASC)
            AS INTEGER) AS position, stream, byte_offset, ts, level, line
FROM selected
ORDER BY position
LIMIT 1000
"""

HOURLY_LOG_RATE_BY_LEVEL = WITH_APP + f"""
SELECT {HOUR_BUCKET} AS bucket_start, level, count(*) / 3600.0 AS lines_per_second
FROM app WHERE ts IS NOT NULL GROUP BY ALL
"""

HOURLY_LOG_RATE_BY_COMPONENT = WITH_APP + f"""
SELECT {HOUR_BUCKET} AS bucket_start, component, count(*) / 3600.0 AS lines_per_second
FROM app WHERE ts IS NOT NULL GROUP BY ALL
"""

HOURLY_LOG_COUNTS_BY_LEVEL = WITH_APP + f"""
SELECT {HOUR_BUCKET} AS bucket_start, level, count(*) AS lines
FROM app WHERE ts IS NOT NULL GROUP BY ALL
"""

HOURLY_ERROR_COUNTS = WITH_APP + f"""
SELECT {HOUR_BUCKET} AS bucket_start, count(*) AS errors
FROM app WHERE ts IS NOT NULL AND level = 'error' GROUP BY ALL
"""

LAST_ERROR_COUNT = WITH_APP + f"""
SELECT {HOUR_BUCKET} AS bucket_start, count(*) AS errors
FROM app WHERE ts IS NOT NULL AND level = 'error' GROUP BY ALL
ORDER BY bucket_start DESC LIMIT 1
"""


def _top(label: str) -> str:
    return WITH_APP + f"""
, counts AS (
    SELECT {HOUR_BUCKET} AS bucket_start, {label}, count(*) AS lines
    FROM app WHERE ts IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT bucket_start,
           CAST(row_number() OVER (PARTITION BY bucket_start
                                   ORDER BY lines DESC, encode({label}) ASC NULLS FIRST) AS INTEGER)
               AS rank, {label}, lines
    FROM counts
)
SELECT bucket_start, rank, {label}, lines FROM ranked WHERE rank <= 5
"""


HOURLY_TOP_COMPONENTS = _top("component")
HOURLY_TOP_LOGGERS = _top("logger")

CLI_ERROR_ENTRIES = WITH_APP + """
SELECT stream, byte_offset, ts, logger, message FROM app
WHERE component = 'cli' AND level = 'error'
"""

LATE_COLLECTED_LOGS = WITH_APP + """
SELECT stream, byte_offset, ts, collected_at,
       (epoch_us(collected_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM app
WHERE ts IS NOT NULL AND (epoch_us(collected_at) - epoch_us(ts)) / 1e6 > 3600
"""

SERVICE_LOG_TAILS = "WITH " + JOB_SHIPMENTS + """
, services AS (
    SELECT docker_meta['__meta_docker_container_label_com_docker_compose_service'] AS service,
           stream, byte_offset, collected_at, line
    FROM job_shipments WHERE job = 'containers'
), ranked AS (
    SELECT service, CAST(row_number() OVER (PARTITION BY service
               ORDER BY collected_at DESC, stream ASC, byte_offset DESC) AS INTEGER) AS position,
           stream, byte_offset, collected_at, line
    FROM services WHERE service IS NOT NULL
)
SELECT * FROM ranked WHERE position <= 100
"""

HOURLY_REQUEST_ERRORS = WITH_PARSED + f"""
, requests AS (
    SELECT ts, CASE WHEN status_type IN ('UBIGINT', 'BIGINT')
                    THEN CAST(status_text AS BIGINT) END AS status
    FROM timed WHERE is_object AND logger = 'wfkit.api.requests'
)
SELECT {HOUR_BUCKET} AS bucket_start, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM requests WHERE ts IS NOT NULL GROUP BY ALL
"""

LOG_SEVERITY_AND_COMPONENT = WITH_APP + """
SELECT stream, byte_offset,
       CASE lower(level)
           WHEN 'trace' THEN 'DEBUG' WHEN 'debug' THEN 'DEBUG'
           WHEN 'warning' THEN 'WARNING' WHEN 'warn' THEN 'WARNING'
           WHEN 'error' THEN 'ERROR' WHEN 'exception' THEN 'ERROR'
           WHEN 'critical' THEN 'CRITICAL' WHEN 'fatal' THEN 'CRITICAL'
           ELSE 'INFO' END AS severity,
       CASE WHEN component_type IS NOT NULL
            THEN CASE WHEN component_type = 'VARCHAR' THEN component
                      WHEN component_type = 'NULL' THEN NULL
                      ELSE component_json END
            WHEN starts_with(logger, 'wfkit.') THEN split_part(logger, '.', 2) END AS component
FROM app WHERE is_object
"""

WARNING_OR_WORSE_LOGS = "WITH sev AS (" + LOG_SEVERITY_AND_COMPONENT + """)
SELECT stream, byte_offset, severity FROM sev WHERE severity IN ('WARNING', 'ERROR', 'CRITICAL')
"""

ERROR_LINE_PATTERNS = WITH_APP + """
, errors AS (
    SELECT logger, ts, nullif(regexp_extract(line, 'trace_id=([A-Za-z0-9_]+)', 1), '') AS trace,
           regexp_replace(regexp_replace(message, ' *trace_id=[A-Za-z0-9_]+', '', 'g'), '[0-9]+', '#', 'g') AS pattern
    FROM app WHERE message IS NOT NULL AND lower(level) IN ('error', 'exception', 'critical', 'fatal')
)
SELECT logger, pattern, count(*) AS lines, count(DISTINCT trace) AS traces, min(ts) AS first_seen, max(ts) AS last_seen
FROM errors GROUP BY logger, pattern
"""

ORACLES = {
    "error_patterns": ERROR_LINE_PATTERNS,
    "app_log_ingest": PARSED_APP_LOGS,
    "log_reship_dedup": FIRST_LOG_SHIPMENTS,
    "system_log_ingest": SYSTEM_LOG_LINES,
    "container_log_ingest": CONTAINER_LOG_LINES,
    "trace_link_extract": LOG_TRACE_IDS,
    "log_selector": SELECTED_ERROR_WARNING_LOGS,
    "latest_logs": NEWEST_SELECTED_LOGS,
    "log_rate_by_level": HOURLY_LOG_RATE_BY_LEVEL,
    "log_rate_by_component": HOURLY_LOG_RATE_BY_COMPONENT,
    "live_log_metrics": HOURLY_LOG_COUNTS_BY_LEVEL,
    "error_count_series": HOURLY_ERROR_COUNTS,
    "total_errors_stat": LAST_ERROR_COUNT,
    "top_components": HOURLY_TOP_COMPONENTS,
    "top_loggers": HOURLY_TOP_LOGGERS,
    "cli_error_logs": CLI_ERROR_ENTRIES,
    "late_log_lines": LATE_COLLECTED_LOGS,
    "service_log_tail": SERVICE_LOG_TAILS,
    "request_error_rate": HOURLY_REQUEST_ERRORS,
    "log_severity_component": LOG_SEVERITY_AND_COMPONENT,
    "min_level_filter": WARNING_OR_WORSE_LOGS,
}
