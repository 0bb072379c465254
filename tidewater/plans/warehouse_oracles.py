"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

The staging cast is restated with regular expressions: a ``YYYY-MM-DD`` date,
an optional ``T``/blank and ``hh:mm[:ss[.fraction]]`` time, an optional ``Z``
or ``+hh:mm``/``+hhmm`` offset that is ignored; values are strict ASCII
decimal or exponent numbers after trimming blanks.  The processing time is
the jobs' fixed default.
"""

AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

_TS = ("^([0-9]{4})-([0-9]{2})-([0-9]{2})"
       "(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\\.([0-9]+))?)?)?"
       "(?:Z|[+-][0-9]{2}:?[0-9]{2})?$")

STAGED = f"""
parts AS (
    SELECT *,
           regexp_full_match(coalesce(timestamp, ''), '{_TS}') AS ts_ok,
           CAST(nullif(regexp_extract(timestamp, '{_TS}', 1), '') AS INTEGER) AS y,
           CAST(nullif(regexp_extract(timestamp, '{_TS}', 2), '') AS INTEGER) AS mo,
           CAST(nullif(regexp_extract(timestamp, '{_TS}', 3), '') AS INTEGER) AS d,
           coalesce(CAST(nullif(regexp_extract(timestamp, '{_TS}', 4), '') AS INTEGER), 0) AS h,
           coalesce(CAST(nullif(regexp_extract(timestamp, '{_TS}', 5), '') AS INTEGER), 0) AS mi,
           coalesce(CAST(nullif(regexp_extract(timestamp, '{_TS}', 6), '') AS INTEGER), 0) AS s,
           coalesce(CAST(nullif(rpad(substr(regexp_extract(timestamp, '{_TS}', 7), 1, 6), 6, '0'),
                                '000000') AS INTEGER), 0) AS us,
           regexp_replace(value, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS v
    FROM source_records
),
staged AS (
    SELECT id,
           CASE WHEN ts_ok AND y >= 1 AND h <= 23 AND mi <= 59 AND s <= 59
                THEN try(make_timestamp(y, mo, d, h, mi, s)) + to_microseconds(us) END
               AS timestamp,
           CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(v AS DOUBLE) END AS value,
           type,
           CASE WHEN type = 'type1' THEN 'Category A' WHEN type = 'type2' THEN 'Category B'
                ELSE 'Other' END AS category,
           {AS_OF} AS processed_at
    FROM parts
)"""

SUMMARY = """
summary AS (
    SELECT CAST(timestamp AS DATE) AS date, count(*) AS record_count,
           count(*) FILTER (WHERE type = 'type1') AS type1_count,
           count(*) FILTER (WHERE type = 'type2') AS type2_count,
           avg(value) AS average_value, min(value) AS min_value, max(value) AS max_value,
           processed_at
    FROM staged GROUP BY CAST(timestamp AS DATE), processed_at
)"""

STAGED_RECORDS = "WITH " + STAGED + "\nSELECT * FROM staged\n"

STAGED_DAILY_SUMMARY = "WITH " + STAGED + "," + SUMMARY + "\nSELECT * FROM summary\n"

SUMMARY_HEADLINE_FIGURES = "WITH " + STAGED + "," + SUMMARY + """
SELECT CAST(sum(record_count) AS BIGINT) AS total_records,
       CAST(sum(type1_count) AS BIGINT) AS type1_records,
       CAST(sum(type2_count) AS BIGINT) AS type2_records,
       avg(average_value) AS average_value
FROM summary
"""

DAILY_TYPE_SHARES = "WITH " + STAGED + "," + SUMMARY + """
SELECT date, type1_count, type2_count, type1_count + type2_count AS total_count,
       CASE WHEN type1_count + type2_count <> 0
            THEN type1_count * 100 / (type1_count + type2_count) END AS type1_percent,
       CASE WHEN type1_count + type2_count <> 0
            THEN type2_count * 100 / (type1_count + type2_count) END AS type2_percent
FROM summary
"""

NUMBERED_DAILY_SUMMARIES = "WITH " + STAGED + "," + SUMMARY + """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST) AS INTEGER) AS position,
       date, record_count, type1_count, type2_count, average_value
FROM summary
"""

DECLARED_COLUMN_TESTS = "WITH " + STAGED + "," + SUMMARY + """
, tests AS (
    SELECT 'source' AS model, 'id' AS "column", 'unique' AS "check",
           (SELECT count(*) FROM (SELECT id FROM source_records WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'source', 'id', 'not_null',
           (SELECT count(*) FROM source_records WHERE id IS NULL)
    UNION ALL SELECT 'staged_data', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM staged WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'staged_data', 'id', 'not_null', (SELECT count(*) FROM staged WHERE id IS NULL)
    UNION ALL SELECT 'staged_data', 'timestamp', 'not_null',
           (SELECT count(*) FROM staged WHERE timestamp IS NULL)
    UNION ALL SELECT 'staged_data', 'type', 'accepted_values',
           (SELECT count(DISTINCT type) FROM staged
            WHERE type IS NOT NULL AND type NOT IN ('type1', 'type2'))
    UNION ALL SELECT 'staged_data', 'processed_at', 'not_null',
           (SELECT count(*) FROM staged WHERE processed_at IS NULL)
    UNION ALL SELECT 'summary_table', 'date', 'unique',
           (SELECT count(*) FROM (SELECT date FROM summary WHERE date IS NOT NULL
                                  GROUP BY date HAVING count(*) > 1))
    UNION ALL SELECT 'summary_table', 'date', 'not_null',
           (SELECT count(*) FROM summary WHERE date IS NULL)
    UNION ALL SELECT 'summary_table', 'record_count', 'not_null',
           (SELECT count(*) FROM summary WHERE record_count IS NULL)
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM tests
"""

ORACLES = {
    "staged_data_model": STAGED_RECORDS,
    "warehouse_build": STAGED_DAILY_SUMMARY,
    "incremental_summary_refresh": STAGED_DAILY_SUMMARY,
    "summary_kpis": SUMMARY_HEADLINE_FIGURES,
    "type_breakdown": DAILY_TYPE_SHARES,
    "recent_summaries": NUMBERED_DAILY_SUMMARIES,
    "warehouse_quality_tests": DECLARED_COLUMN_TESTS,
}
