"""Reference SQL (DuckDB dialect) stating what the source, quality and record-table jobs return."""

REPEATED_RECORD_IDS = """
SELECT id, count(*) AS occurrences FROM source_records
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

RECORDS_WITHOUT_ID = "SELECT raw_json, batch_id, ingested_at FROM source_records WHERE id IS NULL"

UNEXPECTED_RECORD_TYPES = """
SELECT type, count(*) AS occurrences FROM source_records
WHERE type IS NOT NULL AND type NOT IN ('type1', 'type2') GROUP BY type
"""

ORPHAN_SOURCE_REFERENCES = """
SELECT 'source_records' AS child_table, source_id, count(*) AS occurrences FROM source_records
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM source_registry
                                                  WHERE source_id IS NOT NULL)
GROUP BY source_id
UNION ALL
SELECT 'fetch_log', source_id, count(*) FROM fetch_log
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM source_registry
                                                  WHERE source_id IS NOT NULL)
GROUP BY source_id
"""

LANDING_OBJECT_INVENTORY = """
SELECT object_key, size, modified_at FROM stored_objects WHERE starts_with(object_key, 'landing/')
"""

SOURCE_READERS = """
SELECT source_id,
       CASE WHEN coalesce(source_type, 'api') IN ('api', 'mock', 'database')
                THEN coalesce(source_type, 'api')
            WHEN source_type = 'file' THEN
                CASE WHEN NOT json_valid(config_json) OR json_type(config_json) <> 'OBJECT' THEN 'error'
                     WHEN NOT list_contains(json_keys(config_json), 'format') THEN 'file_json'
                     ELSE CASE json_extract_string(config_json, '$.format')
                              WHEN 'json' THEN 'file_json' WHEN 'csv' THEN 'file_csv'
                              WHEN 'parquet' THEN 'file_parquet' ELSE 'error' END END
            ELSE 'error' END AS reader
FROM source_registry
"""

RECORD_VERSIONS = """
WITH deliveries AS (
    SELECT id, raw_json, ingested_at, lag(raw_json) OVER arrival IS DISTINCT FROM raw_json AS changed
    FROM source_records WHERE id IS NOT NULL
    WINDOW arrival AS (PARTITION BY id ORDER BY ingested_at, encode(raw_json))
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY ingested_at, encode(raw_json) ROWS UNBOUNDED PRECEDING) AS version
    FROM deliveries
), versions AS (
    SELECT id, version::INT AS version, any_value(raw_json) AS raw_json, min(ingested_at) AS valid_from, count(*) AS deliveries
    FROM numbered GROUP BY id, version
)
SELECT id, version, raw_json, valid_from, lead(valid_from) OVER later AS valid_to,
       lead(version) OVER later IS NULL AS is_current, deliveries
FROM versions WINDOW later AS (PARTITION BY id ORDER BY version)
"""

ACTIVE_SOURCES = "SELECT source_id, name, source_type FROM source_registry WHERE is_active"

ALL_SOURCE_RECORDS = "SELECT * FROM source_records"

DISTINCT_SOURCE_RECORDS = "SELECT DISTINCT * FROM source_records"

CLEANED_ENRICHED_RECORDS = """
SELECT DISTINCT *, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_at FROM source_records
"""

LATEST_RECORD_VERSIONS = """
SELECT id, raw_json, source_id, batch_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY ingested_at DESC, encode(raw_json) DESC,
                                          source_id DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM source_records WHERE id IS NOT NULL)
WHERE rn = 1
"""

# Python truthiness of the JSON is_valid value; an absent key keeps the record.
KEEP_RULE = """
CASE json_type(raw_json, '$.is_valid')
    WHEN 'BOOLEAN' THEN CAST(json_extract(raw_json, '$.is_valid') AS BOOLEAN)
    WHEN 'NULL' THEN false
    WHEN 'UBIGINT' THEN CAST(json_extract_string(raw_json, '$.is_valid') AS DOUBLE) <> 0
    WHEN 'BIGINT' THEN CAST(json_extract_string(raw_json, '$.is_valid') AS DOUBLE) <> 0
    WHEN 'DOUBLE' THEN CAST(json_extract_string(raw_json, '$.is_valid') AS DOUBLE) <> 0
    WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.is_valid') <> ''
    WHEN 'ARRAY' THEN json_array_length(raw_json, '$.is_valid') > 0
    WHEN 'OBJECT' THEN CAST(json_extract(raw_json, '$.is_valid') AS VARCHAR) <> '{}'
    ELSE true END"""

DAILY_SOURCE_VOLUME = f"""
WITH flagged AS (
    SELECT source_id, CAST(timezone('UTC', ingested_at) AS DATE) AS date, id, {KEEP_RULE} AS keep
    FROM source_records
), per_day AS (
    SELECT source_id, date, count(*) AS records, count(DISTINCT id) AS distinct_ids,
           count(*) FILTER (WHERE NOT keep) AS invalid
    FROM flagged GROUP BY source_id, date
)
SELECT p.source_id, p.date, r.name AS source_name, p.records, p.distinct_ids, p.invalid
FROM per_day p LEFT JOIN source_registry r ON p.source_id = r.source_id
"""

SOURCE_FRESHNESS = """
WITH per_batch AS (
    SELECT source_id, batch_id, count(*) AS records, min(ingested_at) AS arrived,
           max(ingested_at) AS last
    FROM source_records GROUP BY source_id, batch_id
), gaps AS (
    SELECT *, (epoch_us(arrived) - epoch_us(lag(arrived) OVER (
                   PARTITION BY source_id ORDER BY arrived, batch_id))) / 3600000000.0 AS gap_hours
    FROM per_batch
), per_source AS (
    SELECT source_id, CAST(sum(records) AS BIGINT) AS records, count(*) AS batches,
           min(arrived) AS first_ingested_at, max(last) AS last_ingested_at,
           max(gap_hours) AS max_gap_hours
    FROM gaps GROUP BY source_id
)
SELECT p.source_id, r.name AS source_name, p.records, p.batches, p.first_ingested_at,
       p.last_ingested_at, p.max_gap_hours
FROM per_source p LEFT JOIN source_registry r ON p.source_id = r.source_id
"""

SOURCE_REDELIVERIES = """
WITH versions AS (
    SELECT source_id, id, raw_json, count(*) AS copies FROM source_records
    GROUP BY source_id, id, raw_json
), per_id AS (
    SELECT source_id, id, sum(copies) AS rows, count(*) AS versions FROM versions
    GROUP BY source_id, id
), per_source AS (
    SELECT source_id, CAST(sum(rows) AS BIGINT) AS records, count(id) AS distinct_ids,
           CAST(sum(CASE WHEN id IS NOT NULL THEN rows - versions ELSE 0 END) AS BIGINT)
               AS exact_repeats,
           count(*) FILTER (WHERE id IS NOT NULL AND versions > 1) AS corrected_ids
    FROM per_id GROUP BY source_id
)
SELECT p.source_id, r.name AS source_name, p.records, p.distinct_ids, p.exact_repeats,
       p.corrected_ids
FROM per_source p LEFT JOIN source_registry r ON p.source_id = r.source_id
"""

ORACLES = {
    "parquet_source_read": ALL_SOURCE_RECORDS,
    "drop_duplicates": DISTINCT_SOURCE_RECORDS,
    "apply_stages": CLEANED_ENRICHED_RECORDS,
    "record_upsert_merge": LATEST_RECORD_VERSIONS,
    "source_volume_daily": DAILY_SOURCE_VOLUME,
}
