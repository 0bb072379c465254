"""Declared schemas of the landed tables and of the library's outputs.

Readers always pass these schemas so no job pays for, or depends on, schema
inference.
"""

from pyspark.sql import types as T

SOURCE_REGISTRY = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("config_json", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
])

SOURCE_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STR_MAP = T.MapType(T.StringType(), T.StringType())

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("headers", STR_MAP),
    T.StructField("params", STR_MAP),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("elapsed_ms", T.DoubleType()),
    T.StructField("body", T.StringType()),
])

STORED_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("user_meta", STR_MAP),
    T.StructField("size", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("etag", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

LOG_LINES = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("docker_meta", STR_MAP),
    T.StructField("line", T.StringType()),
])

SALES_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_datetime", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("item", T.StringType()),
])

TABLES = {
    "source_registry": SOURCE_REGISTRY,
    "source_records": SOURCE_RECORDS,
    "fetch_log": FETCH_LOG,
    "stored_objects": STORED_OBJECTS,
    "log_lines": LOG_LINES,
    "sales_orders": SALES_ORDERS,
}

# Output of the record transform (one row per kept record).
TRANSFORMED_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_raw", T.StringType()),
    T.StructField("was_capped", T.BooleanType()),
    T.StructField("value_category", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])
