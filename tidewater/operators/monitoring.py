"""Source monitoring: arrival freshness per source and request latency per API source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def source_freshness(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Per source (NULL its own group): records, batches, first and last arrival, and the
    longest gap in hours between the arrivals of consecutive batches (NULL for one batch).

    Rows are first reduced to one row per source and batch, so the ordered
    window runs over batches, not records: a source sending most of the rows
    still has only one row per batch in it.
    """
    per_batch = records.groupBy("source_id", "batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("ingested_at").alias("arrived"),
        F.max("ingested_at").alias("last"))
    w = Window.partitionBy("source_id").orderBy("arrived", "batch_id")
    gaps = per_batch.withColumn(
        "gap_hours",
        (F.unix_micros("arrived") - F.unix_micros(F.lag("arrived").over(w))) / 3_600_000_000)
    per_source = gaps.groupBy("source_id").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("batches"),
        F.min("arrived").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
        F.max("gap_hours").alias("max_gap_hours"))
    names = registry.select(F.col("source_id").alias("_sid"), F.col("name").alias("source_name"))
    return per_source.join(names, per_source["source_id"] == names["_sid"], "left").select(
        "source_id", "source_name", "records", "batches", "first_ingested_at",
        "last_ingested_at", "max_gap_hours")


def fetch_latency(fetch_log: DataFrame, registry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per API source: requests, timeouts (no status) and approximate p50/p95/p99 of
    ``elapsed_ms`` over the requests that completed.

    ``percentile_approx`` keeps a mergeable sketch per source, so a source
    making most of the calls is summarised map-side.
    """
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    per_source = fetch_log.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code").isNull()).alias("timeouts"),
        F.count("elapsed_ms").alias("timed"), q.alias("_q"))
    names = registry.select(F.col("source_id").alias("_sid"), F.col("name").alias("source_name"))
    return per_source.join(names, per_source["source_id"] == names["_sid"], "left").select(
        "source_id", "source_name", "requests", "timeouts", "timed",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"))


def source_redeliveries(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Per source (NULL its own group): rows, distinct ids, exact re-deliveries (rows that
    repeat an earlier row of the same id and raw JSON) and corrected ids (ids delivered
    with more than one raw JSON).  Rows without an id count only in ``records``.

    Rows are first reduced to one row per (source, id, raw JSON) with its count,
    so an id or source holding most rows is counted map-side.
    """
    versions = records.groupBy("source_id", "id", "raw_json").agg(
        F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("source_id", "id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    per_source = per_id.groupBy("source_id").agg(
        F.sum("rows").cast("long").alias("records"),
        F.count("id").alias("distinct_ids"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("rows") - F.col("versions"))
              .otherwise(F.lit(0))).cast("long").alias("exact_repeats"),
        F.count_if(F.col("id").isNotNull() & (F.col("versions") > 1)).alias("corrected_ids"))
    names = registry.select(F.col("source_id").alias("_sid"), F.col("name").alias("source_name"))
    return per_source.join(names, per_source["source_id"] == names["_sid"], "left").select(
        "source_id", "source_name", "records", "distinct_ids", "exact_repeats", "corrected_ids")
