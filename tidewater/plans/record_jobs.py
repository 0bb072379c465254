"""Record workflow jobs over the landed ``source_records`` table.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame; jobs that land results write them below the session's
shared checkpoint folder (``spark.checkpoint.dir``) and return the written
table read back, so the returned frame does not recompute the transform.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality, records, warehouse
from tidewater.operators.records import TRANSFORMED_COLUMNS
from tidewater.schemas import TRANSFORMED_RECORDS
from tidewater.session import run_folder
from tidewater.sinks.files import read_partitioned, write_partitioned
from tidewater.sinks.multi import write_everywhere
from tidewater.sinks.tables import create_database, write_table
from tidewater.sources.tables import read_table, spread

log = logging.getLogger("tidewater.records")

# Processing time stamped by jobs that are not given one, fixed so reruns agree.
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

# Fixed processing stamp of the template workflow, as text.
TEMPLATE_STAMP = "2023-01-01T00:00:00Z"
TEMPLATE_ROUTES = {"type1": "output_table_1", "type2": "output_table_2"}


def source_records(spark: SparkSession, root: str) -> DataFrame:
    """The landed records, spread over all task slots for the per-row parsing."""
    return spread(read_table(spark, root, "source_records"))


def run_record_etl(records_df: DataFrame, output_path: str, as_of=DEFAULT_AS_OF) -> dict:
    """Transform landed records, write the transformed table and return the type counts.

    The counts are collected with an ``Observation`` while the table is written,
    so the transform runs once.
    """
    transformed = records.transform_records(records_df, as_of)
    t = F.col("type")
    obs = Observation("record_etl_counts")
    observed = transformed.observe(
        obs, F.count(F.lit(1)).alias("total"),
        F.count_if(t == "type1").alias("type1_count"),
        F.count_if(t == "type2").alias("type2_count"),
        F.count_if(t.isNull() | ~t.isin("type1", "type2")).alias("other_count"))
    observed.write.mode("overwrite").parquet(output_path)
    counts = obs.get
    log.info("record workflow loaded %s", counts)
    return counts


def read_transformed(spark: SparkSession, path: str) -> DataFrame:
    """The transformed record table at ``path``, read with its declared schema."""
    return spark.read.schema(TRANSFORMED_RECORDS).parquet(path).select(*TRANSFORMED_COLUMNS)


def record_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Parse, validate and normalise landed records; write and return the transformed table."""
    out = f"{run_folder(spark, 'record_etl_run')}/transformed"
    run_record_etl(source_records(spark, root), out)
    return read_transformed(spark, out)


def daily_valid_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: valid records of each type and their average, minimum and maximum value."""
    transformed = records.transform_records(source_records(spark, root), DEFAULT_AS_OF)
    return warehouse.valid_daily_summary(transformed)


def batch_stats(spark: SparkSession, root: str) -> DataFrame:
    """One metrics row: records in and out, invalid skipped, timestamp and value failures."""
    checks = records.record_checks(source_records(spark, root).select("raw_json"))
    return records.run_stats(checks).select("records_in", "records_out", "skipped_invalid",
                                            "timestamp_failures", "value_failures")


def batch_errors(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Per load batch: transform errors and whether they exceed the threshold."""
    checks = records.record_checks(source_records(spark, root).select("batch_id", "raw_json"))
    stats = records.run_stats(checks, "batch_id")
    return quality.error_threshold(stats, threshold).select("batch_id", "errors", "alert")


def error_threshold_alert(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Flag load batches whose errors exceed the threshold; raise an alert record for each.

    The per-batch table is written once; the alert records are written from it
    and logged, and the table is returned.
    """
    base = run_folder(spark, "error_threshold_alert")
    batch_errors(spark, root, threshold).write.mode("overwrite").parquet(f"{base}/batches")
    table = spark.read.schema("batch_id bigint, errors bigint, alert boolean") \
        .parquet(f"{base}/batches")
    flagged = raise_batch_alerts(table, f"{base}/alerts")
    log.warning("%d load batches exceeded %d transform errors", flagged, threshold)
    return table


def raise_batch_alerts(alerts: DataFrame, path: str) -> int:
    """Write an alert record for every flagged batch and return how many there were."""
    flagged = alerts.where(F.col("alert"))
    obs = Observation("alerts")
    flagged.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return obs.get["n"]


def quarantine_split(records_df: DataFrame, clean_path: str, quarantine_path: str,
                     as_of=DEFAULT_AS_OF) -> None:
    """Write clean records (transformed) and quarantined records with their first failed check.

    Both outputs come from one flagged, checkpointed pass over the input, so
    clean plus quarantined rows equal the input rows.  The checkpoint holds a
    row either as it came or transformed, so each record is parsed once.
    """
    record = F.struct(*records.transformed_columns(records.as_of_literal(as_of))).alias("_record")
    checks = records.quarantine_reason(
        records.record_checks(records_df.select("raw_json", "ingested_at"), more=(record,)))
    failed = F.col("reason").isNotNull()
    slim = checks.select("reason", "ingested_at", F.col("_rec_id").alias("id"), F.when(failed, F.col("raw_json")).alias("raw_json"),
                         F.when(~failed, F.col("_record")).alias("_record")).checkpoint(eager=True)
    slim.where(failed).select("id", "raw_json", "ingested_at", "reason").write.mode("overwrite").parquet(quarantine_path)
    slim.where(~failed).select("_record.*").write.mode("overwrite").parquet(clean_path)


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined landed records with the first reason each failed."""
    from tidewater.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    base = run_folder(spark, "quarantine_bad_records")
    quarantine_split(source_records(spark, root), f"{base}/clean", f"{base}/quarantine")
    return spark.read.schema("id bigint, raw_json string, ingested_at timestamp, reason string") \
        .parquet(f"{base}/quarantine")


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Landed records with rows repeated in every column removed."""
    return records.drop_duplicates(read_table(spark, root, "source_records"))


def apply_stages(df: DataFrame, stages: list[str], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply named stages in order: ``cleaning`` removes exact duplicate rows,
    ``enrichment`` adds ``processed_at``; unknown names change nothing."""
    known = {
        "cleaning": records.drop_duplicates,
        "enrichment": lambda d: d.withColumn("processed_at", records.as_of_literal(as_of)),
    }
    for stage in stages:
        df = known.get(stage, lambda d: d)(df)
    return df


def apply_stages_job(spark: SparkSession, root: str) -> DataFrame:
    """The documented staged transform with stages cleaning, enrichment and an unknown one."""
    return apply_stages(read_table(spark, root, "source_records"),
                        ["cleaning", "enrichment", "tidy"])


def template_asset_run(spark: SparkSession, root: str) -> DataFrame:
    """Stamp every raw record with the template's fixed time and route type1 and type2 records.

    Both output tables are written from one routed pass (a write partitioned by
    output table) and returned together.
    """
    from tidewater.functions import jsonfields as J
    raw = source_records(spark, root).select("raw_json") \
        .withColumn("_doc", J.parse(F.col("raw_json")))
    doc = F.col("_doc")
    tagged = raw.select(
        J.as_integer(J.field(doc, "id")).alias("id"), "raw_json",
        F.lit(TEMPLATE_STAMP).alias("processed_at"),
        J.as_text(J.field(doc, "type")).alias("_type"))
    routed = records.route_by_type(tagged, TEMPLATE_ROUTES, "_type").drop("_type")
    out = f"{run_folder(spark, 'template_asset_run')}/outputs"
    obs = Observation("routed")
    routed.observe(obs, *[F.count_if(F.col("output_table") == t).alias(t)
                          for t in TEMPLATE_ROUTES.values()]) \
        .hint("rebalance", "output_table") \
        .write.mode("overwrite").partitionBy("output_table").parquet(out)
    log.info("template workflow routed %s", obs.get)
    return spark.read.schema("id bigint, raw_json string, processed_at string, output_table string") \
        .parquet(out).select("output_table", "id", "raw_json", "processed_at")


def source_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per source and UTC arrival day: records, distinct ids and invalid records, named."""
    from tidewater.functions.timeparts import utc_date
    recs = records.record_checks(source_records(spark, root)
                                 .select("id", "source_id", "ingested_at", "raw_json"))
    per_day = recs.groupBy("source_id", utc_date(F.col("ingested_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(~F.col("_keep")).alias("invalid"))
    registry = read_table(spark, root, "source_registry") \
        .select(F.col("source_id").alias("_sid"), F.col("name").alias("source_name"))
    return per_day.join(registry, per_day["source_id"] == registry["_sid"], "left") \
        .select("source_id", "date", "source_name", "records", "distinct_ids", "invalid")


def daily_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Records processed, passing and failing validation, and the success rate, per day."""
    return warehouse.daily_run_metrics(source_records(spark, root))


def run_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total records processed and the mean daily success rate."""
    return warehouse.run_kpis(daily_run_metrics(spark, root))


def record_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every record id after merging all landed batches."""
    return records.latest_versions(read_table(spark, root, "source_records"))


def table_sink_modes(spark: SparkSession, root: str) -> DataFrame:
    """Write transformed records to a new table in fail, fail, append, replace, append mode.

    The second fail-mode write must raise and leave the table as it was.  The
    transformed rows are written once and each table write reads them back.
    """
    base = run_folder(spark, "table_sink_modes")
    staged = f"{base}/transformed"
    run_record_etl(source_records(spark, root), staged)
    rows = read_transformed(spark, staged)
    database = create_database(spark, f"tidewater_{base.rsplit('/', 1)[-1]}", f"{base}/warehouse")
    table = f"`{database}`.processed_data"
    write_table(rows, table, "fail")
    try:
        write_table(rows, table, "fail")
    except AnalysisException:
        log.info("fail mode refused to write to existing table %s", table)
    else:
        raise RuntimeError("fail mode wrote to an existing table")
    write_table(rows, table, "append")
    write_table(rows, table, "replace")
    write_table(rows, table, "append")
    return spark.table(table).select(*TRANSFORMED_COLUMNS)


def partitioned_file_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write transformed records by date, then rewrite the first week of February only."""
    base = run_folder(spark, "partitioned_file_sink")
    staged = f"{base}/transformed"
    run_record_etl(source_records(spark, root), staged)
    rows = read_transformed(spark, staged)
    out = f"{base}/by_date"
    write_partitioned(rows, out, "date")
    week = rows.where(F.col("date").between(dt.date(2024, 2, 1), dt.date(2024, 2, 7)))
    write_partitioned(week, out, "date")
    return read_partitioned(spark, out, TRANSFORMED_RECORDS)


def multi_destination_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily valid summary to a table and a Parquet folder; read both back."""
    base = run_folder(spark, "multi_destination_write")
    database = create_database(spark, f"tidewater_{base.rsplit('/', 1)[-1]}", f"{base}/warehouse")
    table = f"`{database}`.primary_db"
    folder = f"{base}/backup_storage"
    summary = daily_valid_summary(spark, root)
    outcomes = write_everywhere(summary, {
        "primary_db": lambda d: write_table(d, table, "append"),
        "backup_storage": lambda d: d.write.mode("overwrite").parquet(folder),
    })
    failed = [o for o in outcomes if not o.ok]
    if failed:
        log.error("destinations failed: %s", failed)
    cols = ["date", "record_count", "type1_count", "type2_count", "average_value",
            "min_value", "max_value"]
    primary = spark.table(table).select(F.lit("primary_db").alias("destination"), *cols)
    backup = spark.read.parquet(folder).select(F.lit("backup_storage").alias("destination"), *cols)
    return primary.unionByName(backup)
