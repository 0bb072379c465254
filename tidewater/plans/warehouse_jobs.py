"""Warehouse jobs: stage the raw source, build the daily summary, test it, report on it."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality, sales, warehouse
from tidewater.plans.record_jobs import DEFAULT_AS_OF, source_records
from tidewater.session import run_folder
from tidewater.sinks.tables import materialize_model
from tidewater.sources.tables import read_table

log = logging.getLogger("tidewater.warehouse")

STAGED_SCHEMA = ("id bigint, timestamp timestamp_ntz, value double, type string, "
                 "category string, processed_at timestamp")
SUMMARY_SCHEMA = ("date date, record_count bigint, type1_count bigint, type2_count bigint, "
                  "average_value double, min_value double, max_value double, "
                  "processed_at timestamp")

# Schemas of the stored models, in the session's warehouse.
MODEL_SCHEMA, EXAMPLE_SCHEMA = "tidewater_models", "my_workflow"

# The declared column tests of the three warehouse models.
ACCEPTED_TYPES = ["type1", "type2"]


def declared_tests(source: DataFrame, staged: DataFrame, summary: DataFrame) -> DataFrame:
    """The ten declared tests: failures per model, column and check."""
    tests = [
        quality.column_tests("source", source, unique=["id"], not_null=["id"]),
        quality.column_tests("staged_data", staged, unique=["id"], not_null=["id", "timestamp", "processed_at"],
                             accepted={"type": ACCEPTED_TYPES}),
        quality.column_tests("summary_table", summary, unique=["date"], not_null=["date", "record_count"])]
    return quality.quality_report(tests)


def build_warehouse(spark: SparkSession, source: DataFrame, base: str, as_of=DEFAULT_AS_OF
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the staged table and the summary table under ``base``, then run the tests.

    Returns the staged table, the summary table (both read back) and the test
    report.  Failed tests are logged; the tables are kept either way.
    """
    warehouse.staged_data(source, as_of).write.mode("overwrite").parquet(f"{base}/staged_data")
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{base}/staged_data")
    warehouse.daily_summary(staged, as_of).write.mode("overwrite") \
        .parquet(f"{base}/summary_table")
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{base}/summary_table")
    report = declared_tests(source, staged, summary)
    return staged, summary, report


def staged_data_model(spark: SparkSession, root: str) -> DataFrame:
    """The staging model stored as the catalog table ``tidewater_models.staged_data`` and read back."""
    staged = warehouse.staged_data(source_records(spark, root), DEFAULT_AS_OF)
    return spark.table(materialize_model(staged, MODEL_SCHEMA, "staged_data"))


def materialize_models(spark: SparkSession, root: str, schema: str = MODEL_SCHEMA, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the warehouse's models as tables, each built from stored ones, and return a catalogue of their columns.

    A rerun replaces each table as a whole once its new rows are complete.
    """
    staged = materialize_model(warehouse.staged_data(source_records(spark, root), as_of), schema, "staged_data")
    summary = materialize_model(warehouse.daily_summary(spark.table(staged), as_of), schema, "summary_table")
    orders = read_table(spark, root, "sales_orders")
    example = materialize_model(sales.positive_values(orders, as_of), EXAMPLE_SCHEMA, "my_model")
    return reduce(DataFrame.unionByName, [quality.column_catalogue(name, spark.table(table)) for name, table in
                                          (("staged_data", staged), ("summary_table", summary), ("my_model", example))])


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Stage, summarise and test the warehouse; return the summary table."""
    base = run_folder(spark, "warehouse_build")
    _, summary, report = build_warehouse(spark, source_records(spark, root), base)
    failed = report.where(~F.col("passed")).collect()
    for row in failed:
        log.warning("warehouse test failed: %s.%s %s (%d failures)", row.model, row.column,
                    row.check, row.failures)
    return summary


def warehouse_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    """The ten declared warehouse tests with their failure counts."""
    base = run_folder(spark, "warehouse_quality_tests")
    _, _, report = build_warehouse(spark, source_records(spark, root), base)
    return report


def _summary(spark: SparkSession, root: str) -> DataFrame:
    source = source_records(spark, root)
    return warehouse.daily_summary(warehouse.staged_data(source, DEFAULT_AS_OF), DEFAULT_AS_OF)


def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the summary dashboard."""
    return warehouse.summary_kpis(_summary(spark, root))


def type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per day type1 and type2 counts, total and shares."""
    return warehouse.type_breakdown(_summary(spark, root))


def recent_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows numbered newest first for paging."""
    return warehouse.recent_summaries(_summary(spark, root))
