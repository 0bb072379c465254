"""Warehouse models and the dashboards' reports over them.

* ``staged_data``: the staging model - strict SQL-style casts of the raw source
  table's text columns, plus a category per type.
* ``daily_summary``: the summary model - one row per staged day.
* ``valid_daily_summary``: the same figures over transformed, valid records.
* ``summary_kpis``, ``type_breakdown``, ``recent_summaries``: dashboard reads
  of the summary table.
* ``daily_run_metrics``, ``run_kpis``: the workflow performance page.

Every summary is one partial-then-final hash aggregate keyed by day, so the
shuffle carries one row per day and map task whatever the input size; a hot
day is summed map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.isotime import sql_timestamp
from tidewater.functions.pynumber import decimal_text_to_double
from tidewater.operators.records import as_of_literal, record_checks

# Category of each known type in the staging model; every other type is "Other".
CATEGORY_OF_TYPE = {"type1": "Category A", "type2": "Category B"}
OTHER_CATEGORY = "Other"

SUMMARY_COLUMNS = ["date", "record_count", "type1_count", "type2_count", "average_value",
                   "min_value", "max_value"]


def category(type_col: Column) -> Column:
    """Category of a record type in the staging model."""
    out = F.lit(OTHER_CATEGORY)
    for type_value, name in reversed(list(CATEGORY_OF_TYPE.items())):
        out = F.when(type_col == type_value, F.lit(name)).otherwise(out)
    return out


def staged_data(source: DataFrame, as_of=None) -> DataFrame:
    """The staging model: typed columns, category, processing time; nothing filtered or capped."""
    return source.select(
        F.col("id"),
        sql_timestamp(F.col("timestamp")).alias("timestamp"),
        decimal_text_to_double(F.col("value")).alias("value"),
        F.col("type"),
        category(F.col("type")).alias("category"),
        as_of_literal(as_of).alias("processed_at"),
    )


def _day_figures(df: DataFrame, day) -> DataFrame:
    t = F.col("type")
    return df.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(t == "type1").alias("type1_count"),
        F.count_if(t == "type2").alias("type2_count"),
        F.avg("value").alias("average_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def daily_summary(staged: DataFrame, as_of=None) -> DataFrame:
    """The summary model: per staged calendar day (NULL for NULL timestamps) with ``processed_at``."""
    return _day_figures(staged, F.to_date(F.col("timestamp"))) \
        .withColumn("processed_at", as_of_literal(as_of))


def valid_daily_summary(transformed: DataFrame) -> DataFrame:
    """Per wall-clock date of valid transformed records; newest first, NULL date last.

    NaN values sort above every number, so they make the average NaN and are
    the maximum, as in the record workflow's arithmetic.
    """
    return _day_figures(transformed, F.col("date")).orderBy(F.col("date").desc_nulls_last())


def summary_kpis(summary: DataFrame) -> DataFrame:
    """Totals of the three counts and the unweighted mean of the daily averages."""
    return summary.agg(
        F.sum("record_count").cast("long").alias("total_records"),
        F.sum("type1_count").cast("long").alias("type1_records"),
        F.sum("type2_count").cast("long").alias("type2_records"),
        F.avg("average_value").alias("average_value"),
    )


def type_breakdown(summary: DataFrame) -> DataFrame:
    """Per day: type1 and type2 counts, their total and each share in percent (NULL if total is 0)."""
    total = F.col("type1_count") + F.col("type2_count")
    return summary.select(
        "date", "type1_count", "type2_count", total.alias("total_count"),
        F.when(total != 0, F.col("type1_count") * 100 / total).alias("type1_percent"),
        F.when(total != 0, F.col("type2_count") * 100 / total).alias("type2_percent"),
    )


def recent_summaries(summary: DataFrame) -> DataFrame:
    """Summary rows numbered by date, newest first and NULL last, for paging by five.

    The numbering needs one global order; the summary holds one row per day,
    so this window sees a few thousand rows at most.
    """
    order = Window.orderBy(F.col("date").desc_nulls_last())
    return summary.select(F.row_number().over(order).alias("position"), "date", "record_count",
                          "type1_count", "type2_count", "average_value")


def daily_run_metrics(source: DataFrame) -> DataFrame:
    """Records processed, passing and failing validation per parsed date, and the success rate.

    The rate is ``100 * successful / processed`` rounded half up to one decimal,
    computed in integer arithmetic so that no intermediate rounding can move it.
    """
    checks = record_checks(source.select("raw_json"))
    day = checks.groupBy(F.col("_date").alias("date")).agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count_if(F.col("_keep")).alias("successful_records"))
    processed, ok = F.col("records_processed"), F.col("successful_records")
    # Tenths of a percent, rounded half up: floor((2000 * ok + n) / (2 * n)) in integers.
    tenths = F.expr("(successful_records * 2000 + records_processed) div (records_processed * 2)")
    return day.select("date", "records_processed", "successful_records",
                      (processed - ok).alias("failed_records"),
                      (tenths / 10.0).alias("success_rate"))


def run_kpis(metrics: DataFrame) -> DataFrame:
    """Total records processed and the plain mean of the daily success rates."""
    return metrics.agg(F.sum("records_processed").cast("long").alias("total_records_processed"),
                       F.avg("success_rate").alias("mean_success_rate"))


def summary_page(summary: DataFrame, page: int, size: int = 5) -> DataFrame:
    """One page of the numbered summary listing (page 1 holds positions 1..size)."""
    first = (page - 1) * size + 1
    return recent_summaries(summary).where(F.col("position").between(first, first + size - 1))
