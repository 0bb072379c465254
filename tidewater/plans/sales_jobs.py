"""Sales and SQL jobs over the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sales
from tidewater.plans.record_jobs import DEFAULT_AS_OF
from tidewater.session import run_folder
from tidewater.sinks.tables import (create_database, delete_rows, replace_with_version,
                                    update_rows)
from tidewater.sources.database import execute, sql_first_row, sql_query
from tidewater.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "order_datetime", "category", "sales", "item"]

# The user query of the parameterised SQL example and its bound values.
PARAMETER_QUERY = ("SELECT order_id, category, sales FROM sales_orders "
                   "WHERE category = :cat AND sales >= :min")
PARAMETER_VALUES = {"cat": "100% Wool", "min": 50}

FIRST_ROW_QUERY = ("SELECT order_id, sales FROM sales_orders WHERE category = :cat "
                   "ORDER BY sales DESC NULLS LAST, order_id ASC")
FIRST_ROW_CATEGORY = "Board Games"


def orders(spark: SparkSession, root: str) -> DataFrame:
    """The order export behind the sales dashboard."""
    return read_table(spark, root, "sales_orders")


def sales_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct category of the order export, exactly as written, NULL included."""
    return sales.categories(orders(spark, root))


def orders_by_category(spark: SparkSession, root: str, category_pattern: str = "%",
                       year_pattern: str = "%") -> DataFrame:
    """Monthly sales per category for orders matching LIKE patterns on category and year."""
    return sales.monthly_sales_by_category(orders(spark, root), category_pattern, year_pattern)


def positive_values(spark: SparkSession, root: str) -> DataFrame:
    """The documented example model: orders with positive sales as id, name, value, stamp."""
    return sales.positive_values(orders(spark, root), DEFAULT_AS_OF)


def sql_parameter_query(spark: SparkSession, root: str) -> DataFrame:
    """A user SELECT over the orders with bound named parameters."""
    return sql_query(spark, PARAMETER_QUERY, PARAMETER_VALUES,
                     tables={"sales_orders": orders(spark, root)})


def sql_first_row_job(spark: SparkSession, root: str, category: str = FIRST_ROW_CATEGORY
                      ) -> DataFrame:
    """The first row of a parameterised query (largest sale of a category), or no row."""
    return sql_first_row(spark, FIRST_ROW_QUERY, {"cat": category},
                         tables={"sales_orders": orders(spark, root)})


def _run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_folder(spark, job)
    return create_database(spark, f"tidewater_{base.rsplit('/', 1)[-1]}", f"{base}/warehouse"), base


def sql_create_insert(spark: SparkSession, root: str) -> DataFrame:
    """Create an archive table, insert two ranges of orders in two statements, read it back."""
    database, _ = _run_database(spark, "sql_create_insert")
    orders(spark, root).createOrReplaceTempView("sales_orders")
    table = f"`{database}`.order_archive"
    execute(spark, f"CREATE TABLE {table} (order_id BIGINT, order_datetime TIMESTAMP_NTZ, "
                   "category STRING, sales DOUBLE) USING parquet")
    select = ("INSERT INTO {table} SELECT order_id, order_datetime, category, sales "
              "FROM sales_orders WHERE {cond}")
    before = "order_datetime < CAST(:hi AS TIMESTAMP_NTZ)"
    within = f"order_datetime >= CAST(:lo AS TIMESTAMP_NTZ) AND {before}"
    execute(spark, select.format(table=table, cond=before), {"hi": "2021-01-01 00:00:00"})
    execute(spark, select.format(table=table, cond=within),
            {"lo": "2021-01-01 00:00:00", "hi": "2022-01-01 00:00:00"})
    return spark.table(table)


def _orders_table(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    database, base = _run_database(spark, job)
    table = f"`{database}`.sales_orders"
    orders(spark, root).write.parquet(f"{base}/versions/initial")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{base}/versions/initial'")
    return table, base


def bulk_update_rows(spark: SparkSession, root: str) -> DataFrame:
    """Recategorise garden orders, keeping the old spelling in the item text, as a new version."""
    table, base = _orders_table(spark, root, "bulk_update_rows")
    current = spark.table(table)
    cat = F.col("category")
    updated = update_rows(current, F.lower(F.trim(cat)) == "garden", {
        "category": F.lit("Garden"),
        "item": F.concat(cat, F.lit(": "), F.col("item")),
    })
    replace_with_version(spark, table, updated, f"{base}/versions")
    return spark.table(table).select(*ORDER_COLUMNS)


def bulk_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delete refunds (negative sales) by writing the surviving rows as a new version."""
    table, base = _orders_table(spark, root, "bulk_delete_rows")
    survivors = delete_rows(spark.table(table), F.col("sales") < 0)
    replace_with_version(spark, table, survivors, f"{base}/versions")
    return spark.table(table).select(*ORDER_COLUMNS)
