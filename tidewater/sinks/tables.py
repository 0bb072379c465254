"""Catalog table sinks: write modes, versioned rewrites for UPDATE and DELETE.

Plain Parquet tables cannot be updated in place, so ``UPDATE`` and ``DELETE``
write a corrected copy as a new table version and then point the table at it
with ``ALTER TABLE ... SET LOCATION``.  Readers see the old version until the
new one is complete; the switch is one catalog operation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_table(df: DataFrame, table: str, mode: str = "append", fmt: str = "parquet") -> None:
    """Write ``df`` to catalog table ``table`` in ``append``, ``replace`` or ``fail`` mode.

    ``fail`` raises if the table exists and leaves it unchanged; ``replace`` keeps
    the old rows readable until the new ones are complete.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}")
    if mode == "replace" and df.sparkSession.catalog.tableExists(table.replace("`", "")):
        replace_table(df, table, fmt)
    else:
        df.write.format(fmt).mode(WRITE_MODES[mode]).saveAsTable(table)


def replace_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder beside the tables of the schema, then point ``table`` at it.

    A write that dies leaves the table as it was.  Folders of earlier versions
    stay, so that running readers can finish; clear them when none are left.
    """
    spark = df.sparkSession
    *schema, name = table.replace("`", "").split(".")
    database = spark.catalog.getDatabase(schema[-1] if schema else spark.catalog.currentDatabase())
    location = f"{database.locationUri.rstrip('/')}/{name}-versions/{uuid.uuid4().hex}"
    df.write.format(fmt).mode("errorifexists").save(location)
    columns = [(f.name, f.dataType) for f in df.schema]
    exists = spark.catalog.tableExists(table.replace("`", ""))
    if exists and columns == [(f.name, f.dataType) for f in spark.table(table).schema]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table.replace("`", ""), location, fmt, df.schema)
    spark.sql(f"REFRESH TABLE {table}")


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create (if needed) a database whose tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def update_rows(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows after ``UPDATE ... SET assignments WHERE condition``.

    Every assignment is evaluated against the old row; rows whose condition
    is false or NULL are unchanged.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name))
                           for name, value in assignments.items()}).select(*df.columns)


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows surviving ``DELETE ... WHERE condition``; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def replace_with_version(spark: SparkSession, table: str, new_rows: DataFrame,
                         versions_root: str) -> str:
    """Write ``new_rows`` as a new version folder and switch ``table`` to it.

    The new version is written completely before the catalog points at it, so
    a failed write leaves the table on its old, readable version.
    """
    location = f"{versions_root.rstrip('/')}/version-{uuid.uuid4().hex}"
    new_rows.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")
    return location


def materialize_model(df: DataFrame, schema: str, model: str, location: str | None = None,
                      fmt: str = "parquet") -> str:
    """Store a model's result as table ``schema.model``, replacing the previous result.

    The schema (database) is created when missing, under ``location`` if given,
    else in the warehouse.  The previous result stays readable until the new one is complete.
    """
    spark = df.sparkSession
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    table = f"`{schema}`.`{model}`"
    replace_table(df, table, fmt)
    return table
