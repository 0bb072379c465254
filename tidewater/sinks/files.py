"""File sinks: Parquet folders partitioned by a column, with rerun-safe overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | str = "date",
                      mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet under ``path``, one folder per partition value.

    In ``overwrite`` mode only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so a rerun for some dates leaves every other
    date untouched.  NULL values get their own default partition folder.

    Rows are rebalanced by the partition columns first (Spark's ``REBALANCE``
    hint): each date is written by few tasks, so the folder holds a few large
    files instead of one small file per input task, and adaptive execution
    splits a date holding a third of all rows over several tasks.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    writer = df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with the declared schema, in its column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
