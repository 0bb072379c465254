"""Declared-schema readers for the landed tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of files).  Reading with the declared schema skips inference, and the
lazy scan lets Catalyst push filters and prune columns into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def parquet_source(spark: SparkSession, path: str, schema) -> DataFrame:
    """The declared Parquet file source: a folder of Parquet files read with ``schema``."""
    return spark.read.schema(schema).parquet(path)


#: Session setting: partitions to deal rows over before text is parsed.
PARSE_PARTITIONS = "spark.tidewater.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over the number of partitions that the session sets, if it sets one.

    Parsing costs CPU per row, so a table stored as a single split gains from
    this.  Without the setting rows stay where they are read.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
