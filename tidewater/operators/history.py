"""Every version of a record with the time it was valid.

Batches of deliveries are appended as they came; a batch that was applied twice
counts once.  Versions follow from all deliveries of an id in order
of arrival, so a late delivery splits the version that held at its time, and the
history is the same however the batches are split into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DELIVERIES = "id bigint, raw_json string, ingested_at timestamp, copies bigint, batch_id bigint"


def apply_batches(deliveries: DataFrame, folder: str) -> None:
    """Add whole batches of ``id, raw_json, ingested_at, batch_id`` to the history in ``folder``.

    Copies that arrived together become one row.  What was applied before is
    neither read nor written.
    """
    deliveries.where("id IS NOT NULL").groupBy("id", "raw_json", "ingested_at", "batch_id") \
        .agg(F.count("*").alias("copies")).write.mode("append").parquet(folder)


def versions(deliveries: DataFrame) -> DataFrame:
    """Per ``id`` and ``version``: ``raw_json``, ``valid_from``, ``valid_to``, ``is_current`` and ``deliveries``.

    A delivery with another text than the one before it starts a version.
    """
    arrival = Window.partitionBy("id").orderBy("ingested_at", "raw_json")
    changed = F.lag("raw_json").over(arrival).isNull() | (F.col("raw_json") != F.lag("raw_json").over(arrival))
    numbered = deliveries.withColumn("changed", changed.cast("int")) \
        .withColumn("version", F.sum("changed").over(arrival.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    found = numbered.groupBy("id", "version").agg(
        F.first("raw_json").alias("raw_json"), F.min("ingested_at").alias("valid_from"), F.sum("copies").alias("deliveries"))
    following = Window.partitionBy("id").orderBy("version")
    return found.select("id", "version", "raw_json", "valid_from", F.lead("valid_from").over(following).alias("valid_to"),
                        F.lead("version").over(following).isNull().alias("is_current"), "deliveries")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history that the batches applied to ``folder`` give."""
    applied = spark.read.schema(DELIVERIES).parquet(folder).repartition("id")
    return versions(applied.groupBy("id", "raw_json", "ingested_at", "batch_id").agg(F.max("copies").alias("copies")))
