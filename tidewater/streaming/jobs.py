"""Structured Streaming jobs: log ingest, live log metrics, record ETL, daily summaries.

Sources are folders of landed files read with ``readStream`` and a declared
schema; every query keeps a checkpoint, so a stopped query restarts at the
first unprocessed file and never reprocesses a committed micro-batch.

* Stateless jobs (record ETL) append to a Parquet file sink, which is
  exactly-once with its checkpoint.
* Log ingest and the current-state merge keep one row for each key in merged
  runs (``sinks.runs``), so neither late lines nor late copies can be lost or
  doubled, and a small batch rewrites little.
* The running daily summary writes the partial
  aggregate of each micro-batch to a folder named by its batch id inside
  ``foreachBatch``.  A replayed batch overwrites its own folder, so the
  partials are exactly-once; the current figures merge all partials.  Late
  rows are simply counted in their own bucket or day - no watermark has to
  decide when a bucket is final, and a stray far-future timestamp cannot
  close every other bucket.
* The incremental warehouse refresh appends staged rows per micro-batch and
  rewrites only the summary days that micro-batch touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import logs, records, warehouse
from tidewater.schemas import TRANSFORMED_RECORDS
from tidewater.sinks.runs import add_run, read_runs

APP_LOG_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("logger", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("line", T.StringType()),
])


def landing_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``path``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
        .exists(hadoop_path)


def _read(spark: SparkSession, schema, path: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table when nothing was committed yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _start(writer, available_now: bool, interval: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


# ---- logs -------------------------------------------------------------------------------

def app_log_stream(lines: DataFrame) -> DataFrame:
    """Every shipped application line, parsed as the batch ingest does."""
    app = lines.where(F.col("job") == logs.APP_JOB).select("stream", "byte_offset", "collected_at", "line")
    return logs.parse_json_line(app, plain_keys=()).select(*logs.APP_COLUMNS, "collected_at")


def start_app_log_ingest(lines: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = "10 seconds") -> StreamingQuery:
    """Keep the application log table at ``target`` current: one row for each file position.

    Lines can arrive and be shipped again at any delay, so copies are told apart
    by the table's runs and not by state that has to be given up at some time.
    """
    writer = app_log_stream(lines).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda b, i: add_run(b, i, target, logs.first_shipments))
    return _start(writer, available_now, interval)


def read_app_logs(spark: SparkSession, target: str) -> DataFrame:
    """The application log table: one row for each file position, its first shipment."""
    schema = T.StructType([*APP_LOG_SCHEMA.fields, T.StructField("collected_at", T.TimestampType())])
    return read_runs(spark, target, schema, logs.first_shipments).select(*logs.APP_COLUMNS)


def live_log_counts(spark: SparkSession, target: str, bucket_seconds: int = 3600) -> DataFrame:
    """Current line counts per bucket and level of the ingested table, each file position counted once."""
    return logs.count_by(read_app_logs(spark, target), "level", bucket_seconds)


def _partial_writer(partials: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")
    return write


# ---- records ----------------------------------------------------------------------------

def start_record_etl(records_stream: DataFrame, target: str, checkpoint: str, as_of=None,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Transform landing records continuously and append them to ``target``."""
    transformed = records.transform_records(records_stream, as_of)
    writer = transformed.writeStream.format("parquet").option("path", target) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now, interval)


def read_record_table(spark: SparkSession, target: str) -> DataFrame:
    return _read(spark, TRANSFORMED_RECORDS, target).select(*records.TRANSFORMED_COLUMNS)


def _summary_partials(transformed: DataFrame) -> DataFrame:
    t, v = F.col("type"), F.col("value")
    return transformed.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(t == "type1").alias("type1_count"),
        F.count_if(t == "type2").alias("type2_count"),
        F.sum(v).alias("value_sum"), F.count(v).alias("value_n"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def start_daily_summary(records_stream: DataFrame, partials: str, checkpoint: str, as_of=None,
                        available_now: bool = True, interval: str | None = None
                        ) -> StreamingQuery:
    """Maintain the valid-record daily summary from landing records (late days included)."""
    transformed = records.transform_records(records_stream, as_of)
    writer = transformed.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(_partial_writer(partials, _summary_partials))
    return _start(writer, available_now, interval)


def daily_summary_view(spark: SparkSession, partials: str) -> DataFrame:
    """The current daily summary, merged from the partial aggregates of every micro-batch."""
    schema = ("date date, record_count bigint, type1_count bigint, type2_count bigint, "
              "value_sum double, value_n bigint, min_value double, max_value double, "
              "batch_id bigint")
    merged = _read(spark, schema, partials).groupBy("date").agg(
        F.sum("record_count").cast("long").alias("record_count"),
        F.sum("type1_count").cast("long").alias("type1_count"),
        F.sum("type2_count").cast("long").alias("type2_count"),
        F.sum("value_sum").alias("value_sum"), F.sum("value_n").alias("value_n"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    return merged.select(
        "date", "record_count", "type1_count", "type2_count",
        F.when(F.col("value_n") > 0, F.col("value_sum") / F.col("value_n")).alias("average_value"),
        "min_value", "max_value").orderBy(F.col("date").desc())


# ---- incremental warehouse --------------------------------------------------------------

STAGED_WITH_DAY = ("id bigint, timestamp timestamp_ntz, value double, type string, "
                   "category string, processed_at timestamp, day string, batch_id bigint")
SUMMARY_WITH_DAY = ("record_count bigint, type1_count bigint, type2_count bigint, "
                    "average_value double, min_value double, max_value double, "
                    "processed_at timestamp, day string")


def _day(date: Column) -> Column:
    """The partition of a date; rows without one have their own, so that days join by plain equality."""
    return F.coalesce(date.cast("string"), F.lit("none"))


def refresh_batch(batch: DataFrame, batch_id: int, staged_path: str, summary_path: str,
                  as_of=None) -> None:
    """Append one micro-batch to the staged table and rewrite the summary days it touches.

    Staged rows are partitioned by day and micro-batch; both writes replace
    only their own partitions, so replaying a micro-batch changes nothing.
    """
    spark = batch.sparkSession
    staged = warehouse.staged_data(batch, as_of) \
        .withColumn("day", _day(F.to_date("timestamp"))).withColumn("batch_id", F.lit(batch_id))
    staged.hint("rebalance", "day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day", "batch_id").parquet(staged_path)
    # The days this batch touched, read back from the partitions it just wrote.
    touched = spark.read.schema(STAGED_WITH_DAY).parquet(staged_path) \
        .where(F.col("batch_id") == batch_id).select("day").distinct()
    everything = spark.read.schema(STAGED_WITH_DAY).parquet(staged_path)
    affected = everything.join(touched, "day", "left_semi")
    summary = warehouse.daily_summary(affected.drop("day"), as_of) \
        .withColumn("day", _day(F.col("date"))).drop("date")
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(summary_path)


def start_incremental_refresh(records_stream: DataFrame, staged_path: str, summary_path: str,
                              checkpoint: str, as_of=None, available_now: bool = True,
                              interval: str | None = None) -> StreamingQuery:
    """Keep staged and summary tables current batch by batch from landing records."""
    writer = records_stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda b, i: refresh_batch(b, i, staged_path, summary_path, as_of))
    return _start(writer, available_now, interval)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return _read(spark, SUMMARY_WITH_DAY, summary_path).select(
        F.col("day").try_cast("date").alias("date"), "record_count", "type1_count", "type2_count",
        "average_value", "min_value", "max_value", "processed_at")


# ---- current-state merge ----------------------------------------------------------------

CURRENT_SCHEMA = "id bigint, raw_json string, source_id bigint, batch_id bigint, ingested_at timestamp"


def start_current_state_merge(records_stream: DataFrame, target: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Merge landing batches into the current-state table as they arrive: the latest version of every id."""
    writer = records_stream.select("id", "raw_json", "source_id", "batch_id", "ingested_at") \
        .writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda b, i: add_run(b, i, target, records.latest_versions))
    return _start(writer, available_now, interval)


def read_current_state(spark: SparkSession, target: str) -> DataFrame:
    return read_runs(spark, target, CURRENT_SCHEMA, records.latest_versions)
