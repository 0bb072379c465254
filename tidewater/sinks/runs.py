"""Tables that a stream keeps current as merged runs of micro-batches.

Each micro-batch is written to a folder of its own, which never changes.  After
every ``FANOUT`` runs of one size, a run that merges them is written beside them,
so a row is rewritten a few times however long the table lives, and a reader
opens few folders.  A run counts once its success mark is there: a job that dies
while it writes loses nothing, and a repeated micro-batch replaces only itself.

Folders are named by the first and last micro-batch they hold.  Those that lie
within a larger complete run are no longer read and can be removed at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FANOUT = 8
Merge = Callable[[DataFrame], DataFrame]


def complete_runs(spark: SparkSession, target: str) -> list[tuple[int, int]]:
    """First and last micro-batch of every complete run."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [tuple(map(int, f.getPath().getParent().getName().split("-"))) for f in found or []]


def widest(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs that lie within no other."""
    chosen, end = [], -1
    for first, last in sorted(runs, key=lambda run: (run[0], -run[1])):
        if first > end:
            chosen.append((first, last))
            end = last
    return chosen


def _stacked(spark: SparkSession, target: str, schema, runs: list[tuple[int, int]]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/{first}-{last}" for first, last in runs])


def add_run(batch: DataFrame, number: int, target: str, merge: Merge) -> None:
    """Write micro-batch ``number``, then each larger run that it completes.

    Numbers increase, with or without gaps; only the last one may be repeated,
    as a stream does after a restart.
    ``merge`` must give the same rows whether it sees batches one by one,
    merged before, or all at once, as a choice of one row for each key does.
    """
    spark = batch.sparkSession
    rows = merge(batch)
    rows.write.mode("overwrite").parquet(f"{target}/{number}-{number}")
    size = FANOUT
    while (number + 1) % size == 0:
        first = number + 1 - size
        parts = widest([r for r in complete_runs(spark, target) if first <= r[0] and r[1] <= number and r != (first, number)])
        merge(_stacked(spark, target, rows.schema, parts)).write.mode("overwrite").parquet(f"{target}/{first}-{number}")
        size *= FANOUT


def read_runs(spark: SparkSession, target: str, schema, merge: Merge) -> DataFrame:
    """The table's current rows; no rows if nothing was written yet."""
    return merge(_stacked(spark, target, schema, widest(complete_runs(spark, target))))
