"""Data-quality checks: column tests that return their failing rows, and run reports.

Each check returns the failing rows; no rows means the test passed.  Counts
are partial-then-final aggregates, so a value that repeats in a third of all
rows is counted map-side and never gathered in one task.  The relationship
check aggregates child keys before the anti join, so the join sees one row per
distinct key; adaptive execution then picks a broadcast or shuffled join from
the measured sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with ``occurrences``."""
    return df.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, column: str, report: list[str] | None = None) -> DataFrame:
    """Rows where ``column`` is NULL, with the ``report`` columns (all columns by default)."""
    failing = df.where(F.col(column).isNull())
    return failing.select(*(report or df.columns))


def check_accepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact match), with ``occurrences``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*accepted)).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("occurrences"))


def check_relationships(children: dict[str, tuple[DataFrame, str]], parent: DataFrame,
                        parent_key: str) -> DataFrame:
    """Non-NULL child keys with no parent row, per child table, with ``occurrences``.

    ``children`` maps a child table name to ``(frame, key column)``.
    """
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    parts = []
    for name, (frame, key) in children.items():
        keys = frame.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(parent_key)) \
            .agg(F.count(F.lit(1)).alias("occurrences"))
        orphans = keys.join(parents, keys[parent_key] == parents["_parent_key"], "left_anti")
        parts.append(orphans.select(F.lit(name).alias("child_table"), parent_key, "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def column_tests(model: str, df: DataFrame, unique: list[str] = (), not_null: list[str] = (),
                 accepted: dict[str, list[str]] | None = None) -> DataFrame:
    """One failure-count row per declared test of one model, all from one scan.

    The rows are counted once by column and value; a column that is only tested
    for NULL has a single other value, so it adds next to nothing to the shuffle.
    """
    accepted = accepted or {}
    values = {c: F.when(F.col(c).isNotNull(), "") for c in not_null}
    values.update({c: F.col(c).cast("string") for c in [*unique, *accepted]})
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), v.alias("value")) for c, v in values.items()]))
    counts = df.select(each.alias("v")).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("rows"))
    value, rows = F.col("value"), F.col("rows")
    failing = [(c, "not_null", F.coalesce(F.sum(F.when((F.col("column") == c) & value.isNull(), rows)), F.lit(0)))
               for c in not_null]
    failing += [(c, "unique", F.count_if((F.col("column") == c) & value.isNotNull() & (rows > 1))) for c in unique]
    failing += [(c, "accepted_values", F.count_if((F.col("column") == c) & ~value.isin(*known)))
                for c, known in accepted.items()]
    tests = counts.agg(F.array(*[F.struct(F.lit(c).alias("column"), F.lit(check).alias("check"), n.alias("failures"))
                                 for c, check, n in failing]).alias("tests"))
    return tests.select(F.lit(model).alias("model"), F.inline("tests"))


def quality_report(tests: list[DataFrame]) -> DataFrame:
    """Stack test rows into ``model, column, check, failures, passed``."""
    out = reduce(DataFrame.unionByName, tests)
    return out.withColumn("passed", F.col("failures") == 0)


def column_catalogue(model: str, df: DataFrame) -> DataFrame:
    """Per column of a stored model: its ``position`` and ``type``, the model's rows and the column's NULLs, in one pass."""
    counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_{i}")
                                                  for i, f in enumerate(df.schema)])
    columns = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString().upper()).alias("type"), F.col(f"_{i}").alias("null_count"))
               for i, f in enumerate(df.schema)]
    return counts.select("_rows", F.explode(F.array(*columns)).alias("c")).select(
        F.lit(model).alias("model"), "c.column", "c.position", "c.type", F.col("_rows").alias("row_count"), "c.null_count")


def error_threshold(stats: DataFrame, threshold: int = 100) -> DataFrame:
    """Per group of run statistics: ``errors`` (skipped + both parse failures) and ``alert``."""
    errors = F.col("skipped_invalid") + F.col("timestamp_failures") + F.col("value_failures")
    return stats.withColumn("errors", errors).withColumn("alert", F.col("errors") > threshold)
