"""Spark expressions shared by the operators that stay inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def totals_before(numbers: Column) -> Column:
    """For each element of an array of longs, the sum of those before it.

    Works in blocks, so that a text with very many elements doesn't copy a
    growing array for each of them.
    """
    def run(values: Column, first: Column) -> Column:
        start = F.struct(first.cast("long").alias("sum"), F.expr("array_repeat(0L, 0)").alias("all"))
        return F.aggregate(values, start, lambda at, x: F.struct(
            (at["sum"] + x).alias("sum"), F.array_append(at["all"], at["sum"]).alias("all")))["all"]

    def in_blocks(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                             lambda b: F.slice(values, b * BLOCK + 1, BLOCK))
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x))
        return F.flatten(let(blocks, lambda bs: F.zip_with(bs, run(sums, F.lit(0)), run)))

    return let(numbers, lambda v: F.when(F.size(v) <= BLOCK, run(v, F.lit(0))).otherwise(in_blocks(v)))


def range_buckets(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``: a binary search in a literal array."""
    size = 1
    while size <= len(bounds):
        size *= 2
    padded = F.lit([*bounds, *[2**63 - 1] * (size - len(bounds))]).cast("array<long>")
    steps = F.lit([size >> i for i in range(1, size.bit_length())] or [0]).cast("array<int>")
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (step > 0) & (F.get(padded, at + step - 1) <= key), at + step).otherwise(at))
    return F.least(found, F.lit(len(bounds)))


def running_total(rows: DataFrame, value: str, order: list[str], bucket: str,
                  within: list[str] | None = None, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``within`` group.

    ``bucket`` must rise with ``order``; it cuts a group into parts that are
    summed apart, so that no task holds a whole group.  Only one row per bucket
    takes part in the second, small window.
    """
    within = within or []
    totals = rows.groupBy(*within, bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in [*within, bucket]],
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*within, bucket]]
    inside = Window.partitionBy(*within, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))) \
        .join(totals, same) \
        .withColumn(name, F.col("_earlier") + F.col("_inside")) \
        .select(*rows.columns, name)
