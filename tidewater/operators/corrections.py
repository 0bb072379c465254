"""What corrections did: fields they changed, days they restated, quarantined records they fixed.

``field_changes`` and ``restatements`` read the versions that ``operators.history`` derives.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timeparts import utc_date
from tidewater.operators import records

FIELD_CHANGES = "array<struct<field:string,change:string,old_value:string,new_value:string>>"


def read_object(text: str) -> dict | None:
    """The JSON object in ``text`` with exact numbers; None if it is none or repeats a key within one object."""
    def unique(pairs: list) -> dict:
        found = dict(pairs)
        if len(found) < len(pairs):
            raise ValueError("repeated key")
        return found

    def refuse(name: str):
        raise ValueError(name)

    try:
        value = json.loads(text, object_pairs_hook=unique, parse_int=Decimal, parse_float=Decimal, parse_constant=refuse)
    except (ValueError, ArithmeticError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def same(a, b) -> bool:
    """Equal as JSON: 1 is 1.0 but neither \"1\" nor true."""
    if type(a) is not type(b):
        return False
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(same(v, b[k]) for k, v in a.items())
    if isinstance(a, list):
        return len(a) == len(b) and all(map(same, a, b))
    return a == b


def json_text(value) -> str:
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(json_text, value)) + "]"
    return json.dumps(value)


def changed_fields(old_text: str, new_text: str) -> list[tuple]:
    """``field, change, old_value, new_value`` of every top-level key whose value differs."""
    old, new = read_object(old_text), read_object(new_text)
    found = []
    for key in {**old, **new}:
        change = "added" if key not in old else "removed" if key not in new else "changed"
        if change != "changed" or not same(old[key], new[key]):
            # A lone half of a surrogate pair can't be stored as UTF-8.
            found.append((key.encode("utf-8", "replace").decode(), change,
                          json_text(old[key]) if key in old else None, json_text(new[key]) if key in new else None))
    return found


def field_changes(versions: DataFrame) -> DataFrame:
    """Per ``id``, ``version`` and ``field``: how a correction changed it, with its old and new value as JSON.

    A version that is no JSON object gives one row, ``unreadable``, and the next
    one is compared with the version before it.
    """
    @F.pandas_udf("boolean")
    def is_object(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: read_object(text) is not None)

    @F.pandas_udf(FIELD_CHANGES)
    def changes(old: pd.Series, new: pd.Series) -> pd.Series:
        # Versions without a previous one have nothing to compare.
        return pd.Series([changed_fields(a, b) if a is not None else [] for a, b in zip(old, new)], dtype=object)

    known = versions.select("id", "version", "raw_json", is_object("raw_json").alias("readable"))
    earlier = Window.partitionBy("id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("readable"), F.col("raw_json")), ignorenulls=True).over(earlier)
    # Only versions that correct an earlier one, or can't be read, go on.
    corrected = known.withColumn("before", before).where(~F.col("readable") | F.col("before").isNotNull())
    unreadable = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("unreadable").alias("change"),
                                  F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value")))
    compared = changes(F.when(F.col("readable"), F.col("before")), F.col("raw_json"))
    return corrected.select("id", "version", F.inline(F.when(F.col("readable"), compared).otherwise(unreadable)))


def restatements(versions: DataFrame) -> DataFrame:
    """Per ``date`` and ``reported_on``: a day's figures at the end of each UTC day on which its versions changed.

    Versions with the same date, first and last day are summed up first, so what
    is joined grows with the calendar and not with the records.
    """
    value = F.col("_r_value")
    spans = records.with_record_fields(versions.select("raw_json", "valid_from", "valid_to")).where("_r_keep") \
        .groupBy(F.col("_r_date").alias("date"), utc_date(F.col("valid_from")).alias("first"), utc_date(F.col("valid_to")).alias("end")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("n_values"), F.sum(value).alias("total"),
             F.min(value).alias("least"), F.max(value).alias("most")) \
        .where("end IS NULL OR end > first")
    days = spans.select("date", F.explode(F.array("first", "end")).alias("reported_on")).where("reported_on IS NOT NULL").distinct()
    counting = F.col("d.date").eqNullSafe(F.col("s.date")) & (F.col("first") <= F.col("reported_on")) \
        & (F.col("end").isNull() | (F.col("end") > F.col("reported_on")))
    return days.alias("d").join(spans.alias("s"), counting, "left").groupBy("d.date", "reported_on").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("record_count"),
        F.when(F.sum("n_values") > 0, F.sum("total") / F.sum("n_values")).alias("average_value"),
        F.min("least").alias("min_value"), F.max("most").alias("max_value"))


def quarantine_backlog(deliveries: DataFrame) -> DataFrame:
    """Per ``id`` that ever failed: its failures, the last reason, when it failed, and when it was fixed (NULL: still open).

    ``deliveries`` has ``id``, ``ingested_at``, ``raw_json`` and ``reason``, NULL
    for clean ones.  It is read twice, so it should be a stored table.
    """
    arrival = F.struct("ingested_at", "raw_json")
    failed = deliveries.where("id IS NOT NULL AND reason IS NOT NULL").groupBy("id").agg(
        F.count(F.lit(1)).alias("failures"), F.max_by("reason", arrival).alias("reason"),
        F.min("ingested_at").alias("first_failed_at"), F.max(arrival).alias("last"))
    clean = deliveries.where("id IS NOT NULL AND reason IS NULL").select("id", arrival.alias("arrival"))
    fixed = clean.join(failed.select("id", "last"), "id").where("arrival > last") \
        .groupBy("id").agg(F.min("arrival.ingested_at").alias("fixed_at"))
    return failed.join(fixed, "id", "left").select(
        "id", "failures", "reason", "first_failed_at", F.col("last.ingested_at").alias("last_failed_at"), "fixed_at")
