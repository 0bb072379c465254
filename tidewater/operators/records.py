"""Record transforms: validity, timestamp and value normalisation, routing, de-duplication.

Landed records carry their truth in ``raw_json``.  The transform applies
these rules, stated in Python terms because that is where the records come
from:

* a record is dropped when ``is_valid`` is present and falsy (``false``,
  ``null``, ``0``, ``""``, ``[]``, ``{}``); an absent key keeps it;
* ``timestamp`` is re-emitted in canonical ``isoformat()`` form with its
  wall-clock ``date`` and ``hour`` (offset kept), or kept as sent;
* ``value`` is converted as ``float()`` does, capped at 100 (NaN is not
  capped) and bucketed into ``low``/``medium``/``high``/``very_high``; a value
  that does not convert becomes NULL with the original text in ``value_raw``
  and the category ``unknown``;
* every kept record is stamped with ``processed_at``.

All steps are narrow column expressions over one JSON parse per row, so the
whole transform is a single scan-filter-project stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import jsonfields as J
from tidewater.functions.isotime import with_python_isoformat
from tidewater.functions.pynumber import with_python_float
from tidewater.functions.staging import Scratch, computed_once

# Value buckets of the record workflow: below 20 low, below 50 medium, below 80 high.
VALUE_CAP = 100.0
LOW_BELOW, MEDIUM_BELOW, HIGH_BELOW = 20, 50, 80

TRANSFORMED_COLUMNS = ["id", "timestamp", "date", "hour", "value", "value_raw",
                       "was_capped", "value_category", "type", "processed_at"]


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """``processed_at`` stamp: a fixed instant (datetime or ISO text) when given, else the
    query's start time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def keep_rule(flag: Column) -> Column:
    """True when a record passes the ``is_valid`` rule: the key is absent or its value truthy."""
    return flag.isNull() | ~J.python_falsy(flag)


def with_record_fields(df: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """Parse each record's JSON once and add the derived record fields.

    Added columns (all prefixed ``_r_``): ``keep`` (passes the validity rule),
    ``id``, ``type``, ``ts_present``, ``ts_failed``, ``timestamp``, ``date``,
    ``hour``, ``value_present``, ``value_failed``, ``value``, ``value_raw``,
    ``was_capped``, ``value_category``.  Each step is one projection, so the
    JSON is parsed once and every field is extracted once per row.
    """
    c = Scratch("__rec_")

    def col(name: str) -> Column:
        return F.col(c(name))

    doc, keys = col("doc"), ("is_valid", "id", "timestamp", "value", "type")
    df = computed_once(df.withColumn(c("doc"), J.parse(F.col(json_col))), [c("doc")])
    # Records with repeated keys, NaN or very much text don't parse as a whole; their fields still do.
    loose = F.when(doc.isNull(), F.from_json(F.col(json_col), ", ".join(f"`{k}` variant" for k in keys)))
    df = df.withColumns({c(f"f_{k}"): F.coalesce(J.field(doc, k), loose[k]) for k in keys})
    df = df.withColumns({c(f"k_{k}"): J.kind(col(f"f_{k}")) for k in ("timestamp", "value")})
    ts, val = col("f_timestamp"), col("f_value")
    k_ts, k_val = col("k_timestamp"), col("k_value")
    df = df.withColumns({
        "_r_keep": keep_rule(col("f_is_valid")),
        "_r_id": J.as_integer(col("f_id")),
        "_r_type": J.as_plain_text(col("f_type")),
        c("ts_text"): F.when(k_ts == "STRING", F.try_variant_get(ts, "$", "string")),
        c("ts_other"): F.when((k_ts != "STRING") & (k_ts != "VOID"), F.to_json(ts)),
        c("val_text"): F.when(k_val == "STRING", F.try_variant_get(val, "$", "string")),
        c("val_other"): F.when(k_val == "BOOLEAN", F.when(F.try_variant_get(val, "$", "boolean"),
                                                        F.lit(1.0)).otherwise(F.lit(0.0)))
                         .when(J.is_number(val),
                               F.try_variant_get(val, "$", "string").try_cast("double")),
        c("val_json"): F.when((k_val != "STRING") & (k_val != "VOID"), F.to_json(val)),
        "_r_ts_present": ts.isNotNull(),
        "_r_value_present": val.isNotNull(),
    })
    df = with_python_isoformat(df, c("ts_text"), c("iso"))
    df = with_python_float(df, c("val_text"), c("val_str"))
    number = F.coalesce(col("val_other"), col("val_str"))
    df = df.withColumn(c("number"), number)
    number = col("number")
    present = F.col("_r_value_present")
    capped = number.isNotNull() & ~F.isnan(number) & (number > VALUE_CAP)
    value = F.when(capped, F.lit(VALUE_CAP)).otherwise(number)
    df = df.withColumns({
        "_r_ts_failed": F.col("_r_ts_present") & ~col("iso_ok"),
        "_r_timestamp": F.coalesce(col("iso_iso"), col("ts_text"), col("ts_other")),
        "_r_date": col("iso_date"),
        "_r_hour": col("iso_hour").cast("int"),
        "_r_value_failed": present & number.isNull(),
        "_r_value": value,
        "_r_value_raw": F.when(present & number.isNull(),
                               F.coalesce(col("val_text"), col("val_json"))),
        "_r_was_capped": F.when(capped, F.lit(True)),
        "_r_value_category": (F.when(~present, F.lit(None).cast("string"))
                              .when(number.isNull(), F.lit("unknown"))
                              .when(value < LOW_BELOW, F.lit("low"))
                              .when(value < MEDIUM_BELOW, F.lit("medium"))
                              .when(value < HIGH_BELOW, F.lit("high"))
                              .otherwise(F.lit("very_high"))),
    })
    return c.drop(df).drop(*[f"{c('iso')}_{x}" for x in ("ok", "iso", "date", "hour")])


def transformed_columns(as_of: Column) -> list[Column]:
    """The transformed record's columns, in output order, from ``with_record_fields``."""
    return [F.col(f"_r_{name}").alias(name) for name in TRANSFORMED_COLUMNS[:-1]] + \
        [as_of.alias("processed_at")]


def transform_records(df: DataFrame, as_of=None, json_col: str = "raw_json") -> DataFrame:
    """Drop invalid records and normalise the rest (one row per kept record, repeats kept)."""
    fields = with_record_fields(df.select(json_col), json_col)
    return fields.where(F.col("_r_keep")).select(*transformed_columns(as_of_literal(as_of)))


def record_checks(df: DataFrame, json_col: str = "raw_json", more: tuple[Column, ...] = ()) -> DataFrame:
    """The input rows with per-record flags for run statistics and quarantine.

    Adds ``_rec_id`` (JSON integer id), ``_keep`` (passes the validity rule),
    ``_ts_failed`` and ``_value_failed`` (key present but not converted) and
    ``_date`` (parsed wall-clock date).  ``more`` adds columns made from
    ``with_record_fields``, so that the JSON is parsed once for both.
    """
    fields = with_record_fields(df, json_col)
    return fields.select(*df.columns,
                         F.col("_r_id").alias("_rec_id"), F.col("_r_keep").alias("_keep"),
                         F.col("_r_ts_failed").alias("_ts_failed"),
                         F.col("_r_value_failed").alias("_value_failed"),
                         F.col("_r_date").alias("_date"), *more)


def run_stats(checks: DataFrame, *group_by: str) -> DataFrame:
    """Records in and out, invalid records skipped, and parse failures among kept records."""
    keep = F.col("_keep")
    out = checks.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(keep).alias("records_out"),
        F.count_if(~keep).alias("skipped_invalid"),
        F.count_if(keep & F.col("_ts_failed")).alias("timestamp_failures"),
        F.count_if(keep & F.col("_value_failed")).alias("value_failures"))
    return out


QUARANTINE_REASONS = ("missing_id", "invalid", "bad_timestamp", "bad_value")


def quarantine_reason(checks: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check in order, NULL for clean records."""
    reason = (F.when(F.col("_rec_id").isNull(), F.lit("missing_id"))
              .when(~F.col("_keep"), F.lit("invalid"))
              .when(F.col("_ts_failed"), F.lit("bad_timestamp"))
              .when(F.col("_value_failed"), F.lit("bad_value")))
    return checks.withColumn("reason", reason)


def type_counts(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Total, type1, type2 and other counts in one aggregate; NULL type counts as other."""
    t = F.col(type_col)
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t == "type1").alias("type1_count"),
        F.count_if(t == "type2").alias("type2_count"),
        F.count_if(t.isNull() | ~t.isin("type1", "type2")).alias("other_count"),
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column (NULLs equal each other).

    Map and variant columns cannot be compared by Spark, so those rows are
    compared on a canonical JSON rendering while the original values are kept.
    """
    awkward = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.MapType, T.VariantType))]
    if not awkward:
        return df.dropDuplicates()
    keyed = df.withColumns({f"_key_{c}": F.to_json(F.col(c)) for c in awkward})
    keys = [c for c in df.columns if c not in awkward] + [f"_key_{c}" for c in awkward]
    return keyed.dropDuplicates(keys).drop(*[f"_key_{c}" for c in awkward])


def route_by_type(df: DataFrame, routes: dict[str, str], type_col: str) -> DataFrame:
    """Tag each record with the output table of its exact type; other types are discarded."""
    rtype = F.col(type_col)
    target = F.lit(None).cast("string")
    for type_value, table in reversed(list(routes.items())):
        target = F.when(rtype == type_value, F.lit(table)).otherwise(target)
    return df.withColumn("output_table", target).where(F.col("output_table").isNotNull())


def latest_versions(batches: DataFrame) -> DataFrame:
    """One row per non-NULL id: the version with the latest ``ingested_at``, then the
    greatest ``raw_json`` (then the greatest source and batch ids).

    A maximum is order-free, so merging batches one by one or all at once gives
    the same table, and partial aggregation keeps one candidate per id in each
    task before the shuffle.
    """
    ranked = F.struct("ingested_at", "raw_json", "source_id", "batch_id")
    return batches.where(F.col("id").isNotNull()).groupBy("id") \
        .agg(F.max(ranked).alias("_v")) \
        .select("id", "_v.raw_json", "_v.source_id", "_v.batch_id", "_v.ingested_at")
