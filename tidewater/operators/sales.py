"""Sales dashboard queries over the order export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.records import as_of_literal


def like_regex(pattern: str) -> str:
    """Java regex equal to SQL ``LIKE`` where ``%`` is any run, ``_`` one character and
    every other character, backslash included, stands for itself."""
    out = []
    literal = []
    for ch in pattern:
        if ch in "%_":
            if literal:
                out.append("\\Q" + "".join(literal).replace("\\E", "\\E\\\\E\\Q") + "\\E")
                literal = []
            out.append(".*" if ch == "%" else ".")
        else:
            literal.append(ch)
    if literal:
        out.append("\\Q" + "".join(literal).replace("\\E", "\\E\\\\E\\Q") + "\\E")
    return "(?s)^" + "".join(out) + "\\z"


def like(col: Column, pattern: str) -> Column:
    """``col LIKE pattern`` with no escape character; the pattern is bound as a literal value."""
    return col.rlike(like_regex(pattern))


def categories(orders: DataFrame) -> DataFrame:
    """Every distinct category, exactly as written, NULL included."""
    return orders.select("category").distinct()


def monthly_sales_by_category(orders: DataFrame, category_pattern: str = "%",
                              year_pattern: str = "%") -> DataFrame:
    """Monthly sales per category for orders whose category and four-digit year match.

    Sales are summed as they are, however many decimals they have.
    """
    ts = F.col("order_datetime")
    year_text = F.lpad(F.year(ts).cast("string"), 4, "0")
    kept = orders.where(like(F.col("category"), category_pattern) & like(year_text, year_pattern))
    return kept.groupBy(F.trunc(F.to_date(ts), "month").alias("month"), "category") \
        .agg(F.sum("sales").alias("sales_usd")) \
        .select("month", "sales_usd", "category") \
        .orderBy(F.col("sales_usd").desc_nulls_last(), "month", "category")


def positive_values(orders: DataFrame, as_of=None) -> DataFrame:
    """The documented example model: rows with a positive value, projected and stamped."""
    return orders.where(F.col("sales") > 0).select(
        F.col("order_id").alias("id"), F.col("item").alias("name"),
        F.col("sales").alias("value"), as_of_literal(as_of).alias("processed_at"))
