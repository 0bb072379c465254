"""Python ``float()`` conversion rules as native Spark column expressions.

Records arrive with values as JSON numbers, booleans or text.  The record
transform must convert them exactly as Python's ``float()`` does, which differs
from Spark's string cast in both directions: Python accepts ``1_000``, Unicode
digits and Unicode blanks and rejects ``12d``, ``12f`` and hex floats, which
Spark's cast accepts.  The rules below are applied with ``translate``, anchored
regular expressions and a final cast of a canonical ASCII string, so the whole
conversion stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python strips these ASCII characters around a number (C ``isspace``).
_ASCII_BLANKS = "[ \\t\\n\\x0B\\f\\r]"

# Digits with optional single underscores between them, as Python's float grammar allows.
_DIGITS = "[0-9](?:_?[0-9])*"
_DECIMAL_RE = (f"^[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})"
               f"(?:[eE][+-]?{_DIGITS})?\\z")
_SPECIAL_RE = "(?i)^[+-]?(?:inf|infinity|nan)\\z"


@lru_cache(maxsize=1)
def unicode_number_maps() -> tuple[str, str, str]:
    """Non-ASCII blanks, and non-ASCII decimal digits with their ASCII values.

    Built from the running interpreter's Unicode database by rule rather than
    written out: Python maps every non-ASCII ``isspace`` character to a blank
    and every character with a decimal digit value to that digit before
    parsing.  Surrogates are skipped because they cannot occur in Spark strings.
    """
    blanks, digits, values = [], [], []
    for cp in range(128, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if ch.isspace():
            blanks.append(ch)
        elif ch.isdecimal():
            digits.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(blanks), "".join(digits), "".join(values)


def with_python_float(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: ``float(text)`` for a string column, NULL where Python raises ``ValueError``."""
    blanks, digits, values = unicode_number_maps()
    core = f"__{out}_core"
    ascii_text = F.translate(F.col(text_col), blanks + digits, " " * len(blanks) + values)
    df = df.withColumn(core, F.regexp_replace(ascii_text, f"^{_ASCII_BLANKS}+|{_ASCII_BLANKS}+\\z", ""))
    text = F.col(core)
    lowered = F.lower(text)
    special = (F.when(lowered.endswith("nan"), F.lit(float("nan")))
               .when(lowered.startswith("-"), F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    value = (F.when(text.rlike(_DECIMAL_RE), F.regexp_replace(text, "_", "").cast("double"))
             .when(text.rlike(_SPECIAL_RE), special))
    return df.withColumn(out, value).drop(core)


def decimal_text_to_double(text: Column) -> Column:
    """Strict ASCII decimal or exponent number (after trimming blanks) as a double, else NULL.

    This is the SQL-style cast used by the staging model: no ``inf``, ``nan``,
    underscores, hex or booleans.
    """
    core = F.regexp_replace(text, f"^{_ASCII_BLANKS}+|{_ASCII_BLANKS}+\\z", "")
    pattern = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
    return F.when(core.rlike(pattern), core.cast("double"))
