"""JSON field access with Python's view of presence, type and truthiness.

Records are JSON objects whose keys vary: a key may be absent, present with a
JSON null, or present with a value of any type.  Parsing once to ``VARIANT``
keeps all three states apart (``try_variant_get`` gives SQL NULL for an
absent key and a variant null for a JSON null), and ``schema_of_variant``
tells the JSON type without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """``VARIANT`` for JSON text; NULL for malformed text, bare NaN or repeated keys."""
    return F.try_parse_json(text)


def field(doc: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(doc, f"$.{key}", "variant")


def kind(value: Column) -> Column:
    """JSON type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(value)


def is_null(value: Column) -> Column:
    """True for a JSON null (present key), false otherwise."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def as_integer(value: Column) -> Column:
    """The value when it is a JSON integer that fits BIGINT, else NULL."""
    return F.when(kind(value).isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))


def as_text(value: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_plain_text(value: Column) -> Column:
    """A string value as itself, any other non-null value as its JSON text."""
    return (F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
            .when(~is_null(value), F.to_json(value)))


def python_falsy(value: Column) -> Column:
    """Python truthiness of a present value: false, null, 0, "", [] and {} are falsy."""
    k = kind(value)
    number_text = F.try_variant_get(value, "$", "string")
    return (F.when(k == "VOID", F.lit(True))
            .when(k == "BOOLEAN", ~F.try_variant_get(value, "$", "boolean"))
            .when(is_number(value), number_text.try_cast("double") == 0)
            .when(k == "STRING", number_text == "")
            .when(k.startswith("ARRAY"), F.to_json(value) == "[]")
            .when(k.startswith("OBJECT"), F.to_json(value) == "{}")
            .otherwise(F.lit(False)))
