"""Helpers for building long column derivations as a chain of projections.

A derivation whose intermediate values are used several times (a parsed
string, a separator position) must not be written as one nested Column
expression: every reuse would copy the whole sub-tree, and the plan grows
exponentially.  Instead each step becomes one ``withColumns`` projection that
refers to earlier steps by name; Catalyst keeps expensive expressions that are
referenced more than once in their own projection, so each is evaluated once
per row inside the same whole-stage code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_steps(df: DataFrame, steps: Iterable[dict[str, Column]]) -> DataFrame:
    for step in steps:
        df = df.withColumns(step)
    return df


def computed_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` computed before any later filter looks at them.

    Spark moves a filter below the projection that computes its column and copies
    the computation into it.  Passing the columns through a one-row ``inline``
    stops that, so a filter on a parsed field doesn't parse again.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns)))).select(*df.columns)


class Scratch:
    """Names temporary columns under one prefix and drops them afterwards."""

    def __init__(self, prefix: str):
        self.prefix = prefix
        self.names: list[str] = []

    def __call__(self, name: str) -> str:
        full = f"{self.prefix}{name}"
        if full not in self.names:
            self.names.append(full)
        return full

    def drop(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.names)
