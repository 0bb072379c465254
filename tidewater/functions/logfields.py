"""Column expressions for log lines: RFC 3339 time, severity, component, trace ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 as the collector reads it: date, T, time, optional 1-9 digit fraction, Z or +hh:mm.
RFC3339 = ("^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})"
           "(?:\\.([0-9]{1,9}))?(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\\z")

# Level names (lower case) and the severity each maps to; anything else is INFO.
SEVERITY_OF_LEVEL = {
    "trace": "DEBUG", "debug": "DEBUG",
    "warning": "WARNING", "warn": "WARNING",
    "error": "ERROR", "exception": "ERROR",
    "critical": "CRITICAL", "fatal": "CRITICAL",
}

# Severity order used by minimum-level filters.
SEVERITY_ORDER = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]

# Loggers of the application package start with this name and a dot.
APP_LOGGER_PREFIX = "wfkit"

TRACE_ID = "trace_id=([A-Za-z0-9_]+)"


def rfc3339_instant(text: Column) -> Column:
    """UTC ``TIMESTAMP`` for RFC 3339 text (fraction truncated to microseconds), else NULL."""
    normalised = F.concat(
        F.regexp_extract(text, RFC3339, 1), F.lit(" "), F.regexp_extract(text, RFC3339, 2),
        F.lit("."), F.rpad(F.regexp_extract(text, RFC3339, 3).substr(1, 6), 6, "0"), F.lit("Z"))
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    # Spark's own parser stops at offsets of 18 hours, so the offset is subtracted here.
    zone = F.regexp_extract(text, RFC3339, 4)
    minutes = F.coalesce(zone.substr(2, 2).try_cast("int") * 60 + zone.substr(5, 2).try_cast("int"), F.lit(0))
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes).cast("long")
    return F.when(text.rlike(RFC3339), F.timestamp_micros(F.unix_micros(parsed) - ahead * 60_000_000))


def severity(level: Column) -> Column:
    """Severity from a level name, case-insensitively; unknown or NULL levels are INFO."""
    mapping = F.create_map(*[F.lit(x) for kv in SEVERITY_OF_LEVEL.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.lower(level)), F.lit("INFO"))


def component_from_logger(logger: Column, prefix: str = APP_LOGGER_PREFIX) -> Column:
    """Second dot-separated part of an application logger name, else NULL."""
    return F.when(logger.startswith(prefix + "."),
                  F.split_part(logger, F.lit("."), F.lit(2)))


def severity_rank(sev: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for i, name in enumerate(SEVERITY_ORDER)
                             for x in (name, i)])
    return F.try_element_at(mapping, sev)


def threshold_rank(threshold: str) -> int:
    """Rank of a threshold name in any case; any other text means INFO."""
    name = (threshold or "").upper()
    return SEVERITY_ORDER.index(name) if name in SEVERITY_ORDER else SEVERITY_ORDER.index("INFO")


def trace_id(line: Column) -> Column:
    """First ``trace_id=<word>`` run in the line, NULL when there is none."""
    return F.nullif(F.regexp_extract(line, TRACE_ID, 1), F.lit(""))


def whole_match(value: Column, pattern: str) -> Column:
    """Label regex matching against the whole value, as log selectors do."""
    return value.rlike(f"^(?:{pattern})\\z")


def time_bucket(ts: Column, seconds: int = 3600) -> Column:
    """Start of the UTC-epoch-aligned bucket of ``seconds`` holding ``ts``.

    Plain arithmetic on epoch microseconds, so it does not depend on the
    session time zone and stays inside generated code.
    """
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / (seconds * 1_000_000))
                              * (seconds * 1_000_000))
