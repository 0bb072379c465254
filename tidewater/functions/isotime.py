"""ISO 8601 timestamp parsing with Python 3.13 ``datetime.fromisoformat`` rules.

The record transform normalises timestamp text with Python's rules: parse
with ``fromisoformat`` (after reading ``Z`` as ``+00:00``), then re-emit
``isoformat()`` and take the wall-clock date and hour, keeping any offset
instead of converting it.  Spark's own string-to-timestamp cast accepts
and rejects different inputs (``2024``, ``2024-1-5`` and leading blanks are
accepted, ``20240115T103000`` and ISO weeks rejected) and converts offsets, so
the grammar is rebuilt here from anchored regular expressions and field
arithmetic.  Everything is a native column expression, applied as a short
chain of projections (see ``staging``).

Grammar accepted (as Python 3.13 does):

* date: ``YYYY-MM-DD``, ``YYYYMMDD``, ``YYYY-Www``, ``YYYY-Www-D``, ``YYYYWww``,
  ``YYYYWwwD``; year 1-9999, a real calendar day or ISO week;
* then optionally any single separator character and a time:
  ``HH[:MM[:SS]]`` or ``HH[MM[SS]]``, with a fraction after ``.`` or ``,``
  (the compact form may glue it to the seconds), truncated to microseconds;
* then optionally an offset ``+``/``-`` with the same time grammar, strictly
  within 24 hours.

The separator's position follows Python's rule, which looks at characters
5, 6, 9 and 11 and, for compact week dates, at the parity of a digit run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.staging import Scratch, apply_steps

_REST = 1 << 30  # "to the end of the string" for substr

# Time grammar of Python 3.13's parser.  A clock is HH, HH:MM or HH:MM:SS, or the
# compact HH, HHMM, HHMMSS; a fraction follows after "." or "," (after ":" too once
# the seconds are read, and glued to compact seconds when at least two digits follow).
_FRACTION = "[0-9]+"
_SEPARATED_TIME = (f"^[0-9]{{2}}(?::[0-9]{{2}}(?::[0-9]{{2}}(?:[.,:]{_FRACTION})?"
                   f"|[.,]{_FRACTION})?)?\\z")
_COMPACT_TIME = (f"^[0-9]{{2}}(?:[.,]{_FRACTION}|[0-9]{{2}}(?:[.,]{_FRACTION}"
                 f"|[0-9]{{2}}(?:[.,]{_FRACTION}|[0-9]{{2,}})?)?)?\\z")
# Before an offset the parser also ignores one ASCII character after a complete
# component, and anything after a fraction of six or more digits.
_TRAILING_CHAR = ("^[0-9]{2}(?::[0-9]{2}(?::[0-9]{2})?)?[\\x00-\\x7F]\\z"
                  "|^[0-9]{2}(?:[0-9]{2}(?:[0-9]{2})?)?[\\x00-\\x7F]\\z")
_TRAILING_JUNK = ("^[0-9]{2}(?::[0-9]{2}(?::[0-9]{2}[.,:]|[.,])|[.,]"
                  "|[0-9]{2}(?:[.,]|[0-9]{2}[.,]?))[0-9]{6}[0-9]*[^0-9].*\\z")
_YMD_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z|^[0-9]{8}\\z"
_WEEK_DATE = "^[0-9]{4}(?:-W[0-9]{2}(?:-[0-9])?|W[0-9]{2}[0-9]?)\\z"


def _rest(s: Column, start) -> Column:
    start = start if isinstance(start, Column) else F.lit(start)
    return s.substr(start, F.lit(_REST))


def _two_digits(digits: Column, pos: int) -> Column:
    piece = digits.substr(pos, 2)
    return F.when(piece == "", F.lit(0)).otherwise(piece.try_cast("int"))


def _pad(number: Column, width: int) -> Column:
    """Non-negative integer as zero-padded decimal text."""
    return F.lpad(number.cast("long").cast("string"), width, "0")


def _micros(fraction: Column) -> Column:
    return F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(fraction.substr(1, 6), 6, "0").try_cast("int"))


def _clock_steps(c, text: Column, tag: str, before_offset: Column | None) -> list[dict[str, Column]]:
    """Steps parsing a clock from ``text`` into ``tag`` fields (hour, minute, second, micros).

    ``before_offset`` marks clocks followed by an offset, which also accept the
    trailing forms; ``None`` means the exact grammar only (offsets themselves).
    """
    def col(name: str) -> Column:
        return F.col(c(f"{tag}_{name}"))

    exact = text.rlike(_SEPARATED_TIME) | text.rlike(_COMPACT_TIME)
    trailing = text.rlike(_TRAILING_CHAR) | text.rlike(_TRAILING_JUNK)
    valid = exact if before_offset is None else exact | (before_offset & trailing)
    separated = text.substr(3, 1) == ":"
    minute = F.when(separated, text.substr(4, 2)).otherwise(text.substr(3, 2))
    second = F.when(separated, F.when(text.substr(6, 1) == ":", text.substr(7, 2))) \
        .otherwise(text.substr(5, 2))
    has_minute, has_second = col("has_m"), col("has_s")
    read = (F.when(has_second, F.when(separated, 8).otherwise(6))
            .when(has_minute, F.when(separated, 5).otherwise(4)).otherwise(2))
    rest = col("rest")
    return [
        {c(f"{tag}_valid"): valid,
         c(f"{tag}_has_m"): minute.rlike("^[0-9]{2}\\z"),
         c(f"{tag}_m_text"): minute, c(f"{tag}_s_text"): second},
        {c(f"{tag}_has_s"): has_minute & col("s_text").rlike("^[0-9]{2}\\z")},
        {c(f"{tag}_rest"): _rest(text, read + 1)},
        {c(f"{tag}_h"): _two_digits(text, 1),
         c(f"{tag}_m"): F.when(has_minute, col("m_text").try_cast("int")).otherwise(F.lit(0)),
         c(f"{tag}_s"): F.when(has_second, col("s_text").try_cast("int")).otherwise(F.lit(0)),
         c(f"{tag}_us"): _micros(F.when(F.length(rest) >= 2,
                                        F.regexp_extract(rest, "^[.,:]?([0-9]+)", 1))
                                 .otherwise(F.lit("")))},
    ]


# The form most timestamps take: YYYY-MM-DDTHH:MM:SS, up to six fraction digits,
# optionally Z or +hh:mm.  Its fields sit at fixed positions.
_COMMON = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
           "(?:\\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?\\z")


def with_python_isoformat(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Parse ``text_col`` as Python's ``fromisoformat`` (``Z`` read as ``+00:00``).

    Adds ``{out}_ok`` (parsed), ``{out}_iso`` (canonical ``isoformat()`` text,
    NULL when parsing failed), ``{out}_date`` (wall-clock date) and
    ``{out}_hour`` (wall-clock hour).

    Text in the common form is read from fixed positions with one regular
    expression; only the remaining rows go through the full grammar (which
    receives NULL for the common rows and so costs them nothing).
    """
    c = Scratch(f"__{out}_fast_")

    def col(name: str) -> Column:
        return F.col(c(name))

    text = F.col(text_col)
    df = df.withColumn(c("common"), F.coalesce(text.rlike(_COMMON), F.lit(False)))
    common = col("common")
    df = df.withColumn(c("other"), F.when(~common, text))
    df = _general_isoformat(df, c("other"), c("general"))

    def num(start: int, length: int) -> Column:
        return text.substr(start, length).try_cast("int")

    fraction = F.regexp_extract(text, "\\.([0-9]{1,6})", 1)
    zone = F.regexp_extract(text, "(Z|[+-][0-9]{2}:[0-9]{2})\\z", 1)
    df = df.withColumns({
        c("y"): num(1, 4), c("mo"): num(6, 2), c("d"): num(9, 2), c("h"): num(12, 2),
        c("mi"): num(15, 2), c("s"): num(18, 2), c("us"): _micros(fraction),
        c("zone"): zone,
    })
    zone_text = col("zone")
    zone_seconds = F.when(zone_text == "Z", F.lit(0)).otherwise(
        zone_text.substr(2, 2).try_cast("int") * 3600 + zone_text.substr(5, 2).try_cast("int") * 60)
    df = df.withColumns({
        c("day"): F.when(common & (col("y") >= 1), F.to_date(F.call_function(
            "try_make_timestamp_ntz", col("y"), col("mo"), col("d"), F.lit(0), F.lit(0),
            F.lit(0)))),
        c("zone_s"): F.when(zone_text != "", zone_seconds),
    })
    day, zone_s = col("day"), col("zone_s")
    fast_ok = common & day.isNotNull() & (col("h") <= 23) & (col("mi") <= 59) & \
        (col("s") <= 59) & F.coalesce(zone_s < 86_400, F.lit(True))
    df = df.withColumn(c("ok"), F.coalesce(fast_ok, F.lit(False)))
    negative = zone_text.startswith("-") & (zone_s != 0)
    zone_iso = F.when(zone_text == "", F.lit("")).otherwise(F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("+")),
        _pad(F.floor(zone_s / 3600), 2), F.lit(":"), _pad(F.floor((zone_s % 3600) / 60), 2)))
    fast_iso = F.concat(day.cast("string"), F.lit("T"), text.substr(12, 8),
                        F.when(col("us") != 0, F.concat(F.lit("."), _pad(col("us"), 6)))
                        .otherwise(F.lit("")), zone_iso)
    ok = col("ok")
    general = c("general")
    df = df.withColumns({
        f"{out}_ok": F.when(common, ok).otherwise(F.col(f"{general}_ok")),
        f"{out}_iso": F.when(common, F.when(ok, fast_iso)).otherwise(F.col(f"{general}_iso")),
        f"{out}_date": F.when(common, F.when(ok, day)).otherwise(F.col(f"{general}_date")),
        f"{out}_hour": F.when(common, F.when(ok, col("h"))).otherwise(F.col(f"{general}_hour")),
    })
    return c.drop(df).drop(*[f"{general}_{x}" for x in ("ok", "iso", "date", "hour")])


def _general_isoformat(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """The full grammar; adds ``{out}_ok``, ``{out}_iso``, ``{out}_date``, ``{out}_hour``."""
    c = Scratch(f"__{out}_")

    def col(name: str) -> Column:
        return F.col(c(name))

    s, n, sep = col("s"), col("n"), col("sep")
    c5, c6, c9, c11 = s.substr(5, 1), s.substr(6, 1), s.substr(9, 1), s.substr(11, 1)
    run_end = col("run_end")
    dashed_week = (F.when(n < 8, -1)
                   .when((n > 8) & (c9 == "-"),
                         F.when(n == 9, -1).when((n > 10) & c11.rlike("^[0-9]\\z"), 8).otherwise(10))
                   .otherwise(8))
    compact_week = F.when(run_end < 9, run_end).when(run_end % 2 == 0, 7).otherwise(8)
    time_text, clock_text, zone_text = col("time"), col("clock"), col("zone")
    date_text, ddig = col("date_text"), col("ddig")
    year, week, weekday, jan4 = col("year"), col("week"), col("weekday"), col("jan4")
    week_ok = ((((week >= 1) & (week <= 52))
                | ((week == 53) & (F.weekofyear(F.make_date(year, F.lit(12), F.lit(28))) == 53)))
               & (weekday >= 1) & (weekday <= 7))
    zone_us = col("zone_us")
    has_time = col("has_time")
    day = col("day")
    steps = [
        {c("s"): F.replace(F.col(text_col), F.lit("Z"), F.lit("+00:00"))},
        {c("n"): F.char_length(s),
         c("run_end"): 7 + F.length(F.regexp_extract(_rest(s, 8), "^[0-9]*", 0))},
        {c("sep"): (F.when(n == 7, 7)
                    .when(c5 == "-", F.when(c6 == "W", dashed_week).otherwise(10))
                    .when(c5 == "W", compact_week)
                    .otherwise(8))},
        {c("date_text"): s.substr(F.lit(1), sep), c("has_time"): n > sep,
         c("time"): _rest(s, sep + 2)},
        {c("clock"): F.regexp_extract(time_text, "^([^+-]*)", 1),
         c("ddig"): F.regexp_replace(date_text, "[^0-9]", "")},
        {c("zone"): _rest(time_text, F.length(clock_text) + 1),
         c("year"): ddig.substr(1, 4).try_cast("int"),
         c("week"): ddig.substr(5, 2).try_cast("int"),
         c("weekday"): F.when(F.length(ddig) == 7, ddig.substr(7, 1).try_cast("int"))
                        .otherwise(F.lit(1)),
         c("ymd_form"): date_text.rlike(_YMD_DATE),
         c("week_form"): date_text.rlike(_WEEK_DATE)},
        *_clock_steps(c, clock_text, "c", zone_text != ""),
        *_clock_steps(c, _rest(zone_text, 2), "z", None),
        {c("jan4"): F.when(col("week_form") & (year >= 1), F.make_date(year, F.lit(1), F.lit(4))),
         # An offset of zero whole seconds is UTC: Python drops its microseconds.
         c("zone_us"): F.when(col("z_h") * 3600 + col("z_m") * 60 + col("z_s") == 0, F.lit(0))
                        .otherwise((col("z_h") * 3600 + col("z_m") * 60 + col("z_s"))
                                   .cast("long") * 1_000_000 + col("z_us"))},
        {c("day"): (F.when(col("ymd_form") & (year >= 1), F.to_date(F.call_function(
                        "try_make_timestamp_ntz", year, ddig.substr(5, 2).try_cast("int"),
                        ddig.substr(7, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))))
                    .when(col("week_form") & (year >= 1) & week_ok,
                          F.date_add(F.date_sub(jan4, F.weekday(jan4)),
                                     (week - 1) * 7 + weekday - 1))),
         c("time_ok"): (~has_time) | (
             col("c_valid") & (col("c_h") <= 23) & (col("c_m") <= 59) & (col("c_s") <= 59)
             & ((zone_text == "") | (col("z_valid") & (zone_us < 86_400_000_000))))},
        {c("ok"): F.coalesce((sep >= 0) & day.isNotNull() & col("time_ok"), F.lit(False))},
    ]
    df = apply_steps(df, steps)
    ok = col("ok")
    h = F.when(has_time, col("c_h")).otherwise(F.lit(0))
    m = F.when(has_time, col("c_m")).otherwise(F.lit(0))
    sec = F.when(has_time, col("c_s")).otherwise(F.lit(0))
    us = F.when(has_time, col("c_us")).otherwise(F.lit(0))
    z_sec = zone_us % 60_000_000
    zone_iso = F.when(has_time & (zone_text != ""), F.concat(
        F.when(zone_text.startswith("-") & (zone_us != 0), F.lit("-")).otherwise(F.lit("+")),
        _pad(F.floor(zone_us / 3_600_000_000), 2), F.lit(":"),
        _pad(F.floor((zone_us % 3_600_000_000) / 60_000_000), 2),
        F.when(z_sec != 0, F.concat(F.lit(":"), _pad(F.floor(z_sec / 1_000_000), 2)))
        .otherwise(F.lit("")),
        F.when(zone_us % 1_000_000 != 0, F.concat(F.lit("."), _pad(zone_us % 1_000_000, 6)))
        .otherwise(F.lit("")),
    )).otherwise(F.lit(""))
    iso = F.concat(day.cast("string"), F.lit("T"), _pad(h, 2), F.lit(":"), _pad(m, 2), F.lit(":"),
                   _pad(sec, 2),
                   F.when(us != 0, F.concat(F.lit("."), _pad(us, 6))).otherwise(F.lit("")),
                   zone_iso)
    df = df.withColumns({
        f"{out}_ok": ok,
        f"{out}_iso": F.when(ok, iso),
        f"{out}_date": F.when(ok, day),
        f"{out}_hour": F.when(ok, h),
    })
    return c.drop(df)


def sql_timestamp(text: Column) -> Column:
    """Strict SQL-style cast of text to a wall-clock ``TIMESTAMP_NTZ``; NULL otherwise.

    Accepts exactly ``YYYY-MM-DD`` optionally followed by ``T`` or one blank and
    ``hh:mm``, ``hh:mm:ss`` or ``hh:mm:ss.fraction`` (truncated to microseconds),
    optionally ending in ``Z`` or an offset ``+hh:mm``/``+hhmm`` that is ignored.
    Anything else, surrounding blanks included, is NULL; year 0 is not a real year.
    """
    pattern = ("^([0-9]{4})-([0-9]{2})-([0-9]{2})"
               "(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\\.([0-9]+))?)?)?"
               "(?:Z|[+-][0-9]{2}:?[0-9]{2})?\\z")
    # One extraction of all fields, split on a separator that cannot occur in them.
    fields = F.split(F.regexp_replace(text, pattern, "$1|$2|$3|$4|$5|$6|$7"), "\\|")

    def num(i: int) -> Column:
        g = fields.getItem(i)
        return F.when(g == "", F.lit(0)).otherwise(g.try_cast("int"))

    micros = _micros(fields.getItem(6))
    seconds = ((num(5) * 1_000_000 + micros).cast("decimal(16,0)") / F.lit(1_000_000))
    stamp = F.call_function("try_make_timestamp_ntz", num(0), num(1), num(2), num(3), num(4),
                            seconds.cast("decimal(16,6)"))
    ok = text.rlike(pattern) & (num(0) >= 1) & (num(3) <= 23) & (num(4) <= 59) & (num(5) <= 59)
    return F.when(ok, stamp)
