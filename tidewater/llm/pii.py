"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Everything is a Spark expression.  A pattern's matches and the text between
them are taken in two scans; positions follow from their lengths, and the text
right before and after a match gives its context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.native import let, totals_before
from tidewater.sources.tables import read_table

#: Characters on each side of a match that are searched for context words.
CONTEXT = 40
#: What a context word adds to a span's score.
CONTEXT_SCORE = 0.3
#: The score from which spans of the further kinds are kept.
KEEP_FROM = 0.6
SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def always(match: Column) -> Column:
    return F.lit(True)


def octets(match: Column) -> Column:
    return match.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$")


def luhn(match: Column) -> Column:
    return F.length(digits(match)).between(13, 19) & F.call_function("luhn_check", digits(match))


def dialled(match: Column) -> Column:
    return F.length(digits(match)).between(9, 15)


def mod_97(match: Column) -> Column:
    """The bank account check: country and check digits go last, letters count as 10 to 35."""
    number = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(number, 5, 64), F.substring(number, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest)
                       .when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
                       .otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


def issued(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans and ``confirm`` accepts a match; a word of
    ``near`` close to the match raises ``score``.  Possessive quantifiers and
    look-behinds keep matching linear in the length of the text.
    """
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str


LOCAL = r"[A-Za-z0-9._%+-]"
#: Countries by the length of their bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def grouped(length: int, countries: str) -> str:
    """Account numbers of one length in groups of four; the length tells them from words in capitals that follow."""
    groups, rest = divmod(length - 4, 4)
    last = f" [A-Z0-9]{{{rest}}}" if rest else ""
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{groups}}}{last}"


#: Kinds whose confirmed spans are always kept, in the order of the report.
BASE_KINDS = [
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", always, 0.7,
         r"mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", octets, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9])++", luhn, 0.7, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", dialled, 0.7, r"phone|\btel\b|call|mobile|fax"),
]
#: Further kinds, kept when checksum and context give a high enough score.
MORE_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:[A-Z0-9]{15,34}+|"
         + "|".join(grouped(*entry) for entry in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])", mod_97, 0.7,
         r"iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", issued, 0.4,
         r"\bssn\b|social security|taxpayer"),
]


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind as an array of (kind, start, end, score), by start.

    Offsets count code points and the end is exclusive.  Matches don't overlap;
    a match that isn't confirmed is dropped and its text isn't searched again.
    """
    def described(z: Column) -> Column:
        start = z["at"] + F.length(z["gap"])
        context = F.concat(F.right(z["gap"], F.lit(CONTEXT)), F.lit(" "), F.left(z["next"], F.lit(CONTEXT)))
        raised = F.lit(kind.score) + F.when(F.lower(context).rlike(kind.near), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                        (start + F.length(z["match"])).alias("end"), raised.alias("score"))

    def placed(found: Column) -> Column:
        matches, gaps = found["matches"], found["gaps"]
        before = F.slice(gaps, F.lit(1), F.size(matches))
        lengths = F.zip_with(matches, before, lambda m, g: (F.length(m) + F.length(g)).cast("long"))
        zipped = F.arrays_zip(matches.alias("match"), totals_before(lengths).alias("at"), before.alias("gap"),
                              F.slice(gaps, F.lit(2), F.size(matches)).alias("next"))
        return F.transform(F.filter(zipped, lambda z: kind.confirm(z["match"])), described)

    pattern = F.lit(kind.pattern)
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
                     F.split(text, pattern, -1).alias("gaps"))
    return let(found, lambda f: F.when(F.size(f["matches"]) > 0, placed(f)).otherwise(F.array().cast(SPANS)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``more_spans``: arrays of (kind, start, end, score) by kind, then start.

    A NULL or empty text has no spans.  Columns already called so are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    more = F.concat(*[spans_of(whole, kind) for kind in MORE_KINDS])
    return docs.withColumns({
        "base_spans": F.concat(*[spans_of(whole, kind) for kind in BASE_KINDS]),
        "more_spans": F.filter(more, lambda s: s["score"] >= KEEP_FROM),
    })


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["parts"]).otherwise(
                F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))))
            .alias("parts"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, start, step, lambda done: F.concat(
            F.array_join(done["parts"], ""),
            F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind; all columns stay, and a NULL text stays NULL."""
    found = find_personal_data(docs, text)
    hidden = masked(F.col(text), F.concat("base_spans", "more_spans"))
    return found.withColumn(text, hidden).select(*docs.columns)


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the base kinds' spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # The arrays are made below this projection and only read here.
    return found.select("doc_id", *[number(kind.name) for kind in BASE_KINDS],
                        F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"),
                        written(F.concat("base_spans", "more_spans")).alias("spans"))
