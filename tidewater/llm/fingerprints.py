"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Which hashes are kept depends on the hash alone, so fingerprints of parts can be
merged by union, and the share of one fingerprint found in another estimates
containment even when one text is far longer than the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.native import let, range_buckets
from tidewater.sources.tables import read_table

WORDS = 5
#: One of so many shingle hashes is kept; with fewer, short texts often have none that a longer text keeps too.
ONE_IN = 2
BLANKS = r"[\x20\x09-\x0D]+"


def fingerprint(text: Column, one_in: int = ONE_IN) -> Column:
    """The kept hashes of a text's five-word shingles, sorted, each once.

    A text of fewer than five words has one shingle of all its words.  The
    smallest hash is kept in any case, so that no text with words has an empty
    fingerprint; a NULL, empty or blank text has an empty one.
    """
    limit = -2**63 + 2**64 // one_in
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")

    def shingles(w: Column) -> Column:
        last = F.greatest(F.size(w) - WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)]))

    def kept(all_hashes: Column) -> Column:
        low = F.filter(all_hashes, lambda h: h < limit)
        return let(low, lambda k: F.when(F.size(k) > 0, F.array_sort(F.array_distinct(k)))
                   .otherwise(F.array(F.array_min(all_hashes))))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashed, lambda w: F.when(F.size(w) == 0, F.array().cast("array<long>"))
               .otherwise(let(shingles(w), kept)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated containment of the text with fewer shingles in the other, from 0 to 1.

    Two empty fingerprints are alike; an empty and a filled one aren't.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(a == b, 1.0).when(smaller == 0, 0.0) \
        .otherwise(F.size(F.array_intersect(a, b)) / smaller).cast("double")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in descending order of ``key``.

    The last row's next is the first.  Rows of one key are ordered by the given
    columns.  Ranges of keys are worked on apart: cut points come from quantiles
    of all keys, and each range also gets a copy of the row that follows it.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    bucket = range_buckets(F.col(key), sorted(set(cuts or [])))
    # One row per range: which range follows the row with its greatest key.
    tops = docs.groupBy(bucket.alias("bucket")).agg(F.max(key).alias("top")).orderBy("bucket").collect()
    guest_of = {tops[i].bucket: tops[(i + 1) % len(tops)].bucket for i in range(len(tops))}
    last = max(guest_of, default=0) + 1
    top = F.get(F.lit([{t.bucket: t.top for t in tops}.get(i) for i in range(last)]).cast("array<long>"), F.col("_range"))
    host = F.get(F.lit([guest_of.get(i) for i in range(last)]).cast("array<int>"), F.col("_range"))
    placed = docs.withColumn("_range", bucket)
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(host.alias("range"), F.lit(1).alias("guest"))
    placed = placed.withColumn("_place", F.explode(F.when(F.col(key) == top, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_place.range").orderBy(F.col("_place.guest"), F.col(key).desc(), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where("_place.guest = 0").drop("_place", "_range")


def written(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), " ")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document, and measure how alike it stays after half of it is replaced.

    The edited text keeps the first half and takes the start of the next document
    (descending id) for the rest.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Fingerprints are made after the exchange, because they are large next to the texts.
    pairs = with_next(docs, "doc_id", ["text"]) \
        .withColumns({"sketch": fingerprint(F.col("text")), "next_sketch": fingerprint(F.col("next_text"))})
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), size - half), F.left(F.col("next_text"), half))

    def row(text: Column) -> Column:
        return let(fingerprint(text), lambda other: F.struct(
            F.sha2(text, 256).alias("edited_sha256"), written(other).alias("edited_fingerprint"),
            likeness(F.col("sketch"), other).alias("near_edited")))

    return pairs.select("doc_id", size.cast("long").alias("n_chars"), "sketch", "next_sketch",
                        let(edited, row).alias("edited")) \
        .select("doc_id", "n_chars", "edited.edited_sha256", written(F.col("sketch")).alias("fingerprint"),
                "edited.edited_fingerprint", "edited.near_edited",
                likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
