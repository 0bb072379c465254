"""Jaccard similarity join of texts over word shingles, with Bayesian candidate pruning.

MinHash bands propose groups of texts that may be similar.  Within a group the
MinHash values of two texts are compared a few at a time; a pair is dropped as
soon as the chance that it reaches the threshold, given the matches so far,
falls below a tolerance.  Pairs that remain are verified on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.groups import chained, connected, links_within, stored, with_groups
from tidewater.llm.ragged import mix, ragged, slice_hashes, text_chunks, word_slices
from tidewater.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Bands of so many MinHash values: a pair at the threshold shares one with probability 0.99994.
BANDS, PER_BAND = 32, 6
VALUES = BANDS * PER_BAND
#: MinHash values compared between two decisions, and the chance at which a pair is given up.
STEP = 32
TOLERANCE = 1e-6
FACTORS = (mix(np.arange(1000, 1000 + VALUES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, sorted and each once, and how many each text has.

    A text of one to four words has one shingle of all its words.
    """
    starts, ends, words = word_slices(data, offsets)
    hashes = slice_hashes(data, starts, ends)
    counts = np.where(words == 0, 0, np.maximum(words - WORDS + 1, 1))
    first = np.cumsum(words) - words
    at = ragged(first, counts)
    stop = np.repeat(first + words, counts)
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    shingles = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        word = np.where(at + k < stop, padded[at + k], np.uint64(0))
        shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + word)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(counts))


def min_hashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of VALUES MinHash values for every text that has shingles."""
    filled = counts[counts > 0]
    starts = np.cumsum(filled) - filled
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    values = np.zeros((len(filled), VALUES), np.uint32)
    if len(filled):
        for k, factor in enumerate(FACTORS):
            turned = short * factor
            values[:, k] = np.minimum.reduceat(turned ^ (turned >> np.uint32(15)), starts)
    return values


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> list[int]:
    """For n compared values, the fewest matches at which a pair is still worth comparing.

    With no prior knowledge, the chance of a similarity of at least s after m
    matches in n is that of at most m successes in n + 1 trials of chance s.
    """
    least = []
    for n in range(VALUES + 1):
        chance, m = (1 - similarity) ** (n + 1), 0
        while chance < tolerance and m < n:
            m += 1
            chance += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def shared(sets: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many hashes the sets of each pair have in common."""
    owner = np.repeat(np.arange(len(counts)), counts)
    _, column, times = np.unique(sets, return_inverse=True, return_counts=True)
    often = times[column] > 1
    owner = owner[often]
    _, column = np.unique(column[often], return_inverse=True)
    total = np.zeros(len(left))
    width = max(1, 8_000_000 // max(1, len(counts)))
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        part = (column >= start) & (column < start + width)
        there = np.zeros((len(counts), min(width, int(column.max()) + 1 - start)), np.float32)
        there[owner[part], column[part] - start] = 1
        total += (there @ there.T)[left, right]
    return total


def similar_pairs(sets: np.ndarray, counts: np.ndarray, second: np.ndarray, similarity: float,
                  least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of texts whose sets reach the similarity; ``least`` are the matches that keep a pair."""
    values = min_hashes(sets, counts)
    a, b = (np.flatnonzero(~second), np.flatnonzero(second)) if len(second) else (np.arange(len(counts)),) * 2
    matches = np.zeros((len(a), len(b)), np.int16)
    for k in range(STEP):
        matches += values[a, k][:, None] == values[b, k]
    left, right = np.nonzero(matches >= least[STEP])
    found = matches[left, right]
    left, right = a[left], b[right]
    if not len(second):
        keep = left < right
        left, right, found = left[keep], right[keep], found[keep]
    for done in range(STEP, VALUES, STEP):
        for k in range(done, done + STEP):
            found = found + (values[left, k] == values[right, k])
        keep = found >= least[done + STEP]
        left, right, found = left[keep], right[keep], found[keep]
    if not len(left):
        return left, right
    common = shared(sets, counts, left, right)
    keep = common >= similarity * (counts[left] + counts[right] - common) - 1e-9
    return left[keep], right[keep]


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row ``key``, a ``digest`` of its text and its ``bytes``, a digest ``same`` of its shingle set and its band hashes.

    ``same`` is NULL for texts without words.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("digest")
            for first, end, data, offsets in text_chunks(batch.column("text")):
                sets, counts = shingle_sets(data, offsets)
                values = min_hashes(sets, counts).astype(np.uint64)
                bands = np.zeros((len(values), BANDS), np.uint64)
                for b in range(BANDS):
                    bands[:, b] = b + 1
                    for k in range(PER_BAND):
                        bands[:, b] = mix(bands[:, b] * np.uint64(0x9E3779B97F4A7C15) + values[:, b * PER_BAND + k])
                filled = counts > 0
                starts = np.cumsum(counts[filled]) - counts[filled]
                sums = np.zeros((2, len(counts)), np.uint64)
                if filled.any():
                    sums[0, filled] = np.add.reduceat(mix(sets), starts)
                    sums[1, filled] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts)
                digests = np.ascontiguousarray(sums.T).tobytes()
                ends = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").slice(first, end - first), "digest": texts.slice(first, end - first),
                    "bytes": np.diff(offsets),
                    "same": pa.array([digests[i * 16:i * 16 + 16] if f else None for i, f in enumerate(filled)], pa.binary()),
                    "bands": pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).view(np.int64)))})
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text")) \
        .mapInArrow(sketch, "key long, digest long, bytes long, same binary, bands array<long>")


def similarity_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """Per row ``key``, ``n_links`` to other rows of at least ``similarity``, and its ``group``.

    ``group`` is the smallest key reachable over links, itself included.  Equal
    sets of shingles link.  A text that is NULL or has no words links with
    nothing.  Keys must be integers; rows that share a key are copies of one
    document and count once, by the text of the smallest digest should they differ;
    rows without a key are left out.
    """
    light = sketches(docs.where(F.col(key).isNotNull()), key, text)
    chosen = F.min(F.struct("digest", "bytes", "same", "bands")).alias("chosen")
    light = stored(light.groupBy("key").agg(chosen).select("key", "chosen.*"), "sketches")
    equal = light.where("same IS NOT NULL").groupBy("same").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    first = light.join(equal.select(F.col("node").alias("key"), "copies"), "key")
    buckets = first.select(F.col("key").alias("node"), F.explode("bands").alias("bucket"))
    near = stored(connected(chained(buckets)), "near")
    texts = docs.select(F.col(key).alias("node"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    members = near.join(first.select(F.col("key").alias("node"), "digest", "copies", "bytes"), "node")
    # Only texts that are compared go further; where these are few, Spark sends their keys to the texts.
    members = members.join(texts, ["node", "digest"]).dropDuplicates(["node", "digest"])
    least = least_matches(similarity)

    def compare(rows: pa.Table, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [shingle_sets(data, offsets) for _, _, data, offsets in text_chunks(rows.column("text"))]
        return similar_pairs(np.concatenate([s for s, _ in parts]), np.concatenate([c for _, c in parts]),
                             second, similarity, least)

    rows = light.select("key", "same").join(equal, "same", "left").drop("same")
    return with_groups(rows, "key", links_within(members, compare)).withColumnRenamed("key", key)


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop documents that are near copies of one with a smaller key; rows without a key stay.

    Of rows that share key and text one stays; different texts under one key stay or go together.
    """
    groups = similarity_groups(docs, key, text)
    dropped = groups.where(F.col(key) != F.col("group")).select(F.col(key).alias("_dropped"))
    return docs.dropDuplicates([key, text]).where(F.col(key).isNotNull()) \
        .join(dropped, F.col(key) == F.col("_dropped"), "left_anti") \
        .unionByName(docs.where(F.col(key).isNull()))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of near copies, its group and whether it is the one to keep."""
    groups = similarity_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.col("group").alias("class_id"), "n_links",
                         (F.col("doc_id") == F.col("group")).alias("kept"))
