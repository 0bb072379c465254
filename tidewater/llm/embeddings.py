"""Near copies among embeddings: cross-polytope hashing after fast Hadamard rotations.

A rotated unit vector hashes to its largest coordinate and that coordinate's
sign.  A bucket joins the hashes of several rotations, the more the larger the
table, so that vectors far apart hardly ever share one.  Each vector also enters
the buckets of its second-largest coordinates, so that close vectors whose order
of coordinates differs still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.groups import chained, connected, links_within, stored, with_groups
from tidewater.llm.ragged import mix
from tidewater.sources.tables import read_table

SIMILARITY = 0.98
#: Hash tables: with six rotations for a bucket, pairs at the threshold share one in all but 1 in 10,000 cases.
TABLES = 12
#: Possible buckets for each vector of the largest label and each table.
ROOM = 250


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: signs and a Hadamard transform, three times.  The width is a power of two."""
    width = vectors.shape[1]
    for turn in range(3):
        keys = mix(np.arange(width, dtype=np.uint64) + np.uint64((seed * 3 + turn + 1) << 32))
        vectors = vectors * np.where(keys >> np.uint64(63), -1.0, 1.0)
        step = 1
        while step < width:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(vectors), width)
            step *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def largest(vectors: np.ndarray) -> list[np.ndarray]:
    """The signed places of the largest and the second-largest coordinate."""
    order = np.argpartition(-np.abs(vectors), 1, axis=1)[:, :2]
    sizes = np.abs(np.take_along_axis(vectors, order, 1))
    order = np.where((sizes[:, :1] >= sizes[:, 1:]), order, order[:, ::-1])
    signs = np.take_along_axis(vectors, order, 1) < 0
    return [(order[:, i] * 2 + signs[:, i]).astype(np.uint64) for i in range(2)]


def rotations_for(width: int, rows: int) -> int:
    """How many rotations leave ROOM buckets for each of ``rows`` vectors in every table."""
    return min(max(2, math.ceil(math.log(ROOM * TABLES * max(1, rows)) / math.log(2 * width))), 8)


def bucket_hashes(vectors: np.ndarray, rows: int, tables: int = TABLES) -> np.ndarray:
    """For each vector and table, its own bucket and, for every rotation, the nearest other; ``rows`` are to be compared."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    rotations, buckets = rotations_for(width, rows), []
    for table in range(tables):
        found = [largest(rotated(vectors, rotations * table + i)) for i in range(rotations)]
        for probed in range(-1, rotations):
            bucket = np.full(len(vectors), table + 1, np.uint64)
            for i, places in enumerate(found):
                bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + places[i == probed])
            buckets.append(bucket)
    return np.stack(buckets, 1)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    # Scaling first keeps very large and very small components from leaving the range of doubles.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def embedding_groups(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     similarity: float = SIMILARITY) -> DataFrame:
    """Per row ``key``, ``n_links`` to rows of its label with at least this cosine, and its ``group``.

    ``group`` is the smallest key reachable over links, itself included.  Vectors
    that are NULL, zero, or hold NULL or non-finite components, and rows without
    a label, link with nothing; vectors of different lengths aren't compared.
    Rows that share a key count once; rows without a key are left out.
    """
    plain = rows.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"),
        F.col(label).alias("label")).dropDuplicates(["key"])
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    filled = F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & filled, F.lit(False))
    # Adding zero turns negative zeros into zeros, so that equal vectors have equal digests.
    content = F.struct("label", F.transform("vector", lambda x: x + F.lit(0.0)))
    plain = stored(plain.withColumn("same", F.when(usable, F.sha2(F.to_json(content), 256))), "embeddings")
    equal = plain.where("same IS NOT NULL").groupBy("same").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    first = plain.join(equal.select(F.col("node").alias("key"), "copies"), "key").drop("same")
    most = plain.where("same IS NOT NULL").groupBy("label").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                buckets = bucket_hashes(matrix(part.column("vector"), int(width)), most)
                ends = np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "node": part.column("key"), "kind": pa.array(np.full(len(buckets), width), pa.int64()),
                    "label": part.column("label"),
                    "buckets": pa.ListArray.from_arrays(ends, pa.array(buckets.reshape(-1).view(np.int64)))})

    label_type = first.schema["label"].dataType.simpleString()
    buckets = first.select("key", "vector", "label").mapInArrow(
        hashed, f"node long, kind long, label {label_type}, buckets array<long>") \
        .select("node", "kind", "label", F.explode("buckets").alias("bucket")) \
        .select("node", F.xxhash64("label", "kind", "bucket").alias("bucket"))
    near = stored(connected(chained(buckets)), "near")
    members = near.join(first.withColumnRenamed("key", "node"), "node") \
        .withColumn("bytes", F.size("vector").cast("long") * 8)

    def compare(part: pa.Table, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A group holds one label and one length, but for chance collisions of bucket hashes.
        widths = part.column("vector").combine_chunks().value_lengths().to_numpy()
        labels = np.unique(np.array([str(x) for x in part.column("label").to_pylist()]), return_inverse=True)[1]
        left, right = [], []
        for width, name in {*zip(widths.tolist(), labels.tolist())}:
            at = np.flatnonzero((widths == width) & (labels == name))
            vectors = matrix(part.column("vector").take(pa.array(at)), width)
            one, other = (~second[at], second[at]) if len(second) else (np.ones(len(at), bool),) * 2
            a, b = np.nonzero(vectors[one] @ vectors[other].T >= similarity)
            a, b = at[one][a], at[other][b]
            keep = slice(None) if len(second) else a < b
            left.append(a[keep])
            right.append(b[keep])
        return np.concatenate(left), np.concatenate(right)

    rows = plain.select("key", "same").join(equal, "same", "left").drop("same")
    return with_groups(rows, "key", links_within(members, compare)).withColumnRenamed("key", key)


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its number of near copies of the same label, its group and whether it is the one to keep."""
    groups = embedding_groups(read_table(spark, sf_dir, "embeddings"))
    return groups.select("vec_id", "n_links", F.col("group").alias("component_id"),
                         (F.col("vec_id") == F.col("group")).alias("kept"))
