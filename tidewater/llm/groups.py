"""Links between similar rows, and the groups they form, without listing all pairs.

Rows that share a hash bucket are chained to the bucket's smallest row; the
groups that arise are then compared in blocks inside tasks, which return only
how many links each row has and enough of them to connect the group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder

#: Rows and bytes of one block; a task holds two blocks at a time.
BLOCK_ROWS = 1000
BLOCK_BYTES = 8_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def require_one_text(texts: DataFrame, key: str) -> None:
    """Raise an error if rows of one ``id`` differ in ``text``."""
    content = texts.groupBy("id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
    if not content.where("a != b").isEmpty():
        raise ValueError(f"{key} must name one text")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: columns ``node``, ``root``.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on its smallest neighbour.  Minima are
    taken before the shuffle, so a node with very many edges is no hot key.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "connected"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a") \
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(least.select("a", "low"))
        edges = stored(smaller.where("a > b").distinct(), "connected")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select("b", "b").distinct())


def chained(buckets: DataFrame) -> DataFrame:
    """Edges from every ``node`` of a ``bucket`` to the smallest one in it."""
    least = buckets.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    return buckets.join(least.drop("most"), "bucket").select(F.col("node").alias("a"), "b").where("a > b").distinct()


Compare = Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]


def links_within(members: DataFrame, compare: Compare) -> DataFrame:
    """Compare all rows of each ``root`` group and return ``node``, ``links``, ``low`` for linked rows.

    ``members`` has ``root``, ``node``, ``copies`` (how many equal rows the node
    stands for), ``bytes`` and what ``compare`` needs.  Large groups are cut into
    blocks, and every two blocks meet in one task.  ``compare(rows, second)``
    returns the positions of linked pairs; ``second`` marks rows of the second
    block, or is empty when a block meets itself.  ``links`` counts the linked
    rows, copies included, and ``low`` is a smaller node that the row hangs on.
    """
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("bytes").alias("b")).where("n > 1").select(
        "root", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("b") / BLOCK_BYTES, F.lit(1))).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    placed = members.join(sizes, "root").withColumn("_block", block) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumns({"_i": F.least("_block", "_other"), "_j": F.greatest("_block", "_other")})

    def links(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        same = rows.column("_i")[0].as_py() == rows.column("_j")[0].as_py()
        second = np.zeros(0, bool) if same else rows.column("_block").to_numpy() == rows.column("_j")[0].as_py()
        left, right = compare(rows, second)
        nodes, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        counts = np.zeros(len(nodes), np.int64)
        np.add.at(counts, left, copies[right])
        np.add.at(counts, right, copies[left])
        low, before = nodes.copy(), None
        while before is None or (before != low).any():
            before = low.copy()
            np.minimum.at(low, left, before[right])
            np.minimum.at(low, right, before[left])
        linked = counts > 0
        return pa.table({"node": nodes[linked], "links": counts[linked], "low": low[linked]})

    return placed.groupBy("root", "_i", "_j").applyInArrow(links, "node long, links long, low long")


def with_groups(rows: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``group`` to ``rows``, which have ``node`` and ``copies`` (NULL: links with nothing).

    ``group`` is the smallest ``key`` reachable over links.
    """
    links = stored(links, "links")
    roots = connected(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("_links"))
    return rows.join(counts, "node", "left").join(roots, "node", "left").select(
        *[c for c in rows.columns if c not in ("node", "copies")],
        (F.coalesce("_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("root", "node", key).alias("group"))
