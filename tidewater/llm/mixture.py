"""Mix sources to target weights along a low-discrepancy schedule.

Every source's documents are shuffled and its words cut into blocks of equal
size, smaller ones where a source is small.  Points of the golden-ratio sequence, mapped through the cumulative
targets, name the source of each slot, so that every stretch of the schedule
holds the sources close to their shares; a source's n-th slot takes its n-th
block, starting over when all are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.groups import stored
from tidewater.llm.native import range_buckets, running_total
from tidewater.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
#: Small sources have so many blocks at least, if they have as many words.
LEAST_BLOCKS = 100
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
FINE = 2**52
#: Documents of a source that are ordered in one task.
DOCUMENTS_PER_TASK = 10_000


def targets(sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, giving no source more than ``most_repeats`` times its size.

    What a full source can't take is shared among the others by their weights.
    """
    shares = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most_repeats * sizes[i]]
        if not full:
            for i in open_:
                shares[i] = weights[i] * unit
            break
        for i in full:
            shares[i] = float(most_repeats * sizes[i])
            left -= shares[i]
        open_ = [i for i in open_ if i not in full]
    return shares


class Plan:
    """Sizes, targets and block counts of all sources; one entry per source, so it fits the driver."""

    def __init__(self, sized: DataFrame, source: str, weights: tuple[float, ...], block_words: int):
        rows = sized.groupBy(source).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        rows.sort(key=lambda r: (r[0] is None, r[0]))
        self.names = [r[0] for r in rows]
        self.sizes = [int(r["size"] or 0) for r in rows]
        self.targets = targets(self.sizes, [weights[i % len(weights)] for i in range(len(rows))])
        self.block_words = [min(max(size // LEAST_BLOCKS, 1), block_words) for size in self.sizes]
        self.blocks = [-(-size // words) for size, words in zip(self.sizes, self.block_words)]
        # A source's last block may be short, so its turns follow from its blocks' mean size.
        turns = [goal * n / size if size else 0.0 for goal, n, size in zip(self.targets, self.blocks, self.sizes)]
        self.slots = math.ceil(sum(turns))
        self.bits = max(max((r["n"] for r in rows), default=0) // DOCUMENTS_PER_TASK, 1).bit_length()
        self.cuts, total, at = [], sum(turns), 0.0
        for turn in turns[:-1]:
            at += turn
            self.cuts.append(int(at / total * FINE) if total else 0)

    def index(self, source: Column) -> Column:
        """The place of a source in the plan."""
        named = F.create_map(*[x for i, n in enumerate(self.names) if n is not None for x in (F.lit(n), F.lit(i))]) \
            if any(n is not None for n in self.names) else None
        none = F.lit(len(self.names) - 1)
        return none if named is None else F.when(source.isNull(), none).otherwise(F.get(F.array(named[source]), F.lit(0)))

    def value(self, values: list, index: Column, kind: str) -> Column:
        return F.get(F.lit(values or [0]).cast(f"array<{kind}>"), index)


def sized(docs: DataFrame, text: str) -> DataFrame:
    """Documents with their number of words as ``size``."""
    return docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))


def placed(docs: DataFrame, source: str, weights: tuple[float, ...], block_words: int) -> tuple[DataFrame, Plan]:
    """Documents with ``size``, their source's place in the plan and their first word's place in its shuffled words."""
    plan = Plan(docs, source, weights, block_words)
    shuffled = docs.withColumns({"_source": plan.index(F.col(source)),
                                  "_order": F.xxhash64(F.lit("mix"), "doc_id", "size")})
    shuffled = shuffled.withColumn("_bucket", F.shiftright("_order", 64 - plan.bits))
    return running_total(shuffled, "size", ["_order", "doc_id"], "_bucket", ["_source"], "_start"), plan


def schedule(spark: SparkSession, plan: Plan) -> DataFrame:
    """Which block of which source each slot takes: ``slot``, ``_source``, ``_block``."""
    point = (F.pmod((F.col("slot") + 1) * GOLDEN, F.lit(1.0)) * FINE).cast("long")
    slots = spark.range(plan.slots).withColumnRenamed("id", "slot") \
        .withColumns({"_source": range_buckets(point, plan.cuts), "_one": F.lit(1).cast("long"),
                      "_stretch": F.floor(F.col("slot") / 65536)})
    turns = running_total(slots, "_one", ["slot"], "_stretch", ["_source"], "_turn")
    blocks = plan.value(plan.blocks, F.col("_source"), "long")
    return turns.where(F.col("_turn") < blocks * MOST_REPEATS) \
        .select("slot", "_source", (F.col("_turn") % blocks).alias("_block"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixture in pieces: ``slot``, the document's ``_source`` and ``_start``, and its ``words`` in the slot.

    Sources are taken in code point order with NULL last and get the weights in
    turn.  Texts that are NULL or hold no words take no part.
    """
    documents, plan = placed(stored(sized(docs, text).select("doc_id", source, "size"), "sizes"), source, weights, block_words)
    return pieces(documents, plan)


def pieces(documents: DataFrame, plan: Plan) -> DataFrame:
    first, end = F.col("_start"), F.col("_start") + F.col("size")
    block_words = plan.value(plan.block_words, F.col("_source"), "long")
    cut = documents.where("size > 0").select("_source", "_start", "size", F.explode(F.sequence(
        F.floor(first / block_words), F.floor((end - 1) / block_words))).alias("_block"))
    words = F.least(end, (F.col("_block") + 1) * block_words) - F.greatest(first, F.col("_block") * block_words)
    return cut.join(schedule(documents.sparkSession, plan), ["_source", "_block"]) \
        .select("slot", "_source", "_start", words.alias("words"))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source",
                  weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Whole documents as the mixture takes them: each row once for every slot that holds its first word.

    Rows can appear up to three times or not at all; columns stay as they are.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    inner = {c: n for c, n in zip(docs.columns, names)}
    plain = docs.toDF(*names)
    if "doc_id" in inner:
        plain = plain.withColumn("doc_id", F.col(inner["doc_id"]))
    else:
        plain = plain.withColumn("doc_id", F.xxhash64(*names))
    documents, plan = placed(sized(plain, inner[text]), inner[source], weights, block_words)
    first = documents.where("size > 0").withColumn(
        "_block", F.floor(F.col("_start") / plan.value(plan.block_words, F.col("_source"), "long")))
    return first.join(schedule(docs.sparkSession, plan), ["_source", "_block"]).select(*names).toDF(*docs.columns)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, next to its source's size and target."""
    docs = sized(read_table(spark, sf_dir, "documents"), "text").select("doc_id", "source", "size")
    documents, plan = placed(stored(docs, "sizes"), "source", WEIGHTS, BLOCK_WORDS)
    taken = pieces(documents, plan).groupBy("_source", "_start").agg(F.sum("words").alias("_taken"))
    return documents.join(taken, ["_source", "_start"], "left").select(
        "doc_id", "size", plan.value(plan.sizes, F.col("_source"), "long").alias("source_size"),
        plan.value(plan.targets, F.col("_source"), "double").alias("target"),
        F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))
