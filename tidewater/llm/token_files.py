"""Token files: ids in a canonical Huffman code, in blocks that decode on their own.

Code lengths come from the counts of all ids and are limited, so that one table
lookup decodes one id.  A file's rows are blocks of whole documents in ascending
order of id; each block notes the bit offset of every 1,024th token, and all
these stretches are decoded side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import Encoder, vocabulary_path
from tidewater.llm.native import running_total
from tidewater.llm.pretokens import character_classes
from tidewater.llm.ragged import text_chunks
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

LONGEST_CODE = 20
STRETCH = 1024
BLOCK_TOKENS = 1 << 17
END_ID = 2
BLOCKS = ("shard int, block int, doc_ids array<long>, counts array<long>, n_tokens long, "
          "marks array<long>, bits binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix code of at most ``longest`` bits; 0 for ids that never occur.

    Package-merge: pairs of the cheapest items of one level compete with the
    single ids on the next.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    level, levels = single, [np.ones(len(single), bool)]
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        levels.append(rank < len(single))
    take = 2 * len(single) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        self.order = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (LONGEST_CODE - lengths[self.order])
        self.spans = spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (np.cumsum(spans) - spans) >> (LONGEST_CODE - lengths[self.order])

    def table(self) -> np.ndarray:
        """The id behind every possible run of LONGEST_CODE bits."""
        table = np.zeros(1 << LONGEST_CODE, np.int32)
        ids = np.repeat(self.order, self.spans)
        table[:len(ids)] = ids
        return table

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every STRETCH-th id."""
        sizes = self.lengths[ids]
        at = np.cumsum(sizes) - sizes
        word = at >> 5
        shifted = self.codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(shifted, first) if len(ids) else np.zeros(0, np.uint64)
        words = np.zeros(int(word[-1]) + 3 if len(ids) else 2, np.uint64)
        words[word[first]] += sums >> np.uint64(32)
        words[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), at[::STRETCH]


def unpack(blocks: list[tuple[bytes, np.ndarray, int]], lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of blocks given as (bits, marks, number of ids), one block after the other."""
    words = np.concatenate([np.frombuffer(b, ">u4") for b, _, _ in blocks] + [np.zeros(2, ">u4")]).astype(np.uint64)
    begins = np.cumsum([0, *(len(b) // 4 for b, _, _ in blocks)])[:-1] * 32
    at = np.concatenate([m + begin for (_, m, _), begin in zip(blocks, begins)]).astype(np.int64)
    sizes = np.concatenate([np.minimum(STRETCH, n - np.arange(len(m)) * STRETCH) for _, m, n in blocks])
    out = np.zeros((len(at), STRETCH), np.int32)
    for step in range(int(sizes.max(initial=0))):
        word = at >> 5
        bits = words[word] << np.uint64(32) | words[word + 1]
        ids = table[bits >> (64 - LONGEST_CODE - (at & 31)).astype(np.uint64) & np.uint64((1 << LONGEST_CODE) - 1)]
        out[:, step] = ids
        # A finished stretch stays where it is.
        at += np.where(step < sizes, lengths[ids], 0)
    return out[np.arange(STRETCH) < sizes[:, None]]


def id_type(tokenizer_json: str, end_id: int) -> np.dtype:
    """The narrowest of two number types that holds every id of the vocabulary."""
    from tokenizers import Tokenizer
    most = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return np.dtype("<u2" if most < 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> Encoder:
    """An encoder that has the tokenizers library encode every distinct piece.

    A Python worker keeps it between tasks, with the pieces it has learnt.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_distinct(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces],
                                                            add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return Encoder(encode_distinct, special, character_classes())


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, text: str = "text",
                      key: str = "doc_id", end_id: int = END_ID) -> None:
    """Encode ``text``, append ``end_id`` to each document and write the ids below ``folder``.

    ``folder/code`` holds the code length of each id and ``folder/blocks`` the
    blocks, whose files follow one another in ascending order of ``key`` (NULL
    first).  ``folder/ids`` keeps the plain ids that were counted, in two bytes each
    if the vocabulary allows.  A NULL or empty text has the end id only.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    number = id_type(tokenizer_json, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                ids, counts = encoder.encode(data, offsets)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(number)
                ends = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * number.itemsize
                raw = ids.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, end - first),
                    "ids": pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    plain = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    plain.mapInArrow(encode, "doc_id long, ids binary").write.option("compression", "zstd").parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, _ in text_chunks(batch.column("ids")):
                found = np.bincount(data.view(number))
                size = max(len(total), len(found))
                total = np.pad(total, (0, size - len(total))) + np.pad(found, (0, size - len(found)))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen.astype(np.int64), "n": total[seen]})

    # At most one row per vocabulary entry.
    seen = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(seen["id"].max()) + 1 if len(seen) else 1, np.int64)
    counts[seen["id"].to_numpy(np.int64)] = seen["n"].to_numpy(np.int64)
    code = Code(code_lengths(counts))
    spark.createDataFrame([(int(i), int(code.lengths[i])) for i in code.order] or [(0, 1)], "id int, length int") \
        .coalesce(1).write.parquet(f"{folder}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("ids"), number.itemsize * BLOCK_TOKENS):
                bits, marks = code.pack(data.view(number).astype(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                    "doc_ids": pa.array([batch.column("doc_id").slice(first, end - first).to_pylist()], pa.list_(pa.int64())),
                    "counts": pa.array([np.diff(offsets) // number.itemsize], pa.list_(pa.int64())),
                    "n_tokens": pa.array([len(data) // number.itemsize], pa.int64()),
                    "marks": pa.array([marks], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary())})
                block += 1

    ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, BLOCKS) \
        .write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: ``shard``, ``block``, ``before``, ``doc_id``, ``n_tokens`` and ``ids``.

    ``before`` counts the ids of earlier documents in the block; ``ids`` are
    unsigned 32-bit little-endian numbers.
    """
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1, np.int64)
    lengths[code["id"].to_numpy(np.int64)] = code["length"].to_numpy(np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(lengths).table()
        for batch in batches:
            for at in range(0, batch.num_rows, 16):
                rows = batch.slice(at, 16).to_pydict()
                ids = unpack([(b, np.array(m, np.int64), n) for b, m, n in
                              zip(rows["bits"], rows["marks"], rows["n_tokens"])], lengths, table)
                raw = ids.astype("<u4").tobytes()
                counts = np.array([c for x in rows["counts"] for c in x], np.int64)
                ends = np.concatenate([[0], np.cumsum(counts)]) * 4
                sizes = np.array([len(x) for x in rows["doc_ids"]], np.int64)
                begins = np.cumsum(rows["n_tokens"]) - rows["n_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.repeat(rows["shard"], sizes), pa.int32()),
                    "block": pa.array(np.repeat(rows["block"], sizes), pa.int32()),
                    "before": np.cumsum(counts) - counts - np.repeat(begins, sizes),
                    "doc_id": pa.array([d for x in rows["doc_ids"] for d in x], pa.int64()),
                    "n_tokens": counts,
                    "ids": pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})
    return spark.read.parquet(f"{folder}/blocks").mapInArrow(
        decode, "shard int, block int, before long, doc_id long, n_tokens long, ids binary")


def block_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Per ``shard`` and ``block`` of token files, the ids of all blocks before it: ``start``."""
    blocks = spark.read.parquet(f"{folder}/blocks").select("shard", "block", "n_tokens")
    return running_total(blocks, "n_tokens", ["block"], "shard", name="start").drop("n_tokens")


def token_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to files, then read from the files where each document lies in the stream."""
    folder = run_folder(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, vocabulary_path())
    rows = read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return rows.join(block_starts(spark, folder), ["shard", "block"]) \
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
