"""Remove passages of words that already occurred earlier.

Texts are recompressed: in each round, every run of one name and then every pair
of a "first" and a "second" name becomes one new name.  Which names are first or
second, and what a new name is, follows from the names alone, so equal passages
get equal symbols everywhere except at their edges.  Every window of WORDS words
belongs to one group of symbols in its unchangeable inside.  Spark brings equal
groups together; neighbouring windows with a group of their own need no further
look.  Where a group is shared, stretches that agree as a whole are repeats, and
only those that differ in part are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.groups import require_one_text
from tidewater.llm.ragged import joined_words, mix, ragged, text_chunks, word_hashes, word_slices
from tidewater.sources.tables import read_table

WORDS = 20
ROUNDS = 2
#: Neighbouring symbols that make up a group.
GROUP = 3
#: Words that are recompressed at a time.
PART_WORDS = 400_000
PLACE_BITS = np.uint64(20)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A stretch of windows travels as first window * 256 + count * 4 + state.  The state tells what is known of it:
#: nothing, that others share its group, or that it repeats.
NEW, SHARED, AGAIN = 0, 1, 2


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * FACTOR + right)


def compressed(names: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: new names, and where the unchangeable inside of passages begins and ends among them.

    ``left`` holds the first symbol of passages, ``right`` the one after their last.
    A run at an edge may go on outside and is left out; so is a symbol at an edge
    that may pair with one outside.
    """
    heads = np.concatenate([[True], names[1:] != names[:-1]])
    run = np.cumsum(heads) - 1
    at = np.flatnonzero(heads)
    lengths = np.diff(np.append(at, len(names))).astype(np.uint64)
    left = np.append(run, run[-1])[left] + 1
    right = np.append(0, run)[right]
    names = names[at]
    longer = np.flatnonzero(lengths > 1)
    names[longer] = joined(names[longer], lengths[longer])

    second = (names * np.uint64(0xA0761D6478BD642F) >> np.uint64(63)).astype(bool)
    pairs = np.concatenate([~second[:-1] & second[1:], [False]])
    heads = np.concatenate([[True], ~pairs[:-1]])
    place = np.cumsum(heads) - 1 + second
    at, many = np.flatnonzero(heads), int(heads.sum())
    left = np.append(place, many)[left]
    right = np.append(0, place)[right]
    both = np.flatnonzero(pairs[at])
    result = names[at]
    result[both] = joined(result[both], names[at[both] + 1])
    return result, left, right


def window_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all windows."""
    twos = joined(words[:-1], words[1:])
    fours = joined(twos[:-2], twos[2:])
    eights = joined(fours[:-4], fours[4:])
    sixteens = joined(eights[:-8], eights[8:])
    return joined(sixteens[:-4], fours[16:])


def least_between(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The least of ``count`` (1 to 31) values from each ``first`` on."""
    table = [values]
    for k in range(4):
        below = table[-1]
        table.append(np.minimum(below, np.append(below[1 << k:], below[-(1 << k):])[:len(below)]))
    level = np.array([0, *np.log2(np.arange(1, 32)).astype(int)])[count]
    flat, width = np.concatenate(table), len(values)
    return np.minimum(flat[level * width + first], flat[level * width + first + count - (1 << level)])


def window_groups(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the hash of its group of symbols and where in ``words`` that is found."""
    windows = len(words) - WORDS + 1
    names, left, right = words, np.arange(windows), np.arange(WORDS, len(words) + 1)
    for _ in range(ROUNDS):
        names, left, right = compressed(names, left, right)
    hashes = names[:len(names) - GROUP + 1]
    for k in range(1, GROUP):
        hashes = joined(hashes, names[k:len(names) - GROUP + 1 + k])
    count = right - left - GROUP + 1
    inside = count > 0
    keys, chosen = np.zeros(windows, np.uint64), np.full(windows, -1)
    if inside.any():
        order = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        least = least_between(order, left[inside], count[inside])
        chosen[inside] = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        keys[inside] = hashes[chosen[inside]]
    # A window with too few symbols inside, such as one of a single repeated word, is a group of its own.
    alone = np.flatnonzero(~inside)
    if len(alone):
        keys[alone] = window_hashes(words)[alone]
        chosen[alone] = -1 - alone
    return keys, chosen


def stretches(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one text that share a group: its key, a digest of their words, first window and count."""
    if len(words) < WORDS:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    keys, chosen = window_groups(words)
    valid = np.flatnonzero(owner[:len(keys)] == owner[WORDS - 1:])
    heads = np.ones(len(valid), bool)
    heads[1:] = (chosen[valid[1:]] != chosen[valid[:-1]]) | (valid[1:] != valid[:-1] + 1)
    at = np.flatnonzero(heads)
    counts = np.diff(np.append(at, len(valid)))
    first = valid[at]
    hashes = window_hashes(words)
    digests = mix(joined(hashes[first], hashes[first + counts - 1]) + counts.astype(np.uint64))
    return keys[first], digests, first, counts


def parts(words: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Overlapping parts that hold every window once."""
    for begin in range(0, max(1, len(words) - WORDS + 1), PART_WORDS):
        yield begin, slice(begin, begin + PART_WORDS + WORDS - 1)


def spread(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys that no two rows share, for rows that need not meet others."""
    return joined(ids.view(np.uint64), at.view(np.uint64) + np.uint64(1))


def found_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts; of each group a task sends one row at most to where groups meet."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first_row, _, data, offsets in text_chunks(batch.column("text")):
            starts, ends, counts = word_slices(data, offsets)
            words, owner = word_hashes(data, starts, ends), np.repeat(np.arange(len(counts)), counts)
            text_at = np.cumsum(counts) - counts
            for begin, part in parts(words):
                keys, digests, first, n = stretches(words[part], owner[part])
                text = owner[first + begin]
                id_, at = ids[first_row + text], first + begin - text_at[text]
                order = np.lexsort((at, id_, digests, keys))
                keys, digests, id_, at, n = (x[order] for x in (keys, digests, id_, at, n))
                same = np.concatenate([[False], keys[1:] == keys[:-1]])[:len(keys)]
                copy = same & np.concatenate([[False], digests[1:] == digests[:-1]])[:len(keys)]
                again = copy & np.concatenate([[False], (id_[1:] != id_[:-1]) | (at[1:] != at[:-1])])[:len(keys)]
                # A group that holds different stretches is shared for all of them.
                head = np.cumsum(~same) - 1
                mixed = np.bincount(head, same & ~copy)[head] > 0 if len(head) else same
                state = np.where(again, AGAIN, np.where(mixed, SHARED, NEW))
                keys = np.where(same, spread(id_, at), keys)
                keep = np.flatnonzero(~copy | again)
                # In the order of the texts, neighbouring rows compress well.
                keep = keep[np.argsort(order[keep])]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(keys[keep].view(np.int64)), "digest": pa.array(digests[keep].view(np.int64)),
                    "id": pa.array(id_[keep]), "stretch": pa.array(((at << 8) + (n << 2) + state)[keep])})


def compared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single windows of shared stretches; repeats found already pass with a ``window`` of their own and their count ``n``."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first_row, end_row, data, offsets in text_chunks(batch.column("text")):
            lists = batch.column("stretches").slice(first_row, end_row - first_row)
            entries = lists.flatten().to_numpy()
            text = np.repeat(np.arange(end_row - first_row), lists.value_lengths().to_numpy(zero_copy_only=False))
            order = np.lexsort((entries, text))
            entries, text = entries[order], text[order]
            at, n, again, id_ = entries >> 8, entries >> 2 & 63, entries & 3 == AGAIN, ids[first_row + text]
            yield repeated_windows(id_[again], at[again], n[again])
            starts, ends, counts = word_slices(data, offsets)
            words = word_hashes(data, starts, ends)
            if len(words) < WORDS or again.all():
                continue
            at, n, id_, text = at[~again], n[~again], id_[~again], text[~again]
            places = np.repeat(id_, n), ragged(at, n)
            hashes = window_hashes(words)[ragged((np.cumsum(counts) - counts)[text] + at, n)]
            order = np.lexsort((places[1], places[0], hashes))
            hashes, id_, at = hashes[order], places[0][order], places[1][order]
            later = np.concatenate([[False], hashes[1:] == hashes[:-1]])
            head = np.maximum.accumulate(np.where(later, 0, np.arange(len(later))))
            later = (id_ != id_[head]) | (at != at[head])
            keys, back = np.where(later, spread(id_, at), hashes), np.argsort(order)
            yield windows(*(x[back] for x in (keys, id_, at, later.astype(np.int64))))


def repeated_windows(ids: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted stretches of repeated windows, those that touch joined to one."""
    heads = np.ones(len(ids), bool)
    heads[1:] = (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + n[:-1])
    first = np.flatnonzero(heads)
    last = np.append(first[1:], len(ids))[:len(first)] - 1
    return windows(spread(ids[first], at[first]), ids[first], at[first], at[last] + n[last] - at[first])


def windows(keys: np.ndarray, ids: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows whose ``n`` is 0 stand for one window that may have occurred earlier in another task's texts."""
    return pa.RecordBatch.from_pydict({"window": pa.array(keys.view(np.int64)), "id": pa.array(ids),
                                       "at": pa.array(at), "n": pa.array(n.astype(np.int32))})


def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their repeated windows."""
    for batch in batches:
        for first_row, end_row, data, offsets in text_chunks(batch.column("text")):
            starts, ends, counts = word_slices(data, offsets)
            lists = batch.column("repeats").slice(first_row, end_row - first_row)
            entries = lists.flatten()
            text = np.repeat(np.arange(end_row - first_row), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            begin = (np.cumsum(counts) - counts)[text] + entries.field("at").to_numpy()
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + entries.field("n").to_numpy() + WORDS - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], np.cumsum(counts)])])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").slice(first_row, end_row - first_row), "n_words": counts, "n_removed": removed,
                "kept": pa.array(joined_words(data, starts, ends, counts, ~gone), pa.binary()).cast(pa.string())})


def without_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_words``, ``n_removed`` and the words ``kept``, joined by one blank.

    A word goes if it lies in WORDS consecutive words that also start earlier: in
    a text of a smaller key, or before in the same text.  A NULL text has no
    words.  Rows that repeat a key must repeat its text and are judged as one
    text; different texts under one key are an error.  Rows without a key are
    left out.
    """
    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    require_one_text(plain, key)
    alike, group = Window.partitionBy("key", "digest"), Window.partitionBy("key")
    place, state = F.struct("id", F.shiftright("stretch", 2)), F.col("stretch").bitwiseAND(3)
    met = plain.mapInArrow(found_stretches, "key long, digest long, id long, stretch long") \
        .repartition("key").sortWithinPartitions("key", "digest") \
        .withColumn("shared", (F.max(state).over(group) == SHARED) | (F.min("digest").over(group) != F.max("digest").over(group))) \
        .withColumn("again", (state == AGAIN) | (place > F.min(place).over(alike))) \
        .where("again OR shared")
    marked = F.col("stretch") - state + F.when(F.col("again"), AGAIN).otherwise(SHARED)
    compared = met.groupBy("id").agg(F.collect_list(marked).alias("stretches")).join(plain, "id") \
        .mapInArrow(compared_windows, "window long, id long, at long, n int")
    place = F.struct("id", "at")
    repeats = compared.withColumn("later", place > F.min(place).over(Window.partitionBy("window"))) \
        .where("later OR n > 0").groupBy("id") \
        .agg(F.collect_list(F.struct("at", F.greatest("n", F.lit(1)).alias("n"))).alias("repeats"))
    return plain.join(repeats, "id", "left") \
        .mapInArrow(remainders, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", key)


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of those left."""
    left = without_repeated_words(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
