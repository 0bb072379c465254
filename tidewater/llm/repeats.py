"""Remove passages that already occurred earlier, byte for byte.

Every string of LENGTH bytes (a window) is judged, but few suffixes are sorted.
Each window belongs to its least 28-byte gram, so equal windows always belong to
the same gram; neighbouring windows of one gram form a run, which is sorted as
the suffix that starts at the gram.  Tasks sort the suffixes of their texts and
exchange them as front-coded runs by range; each range is merged.  Equal
suffixes are then neighbours, and all but the earliest are repeats as a whole.
Only suffixes that share their gram with a different one are taken apart into
windows, which happens at the edges of repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import suffixes
from tidewater.llm.groups import require_one_text, stored
from tidewater.llm.ragged import BYTE_KEYS, mix, ragged, text_chunks
from tidewater.sources.tables import read_table

LENGTH = 100
GRAM = 28
#: Grams that start within one window.
STARTS = LENGTH - GRAM + 1
PLACE_BITS = np.uint64(28)
#: Bytes of text that are hashed at a time: every byte takes about 100 bytes of memory meanwhile.
CHUNK_BYTES = 250_000
#: Suffixes that a task sorts at a time.
RUN_KEYS = 100_000
#: Suffixes that wait until they are taken apart together, and the most of one gram.
APART_KEYS, OPEN_KEYS = 2_000, 10_000
#: Bytes of text whose suffixes make up a range, as a task holds the suffixes of its range.
RANGE_BYTES = 8_000_000
#: Sampled suffixes per range, from which the ranges' bounds are chosen.
SAMPLED = 50
FOUND = "window long, id long, at long, n long"


def joined(hashes: np.ndarray, step: int) -> np.ndarray:
    """Hashes of strings made of two that start ``step`` bytes apart."""
    both = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
    both ^= both >> np.uint64(31)
    return both * np.uint64(0xD6E8FEB86659FD93)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    hashes = BYTE_KEYS[data]
    for step in (1, 2, 4, 8, GRAM - 16):
        hashes = joined(hashes, step)
    return hashes


def window_hashes(grams: np.ndarray) -> np.ndarray:
    """Hashes of all windows from those of all grams."""
    return mix(joined(joined(grams, GRAM), LENGTH - 2 * GRAM))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, 1).reshape(-1)
    back = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a chunk that fit memory: bytes, and for each window its start there, its text and its place in it.

    A very long text comes in parts that overlap by less than one window.
    """
    for begin in range(0, max(1, len(data) - LENGTH + 1), CHUNK_BYTES):
        part = data[begin:begin + CHUNK_BYTES + LENGTH - 1]
        first = np.maximum(offsets[:-1], begin)
        last = np.minimum(offsets[1:], begin + len(part)) - LENGTH
        counts = np.maximum(last - first + 1, 0)
        starts = ragged(first, counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        if len(starts):
            yield part, starts - begin, owner, starts - offsets[owner]


def earliest(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which entries are no later than all others of the same hash."""
    order = np.lexsort((places, ids, hashes))
    hashes, ids, places = hashes[order], ids[order], places[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    result = np.zeros(len(order), bool)
    result[order] = (ids == ids[head]) & (places == places[head])
    return result


def sparse_suffixes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """One suffix for each run of windows of a chunk: its key, its text and where its first window starts there."""
    for part, starts, owner, places in pieces(data, offsets):
        order = mix(gram_hashes(part)) >> PLACE_BITS << PLACE_BITS
        order |= np.arange(len(order), dtype=np.uint64)
        least = sliding_least(order, STARTS) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
        least = least.astype(np.int64)[starts]
        heads = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]))
        counts = np.diff(np.append(heads, len(starts)))
        before = least[heads] - starts[heads]
        keys = suffixes.suffix_keys(part, least[heads], before, counts + LENGTH - 1 - before)
        yield keys, owner[heads], places[heads]


def windows_of(keys: np.ndarray) -> np.ndarray:
    """How many windows each key stands for."""
    return keys[:, -2].astype(np.int64) + keys[:, -1] - LENGTH + 1


def found(ids: np.ndarray, at: np.ndarray, n: np.ndarray, window: np.ndarray | None = None) -> pa.RecordBatch:
    """Repeated windows, or with ``window`` (hashes) such as other ranges may hold too."""
    hashes = pa.nulls(len(ids), pa.int64()) if window is None else pa.array(window.view(np.int64))
    return pa.RecordBatch.from_pydict({"window": hashes, "id": pa.array(ids), "at": pa.array(at), "n": pa.array(n)})


def sampled_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle suffix of every text."""
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
            for keys, owner, _ in sparse_suffixes(data, offsets):
                texts, first, count = np.unique(owner, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": pa.array([k.tobytes() for k in keys[first + count // 2]], pa.binary())})


def sorted_run(waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of ``waiting`` and cut them at ``bounds``; of equal ones only the earliest stays, the others are repeats.

    Empties ``waiting``, so that the suffixes are held once, and twice while they are put in order.

    Equal suffixes of one place come from rows that repeat a text and count as one.
    """
    keys, ids, at = map(np.concatenate, zip(*waiting))
    waiting.clear()
    order = np.lexsort((at, ids))
    keys, ids, at = keys[order], ids[order], at[order]
    order = np.argsort(suffixes.as_strings(keys), kind="stable")
    keys, ids, at = keys[order], ids[order], at[order]
    again = suffixes.common_prefixes(keys) == suffixes.WIDTH
    moved = np.concatenate([[True], (ids[1:] != ids[:-1]) | (at[1:] != at[:-1])])
    later = again & moved
    rows = []
    if later.any():
        repeats = [suffixes.packed(x) for x in (windows_of(keys[later]), ids[later], at[later])]
        rows.append((int(ids[later][0] % (len(bounds) + 1)), 0, later.sum(), *repeats))
    keys, ids, at = keys[~again], ids[~again], at[~again]
    cuts = [0, *np.searchsorted(suffixes.as_strings(keys), bounds).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            size, coded = suffixes.front_coded(keys[a:b])
            rows.append((part, b - a, size, coded, suffixes.packed(ids[a:b]), suffixes.packed(at[a:b])))
    names = ["part", "count", "size", "keys", "ids", "places"]
    yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.binary() if i > 2 else pa.int64())
                                      for i, (name, column) in enumerate(zip(names, zip(*rows)))})


def sorted_runs(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Front-coded runs of the suffixes of all texts; a row whose ``count`` is 0 lists ``size`` repeats found on the way."""
    waiting, total = [], 0
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first, _, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
            for keys, owner, at in sparse_suffixes(data, offsets):
                waiting.append((keys, ids[first + owner], at))
                total += len(keys)
                if total >= RUN_KEYS:
                    yield from sorted_run(waiting, bounds)
                    total = 0
    if total:
        yield from sorted_run(waiting, bounds)


def taken_apart(entries: list[tuple[bytes, int, int, bool]]) -> Iterator[pa.RecordBatch]:
    """Compare the single windows of suffixes; those that others may share elsewhere keep their hash."""
    keys = np.frombuffer(b"".join(e[0] for e in entries), np.uint8).reshape(-1, suffixes.WIDTH)
    ids, at = (np.array([e[i] for e in entries], np.int64) for i in (1, 2))
    shared = np.array([e[3] for e in entries])
    text = np.concatenate([keys[:, suffixes.RIGHT:-2], keys[:, :suffixes.RIGHT]], 1)
    counts = windows_of(keys)
    begin = np.arange(len(keys)) * text.shape[1] + suffixes.LEFT - keys[:, -2]
    row, step = np.repeat(np.arange(len(keys)), counts), ragged(np.zeros(len(keys), np.int64), counts)
    hashes = window_hashes(gram_hashes(text.reshape(-1)))[begin[row] + step]
    places = at[row] + step
    first = earliest(hashes, ids[row], places)
    heads = ~first & np.concatenate([[True], first[:-1] | (row[1:] != row[:-1])])
    lengths = np.add.reduceat(~first, np.flatnonzero(heads)) if heads.any() else np.zeros(0, np.int64)
    yield found(ids[row][heads], places[heads], lengths.astype(np.int64))
    open_ = first & shared[row]
    yield found(ids[row][open_], places[open_], np.ones(open_.sum(), np.int64), hashes[open_])


def repeats_in_range(runs: list[Iterator[suffixes.Entry]], cut: set[bytes]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a range and find repeats; ``cut`` holds the grams that lie in several ranges."""
    again, group, entries = [], [], []
    whole = True

    def close() -> None:
        """Keep the suffixes of a gram if they differ or may have partners elsewhere."""
        elsewhere = not whole or bool(group) and group[0][0][:GRAM] in cut
        if len(group) > 1 or elsewhere:
            entries.extend((*entry, elsewhere) for entry in group)
        group.clear()

    for key, shared, owner, place in suffixes.merged(runs):
        if shared == suffixes.WIDTH and group:
            _, *before = group[-1]
            if before == [owner, place]:
                continue
            later = max(before, [owner, place])
            group[-1] = (key, *min(before, [owner, place]))
            again.append((*later, key[-2] + key[-1] - LENGTH + 1))
            continue
        if shared < GRAM:
            close()
            whole = True
        elif len(group) >= OPEN_KEYS:
            # A very common gram: its parts meet again by window.
            whole = False
            close()
        group.append((key, owner, place))
        if len(entries) >= APART_KEYS:
            yield from taken_apart(entries)
            entries.clear()
        if len(again) >= OPEN_KEYS:
            yield found(*np.array(again, np.int64).T)
            again.clear()
    close()
    if entries:
        yield from taken_apart(entries)
    if again:
        yield found(*np.array(again, np.int64).T)


def merged_ranges(batches: Iterator[pa.RecordBatch], cut: set[bytes]) -> Iterator[pa.RecordBatch]:
    """Repeats in every range of a partition, whose rows are sorted by range."""
    part, runs = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if not row["count"]:
                yield found(*(suffixes.unpacked(row["size"], row[name]) for name in ("ids", "places", "keys")))
                continue
            if row["part"] != part:
                yield from repeats_in_range(runs, cut)
                part, runs = row["part"], []
            runs.append(suffixes.run_entries(row["count"], row["size"], row["keys"], row["ids"], row["places"]))
    yield from repeats_in_range(runs, cut)


def range_bounds(plain: DataFrame, least: int) -> tuple[int, np.ndarray]:
    """How many ranges the suffixes need, ``least`` or more, and keys that cut them into about equal ones.

    The keys come from a sample of at most 2 * SAMPLED texts per range.
    """
    texts, size = plain.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = max(least, -(-size // RANGE_BYTES))
    wanted = SAMPLED * ranges
    sample = plain.sample(min(1.0, wanted / max(1, texts)), seed=1).mapInArrow(sampled_suffixes, "key binary")
    keys = sorted(bytes(row.key) for row in sample.limit(2 * wanted).collect())
    picked = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []
    return ranges, np.array(picked, f"S{suffixes.WIDTH}")


def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated windows, with the number of bytes and of runs of bytes removed."""
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
            lists = batch.column("repeats").slice(first, end - first)
            entries = lists.flatten()
            text = np.repeat(np.arange(end - first), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            begin = offsets[text] + entries.field("at").to_numpy()
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + entries.field("n").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            heads = gone & (edge[:-1] | np.concatenate([[True], ~gone[:-1]])[:len(gone)])
            removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
            spans = np.concatenate([[0], np.cumsum(heads)])[offsets]
            kept = data[~gone].tobytes()
            ends = (offsets - removed).tolist()
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").slice(first, end - first), "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed), "n_spans": np.diff(spans),
                "kept": pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte goes if it lies in a string of LENGTH bytes that also starts earlier:
    in a text of a smaller key, or before in the same text.  A NULL text counts
    as empty.  Rows that repeat a key must repeat its text and are judged as one
    text; different texts under one key are an error.  Rows without a key are
    left out.
    """
    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    require_one_text(plain, key)
    ranges, bounds = range_bounds(plain, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cut = {bound[:GRAM] for bound in bounds.tolist()}
    runs = plain.mapInArrow(lambda batches: sorted_runs(batches, bounds),
                            "part long, count long, size long, keys binary, ids binary, places binary")
    merged = runs.repartitionById(ranges, F.col("part").cast("int")).sortWithinPartitions("part") \
        .mapInArrow(lambda batches: merged_ranges(batches, cut), FOUND)
    merged = stored(merged, "repeats")
    place = F.struct("id", "at")
    shared = merged.where("window IS NOT NULL") \
        .withColumn("repeat", place > F.min(place).over(Window.partitionBy("window"))).where("repeat")
    repeats = merged.where("window IS NULL").union(shared.drop("repeat")) \
        .groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("repeats"))
    return plain.join(repeats, "id", "left") \
        .mapInArrow(remainders, "id long, n_bytes long, n_removed long, n_spans long, kept binary") \
        .withColumnRenamed("id", key)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    left = without_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
