"""Byte-level BPE encoding and decoding by speculation and verification.

Each distinct piece of text is first cut greedily into the longest vocabulary
entries.  A cut is the true BPE result exactly when no merge could have crossed
any of its inner borders, which is tested for all adjacent pairs of a batch at
once; only pieces that fail the test are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import pretokens
from tidewater.llm.ragged import ragged, slice_hashes, text_chunks
from tidewater.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
NEVER = np.int64(1) << 40
#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Bytes up to which pieces are cut and merged many at a time.
SHORT = 100


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Vocabulary:
    """Entries, merges and special tokens of one vocabulary file, as arrays and maps."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        names = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*names.values(), *self.special.values()]) + 1
        self.entries = [b""] * size
        for name, i in names.items():
            self.entries[i] = bytes(letters[c] for c in name)
        self.ids = {entry: i for i, entry in enumerate(self.entries) if entry}
        for name, i in self.special.items():
            self.entries[i] = name.encode()
        self.longest = max(map(len, self.ids))
        self.classes = pretokens.character_classes()
        # rank: when an entry is made; parts: what it is made of (itself for single bytes)
        self.rank = np.full(size, -1, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = names[a + b]
            self.merges[names[a], names[b]] = (rank, made)
            self.rank[made], self.left[made], self.right[made] = rank, names[a], names[b]
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.made = np.array([made for _, made in self.merges.values()], np.int64)
        self.size = size
        # An entry that BPE never makes out of its own bytes can't be proposed.
        made = np.flatnonzero(self.rank >= 0)
        whole = self.compatible(self.left[made], self.right[made], self.rank[made])
        for i in made[~whole]:
            if merge_exactly(self.entries[i], self) != [i]:
                del self.ids[self.entries[i]]
        self.grow_tree()

    def grow_tree(self) -> None:
        """The prefix tree of all entries: steps as sorted ``node * 256 + byte``, and entries by node."""
        nodes = {b"": 0}
        for entry in self.ids:
            for end in range(len(entry), 0, -1):
                if entry[:end] in nodes:
                    break
                nodes[entry[:end]] = len(nodes)
        keys = np.array([nodes[p[:-1]] * 256 + p[-1] for p in nodes if p], np.int64)
        order = np.argsort(keys)
        self.steps, self.next_nodes = keys[order], order + 1
        self.accepts = np.array([self.ids.get(p, -1) for p in nodes], np.int64)

    def step(self, nodes: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node below each node along a byte, or -1."""
        keys = nodes * 256 + byte
        at = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
        return np.where(self.steps[at] == keys, self.next_nodes[at], -1)

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which entries ``a`` and ``b`` merge, or NEVER."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, below: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge (of a rank under ``below``) crosses the border between ``a`` and ``b``.

        Walks back in time: of the two parts that touch the border, the one made
        later is taken apart first.  A crossing merge happened if the two parts
        of some moment merge earlier than either was used up.
        """
        result = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), NEVER) if below is None else below.copy()
        while len(live):
            crossed = self.pair_rank(a, b) < limit
            result[live[crossed]] = False
            left_later = self.rank[a] > self.rank[b]
            # Equal pairs merge from the left, so the right-hand side yields to a tie.
            limit = np.where(left_later, self.rank[a], self.rank[b] + 1)
            going = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a = np.where(left_later, self.right[a], a)
            b = np.where(left_later, b, self.left[b])
            live, a, b, limit = live[going], a[going], b[going], limit[going]
        return result


def merge_exactly(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """BPE by definition: the pair of lowest rank merges first, from the left."""
    merges = vocabulary.merges
    parts: list[int | None] = [vocabulary.ids[piece[i:i + 1]] for i in range(len(piece))]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
    heapq.heapify(queue)
    # Ties of rank are of one pair, so the place decides after the made id.
    while queue:
        _, made, i, pair = heapq.heappop(queue)
        j = after[i]
        if j >= len(parts) or (parts[i], parts[j]) != pair:
            continue
        parts[i], parts[j] = made, None
        after[i] = after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < len(parts):
                near = (parts[k], parts[after[k]])
                if near in merges:
                    heapq.heappush(queue, (*merges[near], k, near))
    return [p for p in parts if p is not None]


def merge_together(data: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """BPE by definition for many short pieces at once: each round merges every piece's lowest pair."""
    singles = np.array([vocabulary.ids[bytes([b])] for b in range(256)], np.int64)
    parts, owner = singles[data], np.repeat(np.arange(len(counts)), counts)
    done = []
    while len(parts):
        ranks = np.full(len(parts), NEVER)
        same = owner[1:] == owner[:-1]
        ranks[:-1][same] = vocabulary.pair_rank(parts[:-1][same], parts[1:][same])
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        sizes = np.diff(np.append(starts, len(parts)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        over = lowest == NEVER
        if over.any():
            done.append((owner[over], parts[over]))
        hit = (ranks == lowest) & ~over
        # In a row of overlapping hits (equal parts) every second one merges, from the left.
        at = np.flatnonzero(hit)
        row = np.cumsum(np.concatenate([[True], np.diff(at) > 1])) - 1 if len(at) else at
        heads = at[np.searchsorted(row, row)] if len(at) else at
        at = at[(at - heads) % 2 == 0]
        parts[at] = vocabulary.made[ranks[at]]
        keep = ~over
        keep[at + 1] = False
        parts, owner = parts[keep], owner[keep]
    owner = np.concatenate([o for o, _ in done])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([p for _, p in done])[order], np.bincount(owner, minlength=len(counts))


def propose(data: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Cut many short pieces into longest vocabulary entries, one character of each per step."""
    ends = np.cumsum(counts)
    piece, at, ends = np.arange(len(counts)), ends - counts, ends
    node, reach, best, stop = np.zeros(len(counts), np.int64), at.copy(), np.full(len(counts), -1), at.copy()
    found = []
    while len(piece):
        inside = reach < ends
        following = vocabulary.step(node, data[np.minimum(reach, len(data) - 1)])
        going = inside & (following >= 0)
        node = np.where(going, following, 0)
        reach = reach + going
        entry = vocabulary.accepts[node]
        better = going & (entry >= 0)
        best, stop = np.where(better, entry, best), np.where(better, reach, stop)
        cut = ~going
        found.append((piece[cut], stop[cut], best[cut]))
        reach = np.where(cut, stop, reach)
        live = reach < ends
        live |= going
        piece, ends, node, reach, best, stop = (x[live] for x in (piece, ends, node, reach, best, stop))
    owner, stop, entry = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(stop)
    return entry[order], np.bincount(owner, minlength=len(counts))


def propose_alone(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Cut one long piece into longest vocabulary entries."""
    ids, at, tokens = vocabulary.ids, 0, []
    while at < len(piece):
        end = min(len(piece), at + vocabulary.longest)
        while (found := ids.get(piece[at:end])) is None:
            end -= 1
        tokens.append(found)
        at = end
    return tokens


def joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Put results for subsets of pieces, ``(which, ids, counts)``, into one result in order."""
    counts, starts, had = np.zeros(pieces, np.int64), np.zeros(pieces, np.int64), 0
    for which, ids, sizes in parts:
        counts[which] = sizes
        starts[which] = had + np.cumsum(sizes) - sizes
        had += len(ids)
    return np.concatenate([ids for _, ids, _ in parts])[ragged(starts, counts)], counts


def listed(which: np.ndarray, lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return which, np.array([t for x in lists for t in x], np.int64), np.array([len(x) for x in lists], np.int64)


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces one after the other, and how many each piece has."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    short = np.flatnonzero(sizes <= SHORT)
    long = np.flatnonzero(sizes > SHORT)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    starts = np.cumsum(sizes) - sizes
    parts = [listed(long, [propose_alone(pieces[i], vocabulary) for i in long])]
    if len(short):
        parts.append((short, *propose(data[ragged(starts[short], sizes[short])], sizes[short], vocabulary)))
    tokens, counts = joined(parts, len(pieces))
    owner = np.repeat(np.arange(len(pieces)), counts)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    good = vocabulary.compatible(tokens[inner], tokens[inner + 1])
    failed = np.unique(owner[inner[~good]])
    if not len(failed):
        return tokens, counts
    passed = np.ones(len(pieces), bool)
    passed[failed] = False
    short, long = failed[sizes[failed] <= SHORT], failed[sizes[failed] > SHORT]
    parts = [(np.flatnonzero(passed), tokens[np.repeat(passed, counts)], counts[passed]),
             listed(long, [merge_exactly(pieces[i], vocabulary) for i in long])]
    if len(short):
        parts.append((short, *merge_together(data[ragged(starts[short], sizes[short])], sizes[short], vocabulary)))
    return joined(parts, len(pieces))


class Encoder:
    """Encodes batches of texts, remembering the tokens of every distinct piece seen.

    ``encode_distinct`` turns a list of pieces into their ids and counts.
    """

    def __init__(self, encode_distinct, special: dict[str, int], classes: np.ndarray):
        self.encode_distinct = encode_distinct
        self.special = special
        self.marks = re.compile("|".join(map(re.escape, special)).encode()) if special else None
        self.classes = classes
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.pool = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.counts = np.zeros(1 << 16, np.int64)
        self.used = 0

    def remember(self, hashes: list[int], ids: np.ndarray, counts: np.ndarray) -> None:
        known = len(self.places)
        while len(self.starts) < known + len(hashes):
            self.starts, self.counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.counts))
        while len(self.pool) < self.used + len(ids):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.starts[known:known + len(hashes)] = self.used + np.cumsum(counts) - counts
        self.counts[known:known + len(hashes)] = counts
        self.used += len(ids)
        self.places.update(zip(hashes, range(known, known + len(hashes))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts given as bytes and offsets, and how many ids each text has."""
        cuts, marks = offsets[:-1], []
        if self.marks is not None:
            marks = [m.span() for m in self.marks.finditer(data.tobytes())]
            # A match that crosses from one text to the next isn't one.
            crosses = np.searchsorted(offsets, [a for a, _ in marks], "right") \
                != np.searchsorted(offsets, [b for _, b in marks], "left")
            marks = [m for m, c in zip(marks, crosses) if not c]
            cuts = np.concatenate([cuts, [x for m in marks for x in m]]).astype(np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(len(data) + 1, bool)
        first[cuts] = True
        starts = lead[pretokens.piece_starts(points, first[lead], self.classes)]
        if marks:
            inside = np.zeros(len(data) + 1, np.int8)
            for a, b in marks:
                inside[a + 1:b] = 1
            starts = starts[inside[starts] == 0]
        ends = np.append(starts[1:], len(data))
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        hashes, example, which = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.places) + len(hashes) > REMEMBERED:
            self.forget()
        hashes = hashes.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.places]
        if new:
            raw = data.tobytes()
            at = example[new]
            pieces = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            self.remember([hashes[i] for i in new], *self.encode_distinct(pieces))
        place = np.fromiter(map(self.places.__getitem__, hashes), np.int64, len(hashes))[which]
        counts = self.counts[place]
        ids = self.pool[ragged(self.starts[place], counts)]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


def speculative_encoder(vocabulary: Vocabulary) -> Encoder:
    def encode_distinct(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = encode_pieces(pieces, vocabulary)
        starts = np.cumsum(counts) - counts
        for i, piece in enumerate(pieces):
            if piece[:1] == b"<" and piece.decode("utf-8", "replace") in vocabulary.special:
                ids[starts[i]] = vocabulary.special[piece.decode()]
                ids[starts[i] + 1:starts[i] + counts[i]] = -1
                counts[i] = 1
        return ids[ids >= 0], counts
    return Encoder(encode_distinct, vocabulary.special, vocabulary.classes)


class Pieces:
    """Byte strings looked up by id, many at a time."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        """The joined entries of each run of ``counts`` ids."""
        sizes = self.sizes[ids]
        data = self.data[ragged(self.starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        for a, b in zip(ends, ends[1:]):
            yield data[a:b]


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoded(batches: Iterator[pa.RecordBatch], encoder: Encoder, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    """Batches with the token ids of ``text`` as a new last column ``ids``."""
    for batch in batches:
        kept = [c for c in batch.schema.names if c != ids]
        for first, end, data, offsets in text_chunks(batch.column(text)):
            tokens, counts = encoder.encode(data, offsets)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                                             pa.array(tokens, pa.int32()))
            rows = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), lists], [*kept, ids])


def decoded(batches: Iterator[pa.RecordBatch], entries: list[bytes], ids: str, text: str) -> Iterator[pa.RecordBatch]:
    """Batches with the text of ``ids`` as a new last column ``text``."""
    pieces = Pieces(entries)
    for batch in batches:
        kept = [c for c in batch.schema.names if c != text]
        lists = batch.column(ids)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        texts = [t.decode("utf-8", "replace") for t in pieces.join(lists.flatten().to_numpy(), counts)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                         [*kept, text])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of column ``text`` as an array column ``ids``.

    A NULL or empty text has no ids.  Other columns stay as they are; a column
    already called ``ids`` is replaced.
    """
    schema = docs.drop(ids).withColumn(ids, F.array(F.lit(0))).schema
    return docs.mapInArrow(lambda batches: encoded(batches, speculative_encoder(vocabulary), text, ids), schema)


def decode_texts(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the array column ``ids`` stands for; bytes that aren't UTF-8 become U+FFFD.

    A NULL array gives an empty text; ids outside the vocabulary are an error.
    """
    entries = vocabulary.entries
    schema = docs.drop(text).withColumn(text, F.lit("")).schema
    return docs.mapInArrow(lambda batches: decoded(batches, entries, ids, text), schema)


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to.

    Encodes, decodes and digests batch by batch in one task, so that ids and
    decoded texts don't leave it.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Pieces([b"%d," % i for i in range(len(vocabulary.entries))])
        tokens = encoded(batches, speculative_encoder(vocabulary), "text", "ids")
        for batch in decoded(tokens, vocabulary.entries, "ids", "decoded"):
            lists = batch.column("ids")
            counts = lists.value_lengths().to_numpy(zero_copy_only=False)
            written = numbers.join(lists.flatten().to_numpy(), counts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": [hashlib.sha256(n[:-1]).hexdigest() for n in written],
                "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in batch.column("decoded").to_pylist()],
            })
    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests show both directions without storing the ids."""
    return token_digests(read_table(spark, sf_dir, "documents"), Vocabulary(vocabulary_path()))
