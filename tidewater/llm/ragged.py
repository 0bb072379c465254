"""Vectorised helpers for batches of texts: byte slices, hashing and ragged gathers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
# Code points that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes.

    Yields ``(first_row, end_row, data, offsets)``: the rows' UTF-8 bytes and
    where each row starts and ends in them.  A NULL counts as an empty text; a
    row longer than ``most`` comes alone and whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    rows = len(column)
    if not rows:
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(ends, ends[first] + most, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end, data[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of each slice, one slice after the other."""
    counts = np.asarray(counts, np.int64)
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.repeat(np.asarray(starts, np.int64) - before, counts) + np.arange(total, dtype=np.int64)


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte slices that follow one another without overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = ragged(np.zeros(len(starts), np.int64), lengths)
    keys = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    gaps = int(lengths.sum()) != len(data)
    values = BYTE_KEYS[data[ragged(starts, lengths)] if gaps else data] * keys[place]
    sums = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64))


def word_slices(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between blanks: where each starts and ends, and how many each text has."""
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    inside = ~blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, ends, counts


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = 250_000) -> np.ndarray:
    """Hashes of words, ``most`` at a time, so that a very long text needs no more memory per byte than its own."""
    parts = [slice_hashes(data, starts[i:i + most], ends[i:i + most]) for i in range(0, len(starts), most)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray,
                 kept: np.ndarray) -> list[bytes]:
    """Each text's ``kept`` words, joined by one blank; ``counts`` tells how many words each text has."""
    before = np.concatenate([[0], np.cumsum(kept)])
    firsts = before[np.concatenate([[0], np.cumsum(counts)])]
    starts, ends = starts[kept], ends[kept]
    # Every word comes with the byte that follows it, which then becomes a blank.
    lengths = ends - starts + 1
    stops = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.empty(stops[-1], np.uint8)
    for i in range(0, len(starts), 250_000):
        part = slice(i, i + 250_000)
        places = ragged(starts[part], lengths[part])
        joined[stops[i]:stops[i] + len(places)] = data[np.minimum(places, len(data) - 1)]
    joined[stops[1:] - 1] = 32
    whole, cuts = joined.tobytes(), stops[firsts].tolist()
    return [whole[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]
