"""Sorted runs of suffixes: front coding for their exchange and a merge that uses common prefixes.

A suffix travels as a key of WIDTH bytes: up to RIGHT bytes from its start on,
up to LEFT bytes before it, and the lengths of both, so that equal keys mean
equal bytes on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LEFT, RIGHT = 72, 100
WIDTH = LEFT + RIGHT + 2
#: Keys that are compared or unpacked at a time.
BLOCK = 1000

#: A key, how many bytes it shares with the key before, and the text and place it stands for.
Entry = tuple[bytes, int, int, int]


def codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=3)


def inside(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which bytes of each key belong to its text."""
    column = np.arange(WIDTH)
    right = column < after[:, None]
    left = (column >= RIGHT + LEFT - before[:, None].astype(np.int64)) & (column < RIGHT + LEFT)
    return right | left


def suffix_keys(data: np.ndarray, starts: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Keys of the suffixes at ``starts`` with ``before`` bytes to their left and ``after`` from them on."""
    padded = np.concatenate([np.zeros(LEFT, np.uint8), data, np.zeros(RIGHT, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, LEFT + RIGHT)[starts]
    keys = np.empty((len(starts), WIDTH), np.uint8)
    keys[:, :RIGHT], keys[:, RIGHT:-2] = around[:, LEFT:], around[:, :LEFT]
    keys *= inside(before, after)
    keys[:, -2], keys[:, -1] = before, after
    return keys


def as_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{WIDTH}").reshape(-1)


def common_prefixes(keys: np.ndarray) -> np.ndarray:
    """How many bytes each key shares with the one before; 0 for the first."""
    shared = np.zeros(len(keys), np.uint8)
    for i in range(1, len(keys), BLOCK):
        differ = keys[i:i + BLOCK] != keys[i - 1:i - 1 + BLOCK][:len(keys) - i]
        shared[i:i + BLOCK] = np.where(differ.any(1), differ.argmax(1), WIDTH)
    return shared


def front_coded(keys: np.ndarray) -> tuple[int, bytes]:
    """Sorted keys without the bytes they share with their predecessors, and the size before compression."""
    shared = common_prefixes(keys)
    shared[:1] = 0
    tails = keys[inside(keys[:, -2], keys[:, -1]) & (np.arange(WIDTH) >= shared[:, None])]
    plain = np.concatenate([shared, keys[:, -2], keys[:, -1], tails])
    return len(plain), codec().compress(plain, asbytes=True)


def decoded(count: int, size: int, coded: bytes) -> tuple[bytes, list[int]]:
    """The keys of a front-coded run, one after the other, and their common prefixes."""
    plain = np.frombuffer(codec().decompress(coded, size, asbytes=True), np.uint8)
    shared, before, after = plain[:3 * count].reshape(3, count)
    keys = np.zeros((count, WIDTH), np.uint8)
    keys[:, -2], keys[:, -1] = before, after
    keys[inside(before, after) & (np.arange(WIDTH) >= shared[:, None])] = plain[3 * count:]
    rows = np.arange(count)
    for column in range(int(shared.max(initial=0))):
        source = np.maximum.accumulate(np.where(shared <= column, rows, 0))
        keys[:, column] = keys[source, column]
    return keys.tobytes(), shared.tolist()


def packed(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers: first all their lowest bytes, then all the next ones."""
    return codec().compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), asbytes=True)


def unpacked(count: int, coded: bytes) -> np.ndarray:
    lowest_first = np.frombuffer(codec().decompress(coded, 8 * count, asbytes=True), np.uint8).reshape(8, count)
    return np.ascontiguousarray(lowest_first.T).view(np.int64).reshape(-1)


def run_entries(count: int, size: int, coded: bytes, ids: bytes, places: bytes) -> Iterator[Entry]:
    keys, shared = decoded(count, size, coded)
    ids, places = unpacked(count, ids), unpacked(count, places)
    for first in range(0, count, BLOCK):
        part = slice(first, first + BLOCK)
        for i, entry in enumerate(zip(shared[part], ids[part].tolist(), places[part].tolist()), first):
            yield keys[i * WIDTH:(i + 1) * WIDTH], *entry


def merged(runs: list[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree.

    Every waiting key remembers how many bytes it shares with the key that beat
    it.  Of two keys, the one that shares more with the last winner comes first;
    only keys that share equally much are compared, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    ended = (b"", -1, 0, 0)
    heads = [next(run, ended) for run in runs] + [ended] * (leaves - len(runs))
    shared = [head[1] for head in heads]
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser of two runs."""
        at = shared[a]
        if at != shared[b]:
            return (a, b) if at > shared[b] else (b, a)
        if at < 0:
            return a, b
        x, y = heads[a][0], heads[b][0]
        if x == y:
            shared[b] = WIDTH
            return a, b
        while x[at:at + 16] == y[at:at + 16]:
            at += 16
        while x[at] == y[at]:
            at += 1
        if x[at] < y[at]:
            shared[b] = at
            return a, b
        shared[a] = at
        return b, a

    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while shared[best] >= 0:
        key, _, owner, place = heads[best]
        yield key, shared[best], owner, place
        heads[best] = head = next(runs[best], ended)
        shared[best] = head[1]
        node = (best + leaves) >> 1
        while node:
            other = losers[node]
            if shared[best] > shared[other]:
                pass
            elif shared[best] < shared[other]:
                best, losers[node] = other, best
            else:
                best, losers[node] = play(best, other)
            node >>= 1
