"""Find periodic runs of words: stretches that repeat their first few words over and over.

The suffixes of a text that share their first words with another are sorted.
Neighbours are then united from the longest common prefix down, and every class
keeps its positions in order.  Two positions that become neighbours in a class
when it shares a prefix of n words, and lie d <= n words apart, start a run of
period d.  Each run is seeded once, by its first two periods.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.ragged import joined_words, text_chunks, word_hashes, word_slices

#: A run has so many words at least, and so many periods.
WORDS, PERIODS = 6, 4
#: Words that the first two periods of every run share at least.
GRAM = WORDS - 1
RUN = "struct<start:long,length:long,period:long>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Places:
    """An ordered set of positions, in blocks so that adding stays cheap in long texts."""

    BLOCK = 2000

    def __init__(self, place: int):
        self.blocks, self.size = [[place]], 1

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self.blocks)

    def add(self, place: int) -> tuple[int, int]:
        """Add a position and return its neighbours, -1 where it has none."""
        blocks = self.blocks
        b = bisect_left(blocks, place, key=lambda block: block[-1]) if len(blocks) > 1 else 0
        if b == len(blocks):
            b -= 1
        block = blocks[b]
        i = bisect_left(block, place)
        before = block[i - 1] if i else blocks[b - 1][-1] if b else -1
        after = block[i] if i < len(block) else blocks[b + 1][0] if b + 1 < len(blocks) else -1
        block.insert(i, place)
        self.size += 1
        if len(block) > self.BLOCK:
            blocks[b:b + 1] = [block[:self.BLOCK // 2], block[self.BLOCK // 2:]]
        return before, after


def tied(ordered: np.ndarray) -> np.ndarray:
    """Which of sorted values occur more than once."""
    same = ordered[1:] == ordered[:-1]
    return (np.append(same, False) | np.append(False, same))[:len(ordered)]


def repeated_grams(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions whose next GRAM words also stand elsewhere in the same text."""
    if len(words) < GRAM:
        return np.zeros(0, np.int64)
    many = len(words) - GRAM + 1
    grams = owner[:many].astype(np.uint64)
    for k in range(GRAM):
        grams = grams * FACTOR + words[k:many + k]
        grams ^= grams >> np.uint64(29)
    inside = np.flatnonzero(owner[:many] == owner[GRAM - 1:])
    order = np.argsort(grams[inside])
    return np.sort(inside[order[tied(grams[inside[order]])]])


def suffix_order(words: np.ndarray, owner: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sort the suffixes that start at ``chosen``, text by text, by doubling the length that is compared.

    ``chosen`` must hold every position whose next GRAM words are repeated in its text.
    """
    count = len(words)
    ends = np.searchsorted(owner, owner[chosen], "right")
    further = chosen + GRAM
    places = np.union1d(chosen, further[further < ends])
    columns = []
    for k in range(GRAM):
        at = np.minimum(places + k, count - 1)
        columns.append(np.where((places + k < count) & (owner[at] == owner[places]), words[at], np.uint64(0)))
    order = np.lexsort((*columns[::-1], owner[places]))
    new = np.ones(len(places), bool)
    for column in (*columns, owner[places]):
        column = column[order]
        new[1:] &= column[1:] == column[:-1]
    new[1:] = ~new[1:]
    # The rank of a suffix is the place of its class among all; 0 stands for the end of the text.
    ranks = np.zeros(count + 1, np.int64)
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    ranks[places[order]] = first + 1
    open_, length = chosen, GRAM
    while True:
        own = ranks[open_]
        order = np.argsort(own, kind="stable")
        open_, own = open_[order], own[order]
        again = tied(own)
        open_, own = open_[again], own[again]
        if not len(open_):
            break
        ahead = np.minimum(open_ + length, count)
        nearer = (ahead < count) & (owner[np.minimum(ahead, count - 1)] == owner[open_])
        ahead = np.where(nearer, ranks[ahead], 0)
        order = np.lexsort((ahead, own))
        open_, own, ahead = open_[order], own[order], ahead[order]
        at = np.arange(len(own))
        head = np.maximum.accumulate(np.where(np.append(True, own[1:] != own[:-1]), at, 0))
        part = np.maximum.accumulate(np.where(np.append(True, (own[1:] != own[:-1]) | (ahead[1:] != ahead[:-1])), at, 0))
        ranks[open_] = own + part - head
        length *= 2
    return chosen[np.argsort(ranks[chosen], kind="stable")]


def common_prefixes(words: list[int], order: list[int]) -> list[tuple[int, int, int]]:
    """Neighbouring suffixes with the number of words they share, if that is GRAM or more; ``words`` is one text."""
    before = dict(zip(order[1:], order))
    result, shared, last, count = [], 0, -2, len(words)
    for i in sorted(order):
        j = before.get(i)
        # The suffix one word further shares at least one word less, if its partner is in the order too.
        shared = shared - 1 if i == last + 1 and shared > GRAM else 0
        last = i
        if j is None:
            shared = 0
            continue
        most = count - max(i, j)
        while shared < most and words[i + shared] == words[j + shared]:
            shared += 1
        if shared >= GRAM:
            result.append((shared, i, j))
    return result


def runs_of(words: list[int], order: list[int]) -> list[tuple[int, int, int]]:
    """All runs of one text as start, length and period, in this order; ``order`` holds its sorted suffixes."""
    classes: dict[int, Places] = {}
    found = []
    for shared, i, j in sorted(common_prefixes(words, order), reverse=True):
        large, small = classes.get(i) or Places(i), classes.get(j) or Places(j)
        if large.size < small.size:
            large, small = small, large
        own = list(small)
        for last, place, following in zip([-1, *own], own, [*own[1:], len(words)]):
            before, after = large.add(place)
            # Only neighbours from the other class are new, and only if none of this one comes between.
            pairs = [(before, place)] * (before != last) + [(place, after)] * (0 <= after < following)
            for left, right in pairs:
                period = right - left
                if shared + period >= max(WORDS, PERIODS * period) and (not left or words[left - 1] != words[right - 1]):
                    found.append((left, shared + period, period))
            classes[place] = large
        for place in (i, j):
            classes[place] = large
    return sorted(set(found))


def text_runs(words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """The runs of each text that may have any."""
    owner = np.repeat(np.arange(len(counts)), counts)
    chosen = repeated_grams(words, owner)
    if not len(chosen):
        return
    order = suffix_order(words, owner, chosen)
    texts, first = np.unique(owner[order], return_index=True)
    begin = np.cumsum(counts) - counts
    for text, part in zip(texts.tolist(), np.split(order, first[1:])):
        start = begin[text]
        runs = runs_of(words[start:start + counts[text]].tolist(), (part - start).tolist())
        if runs:
            yield text, runs


def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, end_row, data, offsets in text_chunks(batch.column("text")):
            starts, ends, counts = word_slices(data, offsets)
            begin = np.cumsum(counts) - counts
            found = dict(text_runs(word_hashes(data, starts, ends), counts))
            change = np.zeros(len(starts) + 1, np.int64)
            for text, runs in found.items():
                for start, length, period in runs:
                    change[begin[text] + start + period] += 1
                    change[begin[text] + start + length] -= 1
            kept = np.cumsum(change)[:-1] <= 0
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(i, ())]
                    for i in range(end_row - first_row)]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").slice(first_row, end_row - first_row), "n_words": counts,
                "runs": pa.array(runs, kind),
                "collapsed": pa.array(joined_words(data, starts, ends, counts, kept), pa.binary()).cast(pa.string())})


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_words``, its ``runs`` by start and period, and the ``collapsed`` text.

    A run is a stretch in which words ``period`` apart are equal for at least
    PERIODS periods and WORDS words; no shorter period fits and no neighbouring
    word extends it.  Words count from 0.  ``collapsed`` keeps the words outside
    of runs and the first period of each, joined by one blank.  A NULL text has no
    words.  Rows are judged alone, so repeated or missing keys don't matter.  One
    text at a time must fit a task's memory, at about 60 bytes for each of its own.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .mapInArrow(with_runs, f"key {kind}, n_words long, runs array<{RUN}>, collapsed string") \
        .withColumnRenamed("key", key)
