"""Cut texts into the pieces that byte-level BPE merges within.

The rule is the published byte-level BPE split: contractions, then letters,
digits or other signs, each with at most one blank before it, then runs of white
space that leave their last blank to the next piece.  It is stated here on
character classes, so that a whole batch of texts is cut at once.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    kinds = np.frombuffer(kinds.encode(), np.uint8)
    table = np.full(len(kinds), OTHER, np.uint8)
    table[kinds == ord("L")] = LETTER
    table[kinds == ord("N")] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces start in ``points`` (code points of texts one after the other).

    ``first`` marks the first code point of every text.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = classes[points]
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last character of white space before other text leaves the run; a blank joins that text.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:])
    starts[last] = True
    starts[last + 1] = points[last] != 0x20
    # Contractions: an apostrophe that starts a piece, with letters right after it.
    at = np.flatnonzero((points[:-1] == ord("'")) & starts[:-1] & (kind[1:] == LETTER) & ~first[1:])
    if len(at):
        one = points[at + 1]
        third = np.minimum(at + 2, n - 1)
        two = np.where((at + 2 < n) & ~first[third], points[third], 0)
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) \
            | (one == ord("l")) & (two == ord("l"))
        short = np.isin(one, [ord(c) for c in "stmd"])
        at, length = at[long | short], np.where(long, 3, 2)[long | short]
        starts[at + 1] = False
        ends = at + length
        starts[ends[ends < n]] = True
    return np.flatnonzero(starts)
