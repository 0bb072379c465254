from __future__ import annotations

import random

import numpy as np
from tidewater.llm import suffixes


def keys(rng: random.Random, count: int) -> np.ndarray:
    """Suffixes of made-up bytes with many common prefixes, zeros included."""
    data = np.array([rng.choice([0, 0, 0, 1, 255]) for _ in range(2000)], np.uint8)
    starts = np.array([rng.randrange(80, 1800) for _ in range(count)])
    before, after = (np.array([rng.randint(a, b) for _ in range(count)]) for a, b in ((0, 72), (28, 100)))
    found = suffixes.suffix_keys(data, starts, before, after)
    return found[np.argsort(suffixes.as_strings(found), kind="stable")]


def test_front_coded_runs_come_back():
    for count in (1, 2, 500):
        run = keys(random.Random(count), count)
        back, shared = suffixes.decoded(count, *suffixes.front_coded(run))
        assert back == run.tobytes() and shared == suffixes.common_prefixes(run).tolist()


def test_merge_sorts_and_tells_common_prefixes():
    rng = random.Random(3)
    for sizes in ([], [5], [40, 1, 300], [70] * 9):
        runs = [keys(rng, size) for size in sizes]
        coded = [suffixes.run_entries(len(r), *suffixes.front_coded(r), *[suffixes.packed(np.arange(len(r)))] * 2) for r in runs]
        result = list(suffixes.merged(coded))
        expected = sorted(row.tobytes() for run in runs for row in run)
        assert [entry[0] for entry in result] == expected
        if expected:
            rows = np.frombuffer(b"".join(expected), np.uint8).reshape(-1, suffixes.WIDTH)
            assert [entry[1] for entry in result] == suffixes.common_prefixes(rows).tolist()
