from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from texts import documents, odd_documents, sentence
from tidewater.llm import periodic, ragged


def expected(words):
    """All runs by trying every period."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q):
                smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, q))
                if not smaller:
                    found.append((start, length, q))
            start = end + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def runs_in(texts):
    counts = np.array([len(t) for t in texts], np.int64)
    words = ragged.mix(np.array([ord(w) for t in texts for w in t], np.uint64))
    found = dict(periodic.text_runs(words, counts))
    return [found.get(i, []) for i in range(len(texts))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 9)), max_size=5), max_size=4))
def test_every_run_is_found_once(parts):
    texts = ["".join(unit * times for unit, times in text) for text in parts]
    assert runs_in(texts) == [expected(t) for t in texts]


def test_documents(spark):
    rng = random.Random(2)
    rows = [(r[0], r[1]) for r in odd_documents()]
    for i in range(60):
        unit = sentence(rng, rng.randint(1, 12))
        rows.append((1000 + i, f"{sentence(rng, rng.randint(0, 9))} {' '.join([unit] * rng.randint(1, 9))}\n{sentence(rng, 3)}"))
    rows += [(1000, "a b " * 9), (1000, "a b " * 9)]
    got = periodic.periodic_runs(documents(spark, [(*r, None, None, None) for r in rows])).collect()
    plain = {}
    for doc_id, text in rows:
        words = (text or "").split()
        runs = expected(words) if len(words) < 5000 else []
        plain.setdefault(doc_id, []).append((len(words), runs, collapsed(words, runs)))
    found = {}
    for r in got:
        found.setdefault(r.doc_id, []).append((r.n_words, [tuple(x) for x in r.runs], r.collapsed))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in plain.items()}


def test_very_long_periodic_text():
    unit = [chr(200 + i) for i in range(300)]
    text = ["x", "y"] + unit * 400 + ["z"]
    assert runs_in([text]) == [[(2, 120_000, 300)]]


def test_no_rows(spark):
    assert periodic.periodic_runs(documents(spark, [])).collect() == []
