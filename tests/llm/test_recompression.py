from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from texts import documents, odd_documents, saved, sentence
from tidewater.llm import ragged, recompression


def expected(rows):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        result[doc_id] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return result


def check(spark, rows, folder):
    got = recompression.repeated_words(spark, saved(documents(spark, rows), folder)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)


def passages(vocabulary=None):
    """Made-up texts that share parts of passages; a small vocabulary gives many short repeats."""
    rng = random.Random(3)

    def prose(words):
        return " ".join(rng.choices(vocabulary, k=words)) if vocabulary else sentence(rng, words)

    shared = [prose(n) for n in (15, 20, 25, 80, 400)]
    rows = []
    for i in range(150):
        parts = [prose(rng.randint(0, 40)) for _ in range(3)]
        for text in rng.sample(shared, 2):
            words = text.split()
            cut = rng.randint(0, len(words) // 2)
            parts.insert(rng.randint(0, 3), " ".join(words[cut:len(words) - rng.choice([0, 0, cut // 3])]))
        rows.append((i * 7 % 150, rng.choice([" ", "\n", " \t "]).join(parts), None, None, None))
    return rows + [(500, "ab " * 90, None, None, None), (501, "x " * 19, None, None, None),
                   (502, "x " * 60, None, None, None), (503, "x y " * 60, None, None, None),
                   (504, "  x" * 30, None, None, None)]


def test_matches_a_plain_scan(spark, tmp_path):
    check(spark, passages() + [(1000 + r[0], *r[1:]) for r in odd_documents()], tmp_path)


def test_few_distinct_words(spark, tmp_path):
    check(spark, passages(["a", "b", "c"]), tmp_path)


def test_long_texts_come_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recompression, "PART_WORDS", 50)
    monkeypatch.setattr(ragged.text_chunks, "__defaults__", (500,))
    check(spark, passages(), tmp_path)


def test_empty_table(spark, tmp_path):
    check(spark, [], tmp_path)


@pytest.mark.parametrize("parts", [1, 4])
def test_repeated_rows_are_one_text(spark, parts):
    rng = random.Random(5)
    text, other = sentence(rng, 50), sentence(rng, 50)
    rows = [(1, text), (1, text), (1, text), (2, f"{other} {text}"), (2, f"{other} {text}"), (3, other), (None, text)]
    docs = documents(spark, [(*row, None, None, None) for row in rows]).repartition(parts)
    got = sorted((r.doc_id, r.kept) for r in recompression.without_repeated_words(docs).collect())
    assert got == [(1, text)] * 3 + [(2, other)] * 2 + [(3, "")]
    with pytest.raises(ValueError):
        recompression.without_repeated_words(documents(spark, [(1, "a", None, None, None), (1, "b", None, None, None)]))


def test_equal_windows_have_equal_groups():
    rng = np.random.default_rng(1)
    words = ragged.mix(rng.integers(0, 4, 3000).astype(np.uint64))
    passage = ragged.mix(rng.integers(0, 4, 60).astype(np.uint64))
    places = (0, 700, 1500, 2940)
    for at in places:
        words[at:at + 60] = passage
    keys, _ = recompression.window_groups(words)
    for at in places[1:]:
        assert (keys[at:at + 41] == keys[:41]).all()
