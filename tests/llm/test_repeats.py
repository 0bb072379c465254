from __future__ import annotations

import hashlib
import random

import pytest
from texts import documents, odd_documents, saved, sentence
from tidewater.llm import ragged, repeats


def expected(rows):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def check(spark, rows, folder):
    got = repeats.repeated_passages(spark, saved(documents(spark, rows), folder)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)


def passages():
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (12, 25, 60, 300)]
    rows = []
    for i in range(120):
        parts = [sentence(rng, rng.randint(0, 40)) for _ in range(3)]
        for text in rng.sample(shared, 2):
            cut = rng.randint(0, len(text) // 2)
            parts.insert(rng.randint(0, 3), text[cut:len(text) - rng.choice([0, 0, cut // 3])])
        rows.append((i * 7 % 120, " ".join(parts), None, None, None))
    return rows + [(500, "ab" * 400, None, None, None), (501, "x" * 99, None, None, None), (502, "x" * 300, None, None, None)]


def test_matches_a_plain_scan(spark, tmp_path):
    check(spark, passages() + [(1000 + r[0], *r[1:]) for r in odd_documents()], tmp_path)


def test_long_texts_come_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 500)
    monkeypatch.setattr(ragged.text_chunks, "__defaults__", (500,))
    check(spark, passages(), tmp_path)


def test_ranges_follow_the_size_of_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "RANGE_BYTES", 5000)
    texts = spark.createDataFrame([r[:2] for r in passages()], "id long, text string")
    assert repeats.range_bounds(texts, 8)[0] == -(-sum(len(r[1].encode()) for r in passages()) // 5000) > 8
    check(spark, passages(), tmp_path)


def test_few_rows(spark, tmp_path):
    check(spark, [], tmp_path)
    again = documents(spark, [(1, "same text " * 9, None, None, None)] * 2)
    assert [r.n_removed for r in repeats.without_repeats(again).collect()] == [0, 0]
    with pytest.raises(ValueError):
        repeats.without_repeats(documents(spark, [(1, "a", None, None, None), (1, "b", None, None, None)]))


@pytest.mark.parametrize("parts", [1, 4])
def test_repeated_rows_are_one_text(spark, parts):
    rng = random.Random(5)
    text, other = sentence(rng, 80), sentence(rng, 80)
    rows = [(1, text), (1, text), (1, text), (2, other + text), (2, other + text), (3, other)]
    docs = documents(spark, [(*row, None, None, None) for row in rows]).repartition(parts)
    got = sorted((r.doc_id, r.kept.decode()) for r in repeats.without_repeats(docs).collect())
    assert got == [(1, text)] * 3 + [(2, other)] * 2 + [(3, "")]
