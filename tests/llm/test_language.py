from __future__ import annotations

import random
import zlib

import numpy as np
from texts import documents, odd_documents, saved
from tidewater.llm import language

WORDS = {"en": "the with and thing other house water that there".split(), "de": "und der nicht straße über schön haus eine auch".split(),
         "ru": "дом вода который это человек время".split()}


def rows(n=400):
    rng = random.Random(4)
    made = []
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        made.append((i, " ".join(rng.choices(WORDS[lang], k=30)), lang, None, None))
    return made


def test_held_out_accuracy_and_unknown_texts(spark, tmp_path):
    made = rows() + [(1000 + r[0], r[1], None, None, None) for r in odd_documents()]
    got = {r.doc_id: r for r in language.document_languages(spark, saved(documents(spark, made), tmp_path)).collect()}
    assert len(got) == len(made)
    for doc_id, text, lang, *_ in made:
        r = got[doc_id]
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        if lang:
            assert r.lang_pred == lang


def test_spans_of_mixed_text(spark):
    model = language.fit(documents(spark, rows()))
    text = "the house and water with that. и время это вода дом. und nicht eine schön auch"
    row = language.identify(documents(spark, [(1, text, None, None, None)]), model).first()
    assert [s.lang for s in row.spans] == ["en", "ru", "de"]
    assert text[row.spans[1].start:row.spans[1].end] == "и время это вода дом"


def test_path_is_best():
    import itertools
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 6, 1])
    scores = rng.normal(size=(10, 3)).astype(np.float32)
    labels = language.best_path(scores, counts, 1.0)

    def value(path, part):
        return sum(part[i, s] for i, s in enumerate(path)) - sum(a != b for a, b in zip(path, path[1:]))
    for start, n in zip(np.cumsum(counts) - counts, counts):
        part = scores[start:start + n]
        best = max(value(p, part) for p in itertools.product(range(3), repeat=int(n)))
        assert abs(value(labels[start:start + n].tolist(), part) - best) < 1e-4


def test_only_texts_without_a_language_go(spark):
    docs = documents(spark, rows() + [(9001, None, None, None, None), (9002, "12 34", "en", None, None)])
    docs = docs.withColumnRenamed("source", "score").withColumnRenamed("n_chars", "spans")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 400
    assert language.keep_identified(documents(spark, [])).count() == 0


def test_few_texts_are_followed_alone(monkeypatch):
    rng = np.random.default_rng(3)
    counts = np.array([700, 0, 40, 900, 3, 41])
    scores = rng.normal(size=(counts.sum(), 4)).astype(np.float32)
    monkeypatch.setattr(language, "FEW_TEXTS", 0)
    together = language.best_path(scores, counts, 1.5)
    for few in (2, 4, 100):
        monkeypatch.setattr(language, "FEW_TEXTS", few)
        assert (language.best_path(scores, counts, 1.5) == together).all()


def test_very_long_text_is_scored_in_parts(spark, monkeypatch):
    made = rows()
    model = language.fit(documents(spark, made))
    text = " ".join(r[1] for r in sorted(made, key=lambda r: r[2]))
    docs = documents(spark, [(1, text, None, None, None), (2, made[0][1], None, None, None)])
    whole = sorted(language.identify(docs, model).collect())
    assert [s.lang for s in whole[0].spans] == ["de", "en", "ru"]
    assert whole[0].spans[1].start == text.index(next(r[1] for r in made if r[2] == "en"))
    chunks = list(language.text_parts(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())])))
    assert len(chunks) == 1
    monkeypatch.setattr(language, "CHUNK_BYTES", 1000)
    data = np.frombuffer(text.encode(), np.uint8)
    alphabet = language.Alphabet()
    parts = language.ScoredWords(data, np.array([0, len(data)]), alphabet, model)
    monkeypatch.setattr(language, "CHUNK_BYTES", 10**9)
    once = language.ScoredWords(data, np.array([0, len(data)]), alphabet, model)
    for name in ("counts", "sizes", "places", "scores"):
        assert (getattr(parts, name) == getattr(once, name)).all()
