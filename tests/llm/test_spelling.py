from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from texts import documents, odd_documents
from tidewater.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, found = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        found[word] = len(others)
    result = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, form, root, counts[word], found[word], counts.get(form)))
    return result


def check(spark, texts):
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts)


@pytest.mark.parametrize("letters", ["ab", "abcé", "xyzÀßÿ"])
def test_matches_all_pairs(spark, letters):
    rng = random.Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=[2 ** rng.randint(0, 7) for _ in words], k=400)) for _ in range(12)]
    check(spark, texts)


def test_chains_of_forms(spark):
    """Each made-up word differs from the next in one letter and occurs twice as often."""
    words = ["a" * i + "b" * (12 - i) for i in range(7)]
    check(spark, [" ".join(w for i, w in enumerate(words) for _ in range(3 * 2 ** i))])


def test_odd_texts(spark):
    long_word = "abcdefghij" * 3000
    texts = [r[1] for r in odd_documents()] + [None, "", "Hello HELLO hello hallo. hallo2hallo", long_word, long_word[1:],
                                               f"{long_word} {long_word}", f"{long_word[1:]} {long_word[1:]}", "ÉTUDE Étude étude ÉTUDE ÉTUDE"]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert got["hello"].n_near == got["hallo"].n_near == 1 and got["hello"].form is None
    assert got[long_word].n_near == got[long_word[1:]].n_near == 1
    assert got["Étude"[:1] + "tude"].n == 4 and "étude" not in got


def test_no_words(spark):
    check(spark, [])
    check(spark, [None, "a b c"])
