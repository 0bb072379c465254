from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from texts import documents, odd_documents, saved
from tidewater.llm import fingerprints


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def check(spark, rows, folder):
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, saved(documents(spark, rows), folder)).collect()}
    assert len(got) == len(rows)
    ordered = sorted(((r[0], r[1] or "") for r in rows), reverse=True)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        if min(len(a), len(b)) > 500:
            assert row.near_edited == pytest.approx(len(a & b) / min(len(a), len(b)), abs=0.15)
        assert 0 <= row.near_next <= 1
        if text == following:
            assert row.near_next == 1 and row.fingerprint == got[doc_id].fingerprint
    by_text = {}
    for doc_id, text in ordered:
        assert by_text.setdefault(text, got[doc_id].fingerprint) == got[doc_id].fingerprint


def test_edited_texts_and_likeness(spark, tmp_path):
    check(spark, odd_documents(), tmp_path)


@pytest.mark.parametrize("rows", [[], [(5, "one two three four five six", None, None, None)]])
def test_few_rows(spark, tmp_path, rows):
    check(spark, rows, tmp_path)


def test_ids_of_any_spread(spark, tmp_path):
    ids = [-2**62, -3, 0, 1, 2, 3, 2**40, 2**62]
    check(spark, [(i, f"text of number {i} with a few words more", None, None, None) for i in ids], tmp_path)


def test_merged_parts_cover_the_whole(spark):
    words = " ".join(str(i) for i in range(3000))
    parts = spark.createDataFrame([(words, words[:4000])], "whole string, part string") \
        .select(fingerprints.fingerprint(F.col("whole"), 8).alias("w"), fingerprints.fingerprint(F.col("part"), 8).alias("p"))
    row = parts.select(fingerprints.likeness(F.col("w"), F.col("p")).alias("in"), F.size("w").alias("n")).first()
    assert row["in"] > 0.97 and 250 < row.n < 500


def test_short_texts_are_found_in_a_long_one(spark):
    words = [str(i) for i in range(2000)]
    rows = [(" ".join(words), " ".join(words[i:i + 10])) for i in range(0, 2000, 10)]
    pairs = spark.createDataFrame(rows, "whole string, part string") \
        .select(fingerprints.likeness(fingerprints.fingerprint(F.col("whole")), fingerprints.fingerprint(F.col("part"))).alias("in"))
    assert sum(r["in"] == 1 for r in pairs.collect()) >= 190
