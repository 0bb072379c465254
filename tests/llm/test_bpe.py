from __future__ import annotations

import hashlib
import random

import pytest
from texts import documents, odd_documents, saved
from tokenizers import Tokenizer

from tidewater.llm import bpe, token_files


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_pieces_match_the_library(vocabulary, library):
    rng = random.Random(3)
    alphabet = ["a", "b", "e", "th", "ing", " ", "  ", "\n", "'s", "'re", "'", "1", "½", "é", "语", "👍", "!", "_", "　", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(3000)] + ["a" * 999, "ab" * 300]
    import pyarrow as pa
    encoder = bpe.speculative_encoder(vocabulary)
    got = []
    for _, _, data, offsets in bpe.text_chunks(pa.array(texts), 5000):
        ids, counts = encoder.encode(data, offsets)
        ends = [0, *counts.cumsum().tolist()]
        got += [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert got == want


def test_digests_of_both_directions(spark, tmp_path, library):
    rows = odd_documents()
    got = {r.doc_id: r for r in bpe.encoded_documents(spark, saved(documents(spark, rows), tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_round_trip_keeps_clashing_columns(spark, vocabulary):
    docs = documents(spark).withColumnRenamed("lang", "ids").withColumnRenamed("source", "decoded")
    back = bpe.decode_texts(bpe.encode_texts(docs, vocabulary), vocabulary)
    assert back.columns == ["doc_id", "text", "n_chars", "ids", "decoded"]
    assert all((r.text or "") == r.decoded for r in back.collect())
    assert bpe.encode_texts(documents(spark, []), vocabulary).count() == 0


def test_token_files_round_trip(spark, tmp_path, library):
    rows = odd_documents()
    got = {r.doc_id: r for r in token_files.token_ranges(spark, saved(documents(spark, rows), tmp_path)).collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows):
        import zlib
        import numpy as np
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert got[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.token_ranges(spark, saved(documents(spark, []), tmp_path / "none")).count() == 0


def test_code_lengths_are_best_and_limited():
    import heapq
    import numpy as np
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 1000, 300)
    lengths = token_files.code_lengths(counts)
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    best = 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        best += pair
        heapq.heappush(heap, pair)
    assert int((lengths * counts).sum()) == best
    steep = token_files.code_lengths(np.array([2**i for i in range(40)]))
    assert steep.max() == token_files.LONGEST_CODE and (2.0 ** -steep).sum() <= 1
