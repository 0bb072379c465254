from __future__ import annotations

import random

import numpy as np
import pytest
from texts import documents, odd_documents, saved, sentence
from tidewater.llm import embeddings, groups, near_join


def reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "".join(rng.choices("abcdef", k=6))
    return " ".join(words)


def test_links_match_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 20)
    rng = random.Random(5)
    base, other = sentence(rng, 150), sentence(rng, 60)
    texts = [edited(rng, base, rng.randint(0, 6)) for _ in range(90)] + [edited(rng, other, rng.randint(0, 2)) for _ in range(20)]
    rows = odd_documents() + [(500 + i, t, None, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_join.near_duplicates(spark, saved(documents(spark, rows), tmp_path)).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = reachable(list(sets), links)
    assert len(links) > 300 and set(got) == set(sets)
    for doc_id in sets:
        assert got[doc_id].n_links == sum(doc_id in link for link in links)
        assert (got[doc_id].class_id, got[doc_id].kept) == (root[doc_id], root[doc_id] == doc_id)


def test_one_of_each_group_stays(spark):
    rows = odd_documents() + [(None, "no key", None, None, None), (3, "one id twice", None, None, None)]
    docs = documents(spark, rows).withColumnRenamed("lang", "group").withColumnRenamed("source", "node")
    kept = near_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert "no key" in texts and texts.count(rows[40][1]) == 1
    assert near_join.keep_one_of_each(documents(spark, [])).count() == 0


def vectors(rng):
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + rng.normal(size=24) * rng.choice([0, 0.05, 0.13, 1])).astype("float32").tolist(), i % 4 // 2)
            for i in range(300)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, -0.0], [1.0, 0.0],
           [2.0, 0.0], rows[0][1], [1e30] * 24, [1e-30] * 24]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]


def test_embedding_links_match_all_pairs(spark, tmp_path):
    rows = vectors(np.random.default_rng(2))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in embeddings.near_embeddings(spark, str(tmp_path)).collect()}

    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)
    units = {i: (unit(v), label) for i, v, label in rows}
    links = [(a, b) for a, (u, k) in units.items() for b, (v, m) in units.items()
             if a < b and k == m and k is not None and u is not None and v is not None and len(u) == len(v) and u @ v >= 0.98]
    found = sum(r.n_links for r in got.values()) / 2
    assert set(got) == set(units) and len(links) * 0.99 <= found <= len(links)
    root = reachable(list(units), links)
    assert np.mean([got[i].component_id == root[i] for i in units]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_buckets_hold_few_distant_vectors():
    rng = np.random.default_rng(4)
    for rows in (500, 5000):
        vectors = rng.normal(size=(rows, 64))
        close = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        other = rng.normal(size=close.shape)
        other -= (other * close).sum(1, keepdims=True) * close
        near = 0.98 * close + np.sqrt(1 - 0.98 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
        buckets, others = embeddings.bucket_hashes(close, rows), embeddings.bucket_hashes(near, rows)
        met = np.mean([np.isin(a, b).any() for a, b in zip(buckets, others)])
        _, sizes = np.unique(buckets, return_counts=True)
        assert met > 0.99 and (sizes * (sizes - 1) / 2).sum() < rows / 2


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embeddings.near_embeddings(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("edges", [[], [(1, 2)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(30)] + [(50, 51), (7, 7)]])
def test_connected(spark, edges):
    got = {r.node: r.root for r in groups.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [e for e in edges if e[0] != e[1]]
    assert got == reachable({n for e in edges for n in e}, edges)
