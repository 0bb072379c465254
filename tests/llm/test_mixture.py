from __future__ import annotations

import re

import pytest
from texts import documents, odd_documents, saved
from tidewater.llm import mixture


def check(rows, got):
    sizes = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows}
    sources = {d: s for d, _, _, s, _ in rows}
    names = sorted({s for s in sources.values() if s is not None}) + [None] * (None in sources.values())
    total = {n: sum(sizes[d] for d in sizes if sources[d] == n) for n in names}
    goal = dict(zip(names, mixture.targets([total[n] for n in names], [mixture.WEIGHTS[i % 3] for i in range(len(names))])))
    taken = dict.fromkeys(names, 0)
    for r in got:
        name = sources[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[name])
        assert r.target == pytest.approx(goal[name])
        assert 0 <= r.taken <= 3 * r.size
        taken[name] += r.taken
    for name in names:
        assert abs(taken[name] - goal[name]) <= max(4, 0.05 * min(goal[name], 80 * mixture.BLOCK_WORDS))


def test_sources_come_near_their_targets(spark, tmp_path):
    rows = odd_documents() + [(1000 + i, f"w{i} " * 50, "en", "web" if i % 3 else "wiki", 1) for i in range(300)]
    folder = saved(documents(spark, rows), tmp_path)
    first = mixture.mixed_sources(spark, folder).collect()
    assert len(first) == len(rows)
    check(rows, first)
    assert sorted(first) == sorted(mixture.mixed_sources(spark, folder).collect())


def test_small_sources_beside_a_large_one(spark, tmp_path):
    """Each small source can take three times its size, which all of them reach by their weights."""
    small = {f"s{i:02}": 10 + 15 * i for i in range(20)}
    rows = [(i, "w " * n, None, s, None) for i, (s, n) in enumerate(small.items())]
    rows += [(100 + i, "w " * 100, None, "z", None) for i in range(200)]
    taken = {r.doc_id: r.taken for r in mixture.mixed_sources(spark, saved(documents(spark, rows), tmp_path)).collect()}
    for i, size in enumerate(small.values()):
        assert abs(taken[i] - 3 * size) <= max(4, 0.05 * 3 * size)
    total = sum(small.values())
    assert abs(sum(taken[100 + i] for i in range(200)) - (20_000 + total - 3 * total)) <= 200


def test_full_sources_pass_on_what_they_cannot_take():
    assert mixture.targets([100, 10, 890], [5, 2, 1]) == [300.0, 30.0, 670.0]
    assert mixture.targets([0, 0], [5, 2]) == [0.0, 0.0]
    assert mixture.targets([], []) == []


def test_whole_documents_repeat_at_most_three_times(spark):
    docs = documents(spark).withColumnRenamed("lang", "size").withColumnRenamed("n_chars", "_start")
    rows = mixture.mix_documents(docs).collect()
    assert mixture.mix_documents(docs).columns == docs.columns
    ids = [r.doc_id for r in rows]
    assert ids and max(map(ids.count, set(ids))) <= 3
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[r.doc_id] == r.text and r.text.strip() for r in rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)], [(1, " ", None, "a", None)]])
def test_nothing_to_mix(spark, tmp_path, rows):
    got = mixture.mixed_sources(spark, saved(documents(spark, rows), tmp_path)).collect()
    assert [r.taken for r in got] == [0] * len(rows)
    assert mixture.mix_documents(documents(spark, rows)).count() == 0
