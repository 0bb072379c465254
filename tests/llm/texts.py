"""Made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi te ru sa ne po da vi eß ñu 语".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def odd_documents(seed: int = 7) -> list[tuple]:
    """Plain prose, exact and near copies, NULLs, empty and blank texts and one very long text."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.choice([1, 4, 5, 30, 200])) for _ in range(40)]
    base = sentence(rng, 120)
    texts += [base, base, base + " ende", base.replace("ka", "ko", 1), None, "", "   ", "\n\t", "a", "a a a a a a a",
              sentence(rng, 30_000), "<|endoftext|> it's  they'll\n\n x", "👍🏽 é́ \r\n １２½"]
    rows = [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["web", "books", "wiki", None]), None if t is None else len(t))
            for i, t in enumerate(texts)]
    return rows


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA).repartition(5)


def saved(documents, folder) -> str:
    documents.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
