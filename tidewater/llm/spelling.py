"""Group spelling variants: every word leads to a far more frequent word one letter away.

Every word is a path in a tree of beginnings and, reversed, in a tree of endings.
A pair of nodes stands for a word with one place cut out or open: two words that
share a pair by leaving out a letter each differ in that letter, and one that
leaves out a letter where the other has none has that letter more.  So all
neighbours meet in small groups, without comparing words with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import stored
from tidewater.llm.ragged import mix, ragged

#: Words are runs of so many of these letters, and occur so often.
LETTERS, LENGTH, TIMES = r"[A-Za-zÀ-ÿ]", 5, 3
#: How many times as frequent a word's form must be.
FACTOR = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How a word takes part in a pair of nodes: whole, without one letter, or without the last of equal letters.
WHOLE, CUT, LAST_CUT = 0, 1, 2


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of all texts and how often (``n``) they occur, A to Z in lower case, with an ``id`` in their order."""
    # A run of the least length or more is always found whole.
    found = docs.select(F.explode(F.expr(f"regexp_extract_all(`{text}`, '{LETTERS}{{{LENGTH},}}', 0)")).alias("word"))
    counts = found.groupBy("word").agg(F.count("*").alias("n")) \
        .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= TIMES)
    return stored(counts.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "vocabulary")


def node_numbers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers of the tree nodes on each word's path, from the root on.

    A node's number follows from that of its parent and its letter, so that all tasks number alike.
    """
    order = np.argsort(-lengths, kind="stable")
    begin = (starts + np.arange(len(starts)))[order]
    starts, live = starts[order], np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
    numbers = np.zeros(len(letters) + len(starts), np.uint64)
    for depth, n in enumerate(live):
        at = begin[:n] + depth
        numbers[at + 1] = mix(numbers[at] * np.uint64(0x9E3779B97F4A7C15) + letters[starts[:n] + depth] + np.uint64(1))
    return numbers


def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word's pairs of nodes: one for each letter left out and one for each place between letters."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.array([len(word) for word in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        forward = node_numbers(letters, starts, lengths)
        back = node_numbers(letters[::-1], len(letters) - starts[::-1] - lengths[::-1], lengths[::-1])[::-1]
        # Both have one node more than letters; ``back`` holds the ending from each letter on.
        whole = np.arange(len(forward))
        cut = ragged(starts + np.arange(len(words)), lengths)
        last = np.ones(len(letters), bool)
        last[:-1] = letters[1:] != letters[:-1]
        last[starts + lengths - 1] = True
        owner = np.concatenate([np.repeat(np.arange(len(words)), lengths + 1), np.repeat(np.arange(len(words)), lengths)])
        kind = np.concatenate([np.full(len(whole), WHOLE), np.where(last, LAST_CUT, CUT)]).astype(np.int32)
        pairs = pa.RecordBatch.from_pydict({
            "beginning": np.concatenate([forward, forward[cut]]).view(np.int64),
            "ending": np.concatenate([back, back[cut + 1]]).view(np.int64),
            "id": batch.column("id").to_numpy()[owner], "n": batch.column("n").to_numpy()[owner], "kind": kind})
        for first in range(0, len(owner), 100_000):
            yield pairs.slice(first, 100_000)


def neighbours(words: DataFrame) -> DataFrame:
    """For the ``id`` of each word that has any: its number of near words, and ``best``, the most frequent one.

    A group holds at most one word as a whole and one for each letter of the
    alphabet, so it stays small however many words there are.
    """
    pairs = words.select("id", "word", "n").mapInArrow(node_pairs, "beginning long, ending long, id long, n long, kind int")
    groups = pairs.groupBy("beginning", "ending").agg(F.collect_list(F.struct("id", "n", "kind")).alias("members")) \
        .where(F.size("members") > 1)
    # Of equal letters in a row only the last one counts as the one that a shorter word lacks.
    near = f"o.id != m.id AND (least(o.kind, m.kind) > {WHOLE} OR o.kind + m.kind = {WHOLE + LAST_CUT})"
    found = groups.select(F.expr(f"""inline(transform(members, m -> struct(m.id AS id,
        transform(filter(members, o -> {near}), o -> struct(o.n AS n, -o.id AS back)) AS others)))""")) \
        .where(F.size("others") > 0)
    return found.groupBy("id").agg(F.sum(F.size("others")).alias("n_near"), F.max(F.array_max("others")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from ``id`` to ``id`` to the last, doubling the distance each time."""
    while True:
        further = forms.select(F.col("id").alias("form"), F.col("form").alias("_next"))
        joined = stored(forms.join(further, "form", "left"), "forms")
        forms = joined.select("id", F.coalesce("_next", "form").alias("form"))
        if joined.where("_next IS NOT NULL").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are near if one inserted, deleted or replaced letter turns one into
    the other.  A word's ``form`` is its most frequent near word, of several the
    first in code-point order, if it occurs FACTOR times as often at least; else
    it is NULL.  ``root`` is where forms lead in the end: the word itself if it
    has none.  NULL texts have no words; repeated rows count each time.
    """
    words = vocabulary(docs, text)
    found = words.join(neighbours(words), "id", "left") \
        .withColumn("form", F.when(F.col("best.n") >= FACTOR * F.col("n"), -F.col("best.back")))
    found = stored(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form"), "found")
    roots = last_forms(found.where("form IS NOT NULL").select("id", "form")).withColumnRenamed("form", "root")
    form = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    root = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return found.join(roots, "id", "left").join(form, "form", "left").join(root, "root", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
