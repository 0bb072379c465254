"""Language identification with spans of mixed-language text.

The script of a word narrows the languages it can be in, character trigrams
score the word for each of them, and a Viterbi path with a penalty for every
switch labels runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.pretokens import LETTER, character_classes
from tidewater.llm.ragged import CHUNK_BYTES, mix, text_chunks
from tidewater.sources.tables import read_table

UNKNOWN = "und"
#: Documents per language, on average, that the model is fitted on.
DOCUMENTS_PER_LANGUAGE = 2000
GRAM_BITS = 16
SWITCH_PENALTY = 12.0
#: Scores of so many words and languages are held at once, beyond those of one text.
SCORES_HELD = 2_000_000
#: With fewer texts left than this, paths are followed word by word.
FEW_TEXTS = 24
#: Share of a language's training letters from which it counts as written in a script.
WRITTEN_IN = 0.01
OTHER_SCRIPT = "other"
#: First and last code point of each script's letters.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)], "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}


class Alphabet:
    """Lower case, letters and scripts of all code points."""

    def __init__(self):
        self.letters = character_classes() == LETTER
        points = np.arange(len(self.letters), dtype=np.uint32)
        self.lower = points.copy()
        for c in np.flatnonzero(self.letters[:0x20000]).tolist():
            small = chr(c).lower()
            if len(small) == 1:
                self.lower[c] = ord(small)
        self.scripts = np.full(len(points), len(SCRIPTS), np.uint8)
        for i, ranges in enumerate(SCRIPTS.values()):
            for first, last in ranges:
                self.scripts[first:last + 1] = i


class Words:
    """The words (runs of letters) of a chunk of texts and the trigrams in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        texts = np.searchsorted(lead, offsets)
        self.letters = len(lead)
        letter = alphabet.letters[points]
        first = np.zeros(len(points) + 1, bool)
        first[texts] = True
        before = np.concatenate([[False], letter])
        after = np.concatenate([letter, [False]])
        self.starts = np.flatnonzero(after & (~before | first))
        ends = np.flatnonzero(before & (~after | first))
        self.sizes = ends - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, texts))
        self.places = self.starts - np.repeat(texts[:-1], self.counts)
        # Each word gives a gram for every letter and one for its end; 0 stands for the edges.
        total = int(self.sizes.sum()) + len(self.sizes)
        self.grams_from = np.cumsum(self.sizes + 1) - self.sizes - 1
        padded = np.zeros(total + 2, np.uint64)
        slots = np.ones(total, bool)
        slots[self.grams_from + self.sizes] = False
        letters = np.flatnonzero(letter)
        padded[2:][slots] = alphabet.lower[points[letters]]
        far = padded[:-2].copy()
        far[self.grams_from[1:]] = 0
        self.grams = (mix((far << np.uint64(42)) | (padded[1:-1] << np.uint64(21)) | padded[2:])
                      >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
        self.scripts = alphabet.scripts[points[self.starts]]


def text_parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A chunk of texts as it is, but one very long text in parts, cut at blanks, punctuation or digits."""
    if len(offsets) > 2 or len(data) <= 2 * CHUNK_BYTES:
        yield data, offsets
        return
    plain = (data < 65) | (data > 90) & (data < 97) | (data > 122) & (data < 128)
    begin = 0
    while begin < len(data):
        end = min(begin + CHUNK_BYTES, len(data))
        while end < len(data) and not plain[end:end + CHUNK_BYTES].any():
            end = min(end + CHUNK_BYTES, len(data))
        if end < len(data):
            end += int(plain[end:end + CHUNK_BYTES].argmax())
        yield data[begin:end], np.array([0, end - begin])
        begin = end


class ScoredWords:
    """Number of words for each text of a chunk, and size, place and scores of every word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet, model: Model):
        parts, before = [], 0
        for part, cuts in text_parts(data, offsets):
            words = Words(part, cuts, alphabet)
            parts.append((words.counts, words.sizes, words.places + before, model.word_scores(words)))
            before += words.letters
        self.counts, self.sizes, self.places, self.scores = (np.concatenate(x) for x in zip(*parts))
        if len(parts) > 1:
            self.counts = self.counts.sum(keepdims=True)


class Model:
    """Scores of trigrams and scripts for each language."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        chance = (grams + 0.1) / (grams.sum(0) + 0.1 * len(grams))
        self.scores = np.log(chance / chance.mean(1, keepdims=True)).astype(np.float32)
        written = scripts / np.maximum(scripts.sum(0), 1) >= WRITTEN_IN
        # A script that no language is written in leaves all of them possible.
        self.possible = written | ~written.any(1, keepdims=True)

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.scores[words.grams], words.grams_from, axis=0)
        return np.where(self.possible[words.scripts], scores, np.float32(-50.0))


def training_fold(docs: DataFrame, key: Column, text: str, lang: str) -> DataFrame:
    """Labelled rows outside the held-out quarter, which is set by the checksum of the key."""
    return docs.where((F.crc32(key.cast("string")) % 4 != 2) & F.col(lang).isNotNull() & F.col(text).isNotNull())


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """Count trigrams and scripts in about ``documents_per_language`` texts of each language.

    Which texts are taken depends on their hash alone, so reruns fit the same model.
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((1 << GRAM_BITS, 0)), np.zeros((len(SCRIPTS) + 1, 0)))
    share = F.create_map(*[x for name in languages for x in
                           (F.lit(name), F.lit(min(1.0, documents_per_language / sizes[name])))])[F.col(lang)]
    place = F.create_map(*[x for i, name in enumerate(languages) for x in (F.lit(name), F.lit(i))])[F.col(lang)]
    sample = labelled.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < share * (1 << 30)) \
        .select(F.col(text).alias("text"), place.alias("place"))
    many = len(languages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, rows = Alphabet(), (1 << GRAM_BITS) + len(SCRIPTS) + 1
        total = np.zeros(rows * many, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                for words in (Words(part, cuts, alphabet) for part, cuts in text_parts(data, offsets)):
                    owner = np.repeat(batch.column("place").slice(first, end - first).to_numpy(), words.counts)
                    total += np.bincount(words.grams * many + np.repeat(owner, words.sizes + 1), minlength=len(total))
                    total += np.bincount(((1 << GRAM_BITS) + words.scripts.astype(np.int64)) * many + owner,
                                         words.sizes, len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": seen.astype(np.int64), "n": total[seen]})

    # At most 65,551 cells for each language.
    cells = sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(((1 << GRAM_BITS) + len(SCRIPTS) + 1) * many)
    table[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy()
    table = table.reshape(-1, many)
    return Model(languages, table[:1 << GRAM_BITS], table[1 << GRAM_BITS:])


def followed_alone(scores: np.ndarray, before: np.ndarray, penalty: float) -> tuple[np.ndarray, int]:
    """The best path through the rest of one text, and the language it comes from; ``before`` are the scores so far."""
    now, came = before.tolist(), []
    for first in range(0, len(scores), 100_000):
        for word in scores[first:first + 100_000].tolist():
            most = max(now)
            switch = most - penalty
            if min(now) >= switch:
                came.append(None)
                now = [a + b for a, b in zip(now, word)]
            else:
                best = now.index(most)
                came.append([i if a >= switch else best for i, a in enumerate(now)])
                now = [(a if a >= switch else switch) + b for a, b in zip(now, word)]
    state, labels = now.index(max(now)), np.zeros(len(scores), np.int16)
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = state
        if came[i] is not None:
            state = came[i][state]
    return labels, state


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word on each text's best path.

    All texts advance word by word together, until so few are left that each is followed alone.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    live = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), "left")
    together = int(np.searchsorted(-live, -FEW_TEXTS, "right")) if scores.shape[1] else len(live)
    # The first step always goes together, as it starts the paths.
    together = min(max(together, 1), len(live))
    own = np.arange(scores.shape[1])
    came = np.zeros(scores.shape, np.int16)
    at = np.zeros((len(counts), scores.shape[1]), np.float32)
    for step, n in enumerate(live[:together]):
        place, now = starts[:n] + step, at[:n]
        if step:
            best = now.argmax(1)
            switch = now[np.arange(n), best][:, None] - np.float32(penalty)
            came[place] = np.where(now >= switch, own, best[:, None])
            now = np.maximum(now, switch)
        at[:n] = now + scores[place]
    labels = np.zeros(len(scores), np.int16)
    state = at.argmax(1) if scores.shape[1] else np.zeros(len(counts), np.int64)
    for text in range(live[together] if together < len(live) else 0):
        rest = slice(starts[text] + together, starts[text] + counts[order[text]])
        labels[rest], state[text] = followed_alone(scores[rest], at[text], penalty)
    for step in range(together - 1, -1, -1):
        place = starts[:live[step]] + step
        labels[place] = state[:live[step]]
        state[:live[step]] = came[place, state[:live[step]]]
    return labels


SPANS = "array<struct<start:long,end:long,lang:string>>"


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` of languages to ``docs``; columns already called so are replaced.

    ``lang_pred`` is the language of most letters and ``score`` their share.
    Spans are in code points.  A text that is NULL or has no letter is ``und``
    with score 0 and no spans, as is every text when the model knows no language.
    A very long text is scored in parts; a task then holds about 40 bytes for each
    of its words and four for every language.
    """
    added = ["lang_pred", "score", "spans"]
    kept = [c for c in docs.columns if c not in added]
    schema = docs.select(*kept).withColumns({
        "lang_pred": F.lit(""), "score": F.lit(0.0), "spans": F.lit(None).cast(SPANS)}).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, many = Alphabet(), len(model.languages)
        names = np.array([*model.languages, UNKNOWN], object)

        def finish(rows: pa.RecordBatch, parts: list[ScoredWords]) -> pa.RecordBatch:
            counts, sizes, places, scores = (np.concatenate([getattr(p, a) for p in parts])
                                             for a in ("counts", "sizes", "places", "scores"))
            parts.clear()
            labels = best_path(scores, counts).astype(np.int64)
            owner = np.repeat(np.arange(len(counts)), counts)
            letters = np.bincount(owner * max(many, 1) + labels, sizes, len(counts) * max(many, 1)).reshape(len(counts), -1)
            total = letters.sum(1)
            known = (total > 0) & (many > 0)
            best = np.where(known, letters.argmax(1), many)
            first = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])])[:len(labels)])
            last = np.append(first[1:], len(labels)) - 1 if len(first) else first
            if not many:
                first = last = first[:0]
            spans = pa.StructArray.from_arrays(
                [pa.array(places[first]), pa.array(places[last] + sizes[last]), pa.array(names[labels[first]], pa.string())],
                ["start", "end", "lang"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=len(counts)))]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array(names[best], pa.string()),
                 pa.array(np.where(known, letters.max(1) / np.maximum(total, 1), 0.0)), pa.ListArray.from_arrays(ends, spans)],
                [*kept, *added])

        for batch in batches:
            begin, parts = 0, []
            for first, end, data, offsets in text_chunks(batch.column(text)):
                parts.append(ScoredWords(data, offsets, alphabet, model))
                if sum(len(p.scores) for p in parts) * many > SCORES_HELD:
                    yield finish(batch.slice(begin, end - begin), parts)
                    begin = end
            if parts:
                yield finish(batch.slice(begin), parts)

    return docs.mapInArrow(label, schema)


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """Drop texts whose language can't be told, which are those without letters; mixed texts stay."""
    model = fit(training_fold(docs, F.col(key), text, lang), text, lang)
    plain = docs.toDF(*[f"_c{i}" for i in range(len(docs.columns))])
    found = identify(plain, model, f"_c{docs.columns.index(text)}")
    return found.where(F.col("lang_pred") != UNKNOWN).select(*plain.columns).toDF(*docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, told by a model that has seen none of the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(training_fold(docs, F.col("doc_id"), "text", "lang"))
    found = identify(docs.select("doc_id", "text"), model).drop("text")
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
                        "lang_pred", "score", "spans")
