"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with known notices.

A logistic regression over word n-grams is fitted on known notices, altered in
small ways, against ordinary paragraphs.  Its few weights become literals of a
Spark expression, so whole tables are scanned without leaving Spark.
"""

from __future__ import annotations

import random
import re
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.native import let
from tidewater.sources.tables import read_table

UNKNOWN = "unknown"
#: Common short notices of each licence family.
NOTICES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3.",
             "Licensed under the AGPL-3.0."],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Licensed under the BSD 3-Clause License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Released into the public domain under CC0 1.0.", "Licensed under CC0 1.0 Universal."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL-3.0.",
            "This program is free software; you can redistribute it under the terms of the GNU General Public License."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under the LGPL-2.1."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the MPL 2.0."],
    "proprietary": ["All rights reserved. No part of this publication may be reproduced without permission."],
}
#: The standard notices in full, as they stand at the head of files.
FULL_NOTICES = {
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "cc-by": ["This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."],
    "cc-by-nc": ["This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."],
    "cc-by-sa": ["This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."],
    "cc0": ["To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty. You should have received a copy of the CC0 Public Domain Dedication along with this software."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "proprietary": ["All rights reserved.", "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means, without the prior written permission of the publisher."],
}
#: Short names that stand in one-line tags.
TAGS = {"agpl": "AGPL-3.0-only", "apache": "Apache-2.0", "bsd": "BSD-3-Clause", "cc-by": "CC-BY-4.0", "cc-by-nc": "CC-BY-NC-4.0",
        "cc-by-sa": "CC-BY-SA-4.0", "cc0": "CC0-1.0", "gpl": "GPL-3.0-or-later", "lgpl": "LGPL-2.1-only", "mit": "MIT", "mpl": "MPL-2.0"}
TAG_FORMS = ["SPDX-License-Identifier: {}", "License: {}"]
TEMPLATES = {family: notices + FULL_NOTICES[family] + [form.format(TAGS[family]) for form in TAG_FORMS if family in TAGS]
             for family, notices in NOTICES.items()}
#: How notices introduce a licence by its name.
INTRODUCTIONS = ["Licensed under the {}.", "Licensed under {}.", "Released under the {} License.",
                 "This work is licensed under the {}, version {}.", *TAG_FORMS]
FAMILIES = [*NOTICES, UNKNOWN]
#: Words one of which every notice has; a paragraph without any can't be one.
MARKS = ["agpl", "apache", "bsd", "cc", "cc0", "commons", "copyright", "gnu", "gpl", "lgpl", "licence", "licensed",
         "license", "mit", "mozilla", "mpl", "permission", "permitted", "redistribute", "redistribution", "reserved"]
MARKED = rf"(?i)\b(?:{'|'.join(MARKS)})\b"
#: Where paragraphs end: at a line break after a sentence or a short line, or before a line without words.  Other lines
#: are wrapped, and go on in the next one.
PARAGRAPH_END = r"\n(?:(?<=[.!?][ \t\r]{0,3}\n)|(?<![^\n]{40}\n)|(?=[^A-Za-z0-9\n]*(?:\n|\z)))"
#: Notices of one family that are at most so many paragraphs apart are parts of one.
PARTS_APART = 4
#: Ordinary paragraphs with a mark that the model is fitted on, at most.
ORDINARY_PARAGRAPHS = 2000
LEAST_CHANCE = 0.5
#: A notice is confirmed if so much of the paragraph is known from its family, or so much of one known notice is in it.
LEAST_SHARED, LEAST_CONTAINED = 0.5, 0.75
#: Everyday words that stand around notices and in ordinary paragraphs alike.
EVERYDAY = ("a all and any are as at by can copy do file for form free from has have if in is it made may more no not of on "
            "one or other our part person project see so software source that the their this to use version was we which "
            "with work you").split()


def grams(text: str) -> set[str]:
    """Single words and pairs of neighbouring words, in lower case."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def known_grams() -> dict[str, set[str]]:
    return {family: set().union(*map(grams, notices)) for family, notices in TEMPLATES.items()}


def resembles_notice(paragraph: str, known: dict[str, set[str]], templates: list[set[str]]) -> bool:
    """Whether a paragraph is mostly made of known notices or contains one."""
    own = grams(paragraph)
    return max(len(own & g) for g in known.values()) >= LEAST_SHARED * max(1, len(own)) \
        or any(len(own & t) >= LEAST_CONTAINED * len(t) for t in templates)


def surroundings(rng: random.Random, most: int) -> list[str]:
    """Everyday and unknown words."""
    return [rng.choice(EVERYDAY) if rng.random() < 0.5 else "".join(rng.choices("aeilnorst", k=5))
            for _ in range(rng.randint(0, most))]


def unlisted(rng: random.Random) -> str:
    """A notice that names a licence of no known family."""
    name = "".join(rng.choices("ABCDEFGHIJKLMNOPRSTUVWXYZ", k=rng.randint(3, 5)))
    version = f"{rng.randint(1, 4)}.{rng.randint(0, 2)}"
    return rng.choice(INTRODUCTIONS).format(name + rng.choice(["", f" {version}", f"-{version}", " Public License"]), version)


def altered(notice: str, rng: random.Random) -> str:
    """A notice as found in the wild: words lost, words around it."""
    words = [w for w in notice.split() if rng.random() > 0.08]
    extra = ["".join(rng.choices("aeilnorst", k=5)) for _ in range(rng.randint(0, 3))]
    return " ".join([*extra, *words] if rng.random() < 0.5 else [*words, *extra])


class Model:
    """Weights of n-grams for every family and for ``unknown``, and a temperature that calibrates chances."""

    def __init__(self, ordinary: list[str], seed: int = 1):
        rng = random.Random(seed)
        rows = [(altered(n, rng), i) for i, notices in enumerate(TEMPLATES.values()) for n in notices for _ in range(40)]
        # Notices also stand inside longer sentences and after a line that names the owner.
        rows += [(" ".join([*surroundings(rng, 20), n, *surroundings(rng, 20)]), i)
                 for i, notices in enumerate(TEMPLATES.values()) for n in notices for _ in range(20)]
        rows += [(f"Copyright {rng.choice(['', 'All rights reserved. '])}{n}", i)
                 for i, notices in enumerate(TEMPLATES.values()) for n in notices for _ in range(10)]
        # Legal words out of context teach the unknown class what a notice isn't.
        rows += [(" ".join(rng.choices(MARKS, k=1) + ["".join(rng.choices("aeilnorst", k=4)) for _ in range(8)]),
                  len(NOTICES)) for _ in range(400)]
        rows += [(" ".join([rng.choice(MARKS), *surroundings(rng, 40)]), len(NOTICES)) for _ in range(400)]
        rows += [(unlisted(rng), len(NOTICES)) for _ in range(800)]
        near, templates = known_grams(), [grams(n) for notices in TEMPLATES.values() for n in notices]
        rows += [(p, len(NOTICES)) for p in ordinary if not resembles_notice(p, near, templates)]
        rng.shuffle(rows)
        self.vocabulary = sorted(set().union(*near.values()))
        place = {g: i for i, g in enumerate(self.vocabulary)}
        x = np.zeros((len(rows), len(self.vocabulary) + 1))
        x[:, -1] = 1
        for i, (text, _) in enumerate(rows):
            x[i, [place[g] for g in grams(text) if g in place]] = 1
        y = np.eye(len(FAMILIES))[[k for _, k in rows]]
        held = np.arange(len(rows)) % 5 == 0
        self.weights = np.zeros((x.shape[1], len(FAMILIES)))
        seen, wanted, change = x[~held], y[~held], 0.0
        # Long notices have many n-grams at once; the step shrinks with their number, and momentum makes up for it.
        step = 2.0 / seen.sum(1).mean()
        for _ in range(300):
            miss = wanted - self.chances(seen @ self.weights)
            change = 0.95 * change + step * (seen.T @ miss / len(seen) - 1e-4 * self.weights)
            self.weights += change
        scores = x[held] @ self.weights
        losses = {t: -np.log(np.maximum((self.chances(scores / t) * y[held]).sum(1), 1e-12)).mean() for t in (0.25, 0.5, 1.0, 2.0)}
        self.weights /= min(losses, key=losses.get)

    @staticmethod
    def chances(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def classified(paragraph: Column, model: Model) -> Column:
    """``family`` and ``score`` of one paragraph."""
    def constant(items: list) -> Column:
        """A long array as one literal text, which Spark takes apart once."""
        return F.split(F.lit(",".join(map(str, items))), ",")

    vocabulary = constant(model.vocabulary)
    weights = constant(model.weights.reshape(-1).tolist()).cast("array<double>")
    many = len(FAMILIES)
    known = [constant(sorted(g)) for g in known_grams().values()]
    templates = [[constant(sorted(grams(n))) for n in notices] for notices in TEMPLATES.values()]
    words = F.filter(F.split(F.lower(paragraph), "[^a-z0-9]+"), lambda w: w != "")

    def found(w: Column) -> Column:
        pairs = F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.concat(w, F.filter(pairs, lambda p: p.isNotNull())))

    def confirmed(own: Column) -> Column:
        """The places of the families whose notices the paragraph resembles."""
        def alike(family: Column, notices: list[Column]) -> Column:
            mostly = F.size(F.array_intersect(own, family)) >= LEAST_SHARED * F.size(own)
            return reduce(or_, [F.size(F.array_intersect(own, n)) >= LEAST_CONTAINED * F.size(n) for n in notices], mostly)

        places = F.array(*[F.when(alike(*both), i) for i, both in enumerate(zip(known, templates))])
        return F.array_compact(places)

    def decided(own: Column) -> Column:
        # The model only reads paragraphs that it could name a family for.
        nothing = F.struct(F.lit(UNKNOWN).alias("family"), F.lit(0.0).alias("score"))
        return let(confirmed(own), lambda families: F.when(F.size(families) == 0, nothing).otherwise(judged(own, families)))

    def judged(own: Column, families: Column) -> Column:
        places = F.filter(F.transform(own, lambda g: F.array_position(vocabulary, g) - 1), lambda p: p >= 0)
        scores = let(places, lambda at: F.transform(F.sequence(F.lit(0), F.lit(many - 1)), lambda k: F.aggregate(
            at, F.get(weights, F.lit(len(model.vocabulary) * many) + k),
            lambda total, p: total + F.get(weights, (p * many + k).cast("int")))))
        return let(scores, lambda s: best(families, s))

    def best(families: Column, scores: Column) -> Column:
        top = F.array_max(scores)
        chance = 1 / F.aggregate(scores, F.lit(0.0), lambda total, s: total + F.exp(s - top))
        place = (F.array_position(scores, top) - 1).cast("int")
        sure = F.array_contains(families, place) & (chance >= LEAST_CHANCE)
        return F.struct(F.when(sure, F.get(F.lit(FAMILIES), place)).otherwise(UNKNOWN).alias("family"), chance.alias("score"))

    return let(let(words, found), decided)


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Fit on the known notices and on up to ORDINARY_PARAGRAPHS paragraphs of ``docs`` that merely hold a mark."""
    marked = docs.select(F.explode(F.filter(F.split(text, PARAGRAPH_END), lambda p: p.rlike(MARKED))).alias("p")).distinct()
    return Model([r.p for r in marked.orderBy(F.xxhash64("p"), "p").limit(ORDINARY_PARAGRAPHS).collect()])


def find_licenses(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``notices``: (paragraph, family, score) of every paragraph that is a licence notice.

    Paragraphs count from 0; lines that are wrapped belong to one.  A notice of
    several paragraphs is named once, at its first.  A text that is NULL, empty
    or holds no notice has an empty array.  A column ``notices`` is replaced.
    """
    paragraphs = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), PARAGRAPH_END),
                             lambda p, i: F.struct(i.alias("paragraph"), p.alias("text")))
    marked = F.filter(paragraphs, lambda p: p["text"].rlike(MARKED))
    found = F.transform(marked, lambda p: let(classified(p["text"], model), lambda c: F.struct(
        p["paragraph"].alias("paragraph"), c["family"].alias("family"), c["score"].alias("score"))))

    def begins(notices: Column, notice: Column, place: Column) -> Column:
        before = F.get(notices, place - 1)
        return (place == 0) | (before["family"] != notice["family"]) | (notice["paragraph"] - before["paragraph"] > PARTS_APART)

    known = F.filter(found, lambda n: n["family"] != UNKNOWN)
    return docs.withColumn("notices", let(known, lambda all_: F.filter(all_, lambda n, i: begins(all_, n, i))))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence families that each document names, and where."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs, fit(docs)).select("doc_id", "notices")
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
