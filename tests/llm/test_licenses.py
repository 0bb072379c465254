from __future__ import annotations

import textwrap

from texts import documents, odd_documents
from tidewater.llm import licenses


def test_notices_are_found_and_plain_text_is_not(spark):
    texts = ["Some words.\nLicensed under the Apache License, Version 2.0.\nmore", "Licensed under CC BY-NC 4.0.",
             "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
             "The driver was licensed in May and had permission to park.", "cc the team, please", "", None]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    found = licenses.find_licenses(docs, licenses.fit(docs))
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in found.collect()}
    assert got == {0: [(1, "apache")], 1: [(0, "cc-by-nc")], 2: [(0, "mit")], 3: [(0, "gpl")], 4: [], 5: [], 6: [], 7: []}


def test_full_notices_and_notices_in_sentences(spark):
    full = [(family, notice) for family, notices in licenses.FULL_NOTICES.items() for notice in notices]
    full += [("proprietary", "Copyright 2021 Example Corp. All rights reserved."),
             ("mit", "The parser that we wrote for our own reports and now maintain together with two other teams "
                     "is released under the MIT License, so feel free to build on it in your own projects."),
             ("apache", "Copyright 2019 The Example Authors. All rights reserved. " + licenses.FULL_NOTICES["apache"][0])]
    docs = documents(spark, [(i, text, None, None, None) for i, (_, text) in enumerate(full)])
    for model in (licenses.Model([]), licenses.fit(docs)):
        found = {r.doc_id: [n.family for n in r.notices] for r in licenses.find_licenses(docs, model).collect()}
        assert found == {i: [family] for i, (family, _) in enumerate(full)}


def test_tags_and_unlisted_licences(spark):
    listed = [(form.format(tag), family) for family, tag in licenses.TAGS.items() for form in licenses.TAG_FORMS]
    unlisted = ["Licensed under the EUPL 1.2.", "SPDX-License-Identifier: EUPL-1.2", "License: Zlib", "Released under the WTFPL License."]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate([t for t, _ in listed] + unlisted)])
    found = {r.doc_id: [n.family for n in r.notices] for r in licenses.find_licenses(docs, licenses.Model([])).collect()}
    assert found == {i: [listed[i][1]] if i < len(listed) else [] for i in found}


def test_wrapped_headers_are_one_notice(spark):
    apache = ["Copyright 2020 The Example Authors", *licenses.FULL_NOTICES["apache"][0].replace(" http", "\nhttp")
              .replace(" Unless", "\nUnless").split("\n")]
    gpl = [licenses.FULL_NOTICES["gpl"][0], "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
           "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public "
           "License for more details."]
    headers = [("apache", apache), ("gpl", gpl)]
    headers += [(family, notices) for family, notices in licenses.FULL_NOTICES.items() if family != "proprietary"]
    cases = []
    for family, paragraphs in headers:
        for mark in ("", "# ", " * "):
            lines = [textwrap.fill(p, 76, initial_indent=mark, subsequent_indent=mark) for p in paragraphs]
            cases.append((family, f"\n{mark}\n".join(lines) + "\n\nimport os\nprint(os.name)\n"))
    docs = documents(spark, [(i, text, None, None, None) for i, (_, text) in enumerate(cases)])
    found = {r.doc_id: [n.family for n in r.notices] for r in licenses.find_licenses(docs, licenses.Model([])).collect()}
    assert found == {i: [family] for i, (family, _) in enumerate(cases)}


def test_very_long_paragraph(spark):
    """Paragraphs of 600,000 words are read whole, and a notice between them is found."""
    text = "word and other " * 200_000
    docs = documents(spark, [(0, text, None, None, None), (1, text + "\n\nReleased under the MIT License.\n\n" + text, None, None, None)])
    found = {r.doc_id: [n.family for n in r.notices] for r in licenses.find_licenses(docs, licenses.Model([])).collect()}
    assert found == {0: [], 1: ["mit"]}


def test_held_out_alterations():
    import random
    import numpy as np
    model, rng = licenses.Model([]), random.Random(99)
    place = {g: i for i, g in enumerate(model.vocabulary)}
    right = total = 0
    for k, notices in enumerate(licenses.NOTICES.values()):
        for notice in notices * 10:
            x = np.zeros(len(place) + 1)
            x[[place[g] for g in licenses.grams(licenses.altered(notice, rng)) if g in place] + [-1]] = 1
            right += int((x @ model.weights).argmax() == k)
            total += 1
    assert right / total > 0.95


def test_odd_rows(spark):
    docs = documents(spark, odd_documents())
    assert licenses.find_licenses(docs, licenses.Model([])).where("size(notices) > 0").count() == 0
    assert licenses.find_licenses(documents(spark, []), licenses.fit(documents(spark, []))).count() == 0
