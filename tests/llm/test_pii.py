from __future__ import annotations

import hashlib
import random
import re

from texts import documents, saved
from tidewater.llm import pii

# Invented contact data for tests; the card numbers are the usual published test numbers.
PARTS = ["ann.b@mail.example.com", "x@y", "a@b.c_d@e.f", "@a.b", "10.0.0.1", "1.2.3.4.5", "999.1.1.1", "010.0.255.1",
         "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "12 34", "+1 (555) 010-9999", "+49 30 1234",
         "+12)", "é", "语", " ", "\n", ".", "-", "+", "7", "word", "GB82WEST12345698765432", "GB83WEST12345698765432",
         "ssn 123-45-6789", "123-45-6789"]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number: str) -> bool:
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number)))
    return total % 10 == 0


def expected(text: str) -> list[str]:
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 13 <= len(number) <= 19 and luhn(number) \
                    or kind == "phone" and 9 <= len(number) <= 15:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


def test_spans_match_plain_patterns(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(400)]
    texts += [" ".join(["a@b.co 4111 1111 1111 1111x"] * 700), "7" * 50_000, "a" * 50_000, "a@b" + ".c" * 20_000, None]
    folder = saved(documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]), tmp_path)
    rows = {r.doc_id: r for r in pii.personal_data(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = expected(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert rows[i].spans.split(",")[:len(want)] == (want or [""])[:len(want)]
        assert rows[i].n_card == sum(s.startswith("card") for s in want)


def test_checksum_and_context_decide_on_further_kinds(spark):
    texts = ["pay to GB82WEST12345698765432", "pay to GB83WEST12345698765432", "SSN: 123-45-6789", "part 123-45-6789"]
    found = pii.find_personal_data(documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]))
    kinds = {r.doc_id: [s.kind for s in r.more_spans] for r in found.collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}


def test_account_numbers_in_groups(spark):
    # Published example numbers, and one with a wrong check digit.
    texts = {"IBAN GB82 WEST 1234 5698 7654 32, thanks": "IBAN [IBAN], thanks",
             "GB82WEST12345698765432": "[IBAN]",
             "BE68 5390 0754 7034 EUR 50": "[IBAN] EUR 50",
             "PAY DE89 3704 0044 0532 0130 00 NOW": "PAY [IBAN] NOW",
             "NO93 8601 1117 947": "[IBAN]",
             "GB83 WEST 1234 5698 7654 32": "GB83 WEST 1234 5698 7654 32"}
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    assert {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()} == dict(enumerate(texts.values()))


def test_masking_keeps_everything_else(spark):
    texts = ["é mail ann@b.example.com now", "+1 555 010 9999 x", "none", "", None]
    rows = [(i, t, "en", "web", 1) for i, t in enumerate(texts)]
    masked = pii.mask_personal_data(documents(spark, rows).withColumnRenamed("lang", "base_spans"))
    assert masked.columns == ["doc_id", "text", "base_spans", "source", "n_chars"]
    assert {r.doc_id: r.text for r in masked.collect()} == {
        0: "é mail [EMAIL] now", 1: "[PHONE] x", 2: "none", 3: "", 4: None}
    assert pii.mask_personal_data(documents(spark, [])).count() == 0
