"""Personal data: patterns as plain regular expressions, the model on made-up and unseen sentences.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest

from hourlens.llm import personal
from hourlens.llm.personal import KINDS, Span

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        twice = [2 * x - 9 * (x > 4) if i % 2 else x for i, x in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text: str | None) -> dict[str, list[tuple]]:
    return {kind: [m.span() for m in re.finditer(pattern, text or "") if passes(kind, m[0])]
            for kind, pattern in PATTERNS.items()}


ODD = [
    "", "a@b.c@d.e.f", "a@b.c_d@e.f", "a@b.c.@d.e", "@b.c x@y x@y. é@b.co", "%+-@-.-", "x@a..b@c.d", "a@b@c.de",
    "1.2.3.4.5.6.7.8 1.2.3 256.1.1.1 01.002.0255.4 1.2.3.4444", "1.2.3.4.", "4111 1111-1111 1111 4111111111111112",
    "4111  1111 1111 1111", "41111111111111114111111111111111", "+1 (555) 010-1234 +1 +12 34", "+1" + " " * 50 + "x",
    "+49 30 1234567 10.0.0.1", "++49301234567", "漢字 jane@example.org 🙂 +44 20 7946 0958",
]


@pytest.mark.parametrize("text", ODD)
def test_patterns_on_odd_texts(text):
    assert {k: list(map(tuple, v)) for k, v in personal.plain_spans(text).items()} == expected(text)


def test_very_long_texts_take_linear_time():
    weights = personal.model()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a." * 500_000, "1." * 500_000, "+1 " * 200_000, "@a" * 200_000,
                 "(at) " * 100_000, "12 34 " * 20_000):
        personal.choose(text, weights, {s for v in personal.plain_spans(text).values() for s in v})


def test_unseen_sentences():
    weights = personal.model()
    unseen = personal.training_sentences(1000, seed=77)
    right = [dict(personal.choose(text, weights)) == {s: k for s, k in named.items() if s in set(personal.candidates(text))}
             for text, named in unseen]
    assert sum(right) >= 0.98 * len(right)
    kinds = lambda text: [(text[s.begin:s.end], k) for s, k in personal.choose(text, weights)]
    assert kinds("Reach jane.roe (at) example dot org or call (555) 010-1234 today.") == [
        ("jane.roe (at) example dot org", "email"), ("(555) 010-1234", "phone")]
    assert kinds("Chapter 12, 2019-04-05, pages 1021-1034, look at the dots on 3.14159265") == []


def test_choice_is_the_best_of_all():
    weights = personal.model()
    text = "call 030 1234567 555-010-1234 or 10 [.] 1 [.] 2 [.] 33"
    spans = sorted(set(personal.candidates(text)))
    gain = {s: max(np.array(personal.features(text, s), float) @ weights) for s in spans}
    good = [s for s in spans if gain[s] > 0]
    best = max((sum(gain[s] for s in some) for n in range(4) for some in combinations(good, n)
                if all(a.end <= b.begin for a, b in zip(some, some[1:]))))
    assert sum(gain[s] for s, _ in personal.choose(text, weights)) == pytest.approx(best)
    taken = Span(text.index("1234567"), text.index("1234567") + 7)
    assert all(s.end <= taken.begin or s.begin >= taken.end for s, _ in personal.choose(text, weights, [taken]))


def test_corpus(spark, tables_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = personal.document_personal_data(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    found = more = 0
    for row in rows:
        want = expected(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in KINDS] == [len(want[kind]) for kind in KINDS]
        spans = sorted((b, KINDS.index(k), e) for k, v in want.items() for b, e in v)
        text = ",".join(f"{KINDS[k]}:{b}:{e}" for b, k, e in spans)
        assert row["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        all_spans = row["spans"].split(",") if row["spans"] else []
        assert set(text.split(",") if text else []) <= set(all_spans)
        found, more = found + len(spans), more + len(all_spans) - len(spans)
    assert more <= 0.05 * found


def test_redaction(spark, odd_documents, no_documents):
    clean = personal.redacted(odd_documents)
    assert clean.columns == odd_documents.columns and clean.exceptAll(odd_documents).count() == 0
    rows = [(1, "🙂 mail jane@example.org, or +49 30 1234567 10.0.0.1!"), (2, "ip 10.0.0.1"), (3, None)]
    got = dict(map(tuple, personal.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == {1: "🙂 mail [email], or [phone] [ip]!", 2: "ip [ip]", 3: None}
    assert personal.redacted(no_documents).count() == 0
