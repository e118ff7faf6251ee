"""Repeated lines against brute-force comparison."""

from __future__ import annotations

import random
import re

import pytest

from hourlens.llm import lines as operator
from hourlens.llm.components import connected_components
from hourlens.llm.lines import (document_line_copies, drop_repeated_lines, repeated_lines,
                                shingle_set, similar_lines, text_lines)


def plain_shingles(line: str) -> set[str]:
    line = " ".join(line.split())
    return {line[i:i + 12] for i in range(max(1, len(line) - 11))}


def made_up_lines() -> list[str]:
    """Invented sentences in groups of variants with one to three words changed."""
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(900)]
    lines = []
    for _ in range(60):
        base = pick.choices(words, k=pick.randrange(12, 60))
        for _ in range(pick.randrange(1, 15)):
            copy = list(base)
            for _ in range(pick.randrange(0, 3)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            lines.append(" ".join(copy))
    return lines


def test_components_recall_brute_force(spark):
    lines = made_up_lines()
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id bigint, text string")
    sets = [plain_shingles(line) for line in lines]
    links = [(i, j) for i in range(len(lines)) for j in range(i)
             if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    first = {r["doc_id"]: r["kept_doc_id"] for r in repeated_lines(docs).collect()}
    together = sum(first.get(i, i) == first.get(j, j) for i, j in links)
    assert together >= 0.93 * len(links) > 100
    linked = {i for pair in links for i in pair}
    assert set(first) <= linked
    assert similar_lines(text_lines(docs)).where("a >= b").count() == 0


def test_exact_repeats_of_the_corpus_all_go(spark, tables_dir):
    seen, want = set(), set()
    for row in spark.read.parquet(f"{tables_dir}/documents.parquet").orderBy("doc_id").collect():
        for number, line in enumerate((row["text"] or "").split("\n")):
            if re.search(r"[^ \t\n\x0b\f\r]", line):
                (want.add((row["doc_id"], number)) if line in seen else seen.add(line))
    rows = document_line_copies(spark, tables_dir).collect()
    got = {(r["doc_id"], r["line_no"]) for r in rows}
    assert want <= got and len(got) == len(rows)
    assert all((r["kept_doc_id"], r["kept_line_no"]) not in got for r in rows)


def test_cleaned_texts(spark, odd_documents, no_documents):
    docs = spark.createDataFrame(
        [(1, "same line here\n\nfirst"), (2, "x\nsame line here\n\nx"), (3, None), (4, ""), (None, "first")],
        "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert got == {1: "same line here\n", 2: "x\n", 3: None, 4: "", None: "first"}
    cleaned = drop_repeated_lines(odd_documents)
    assert cleaned.columns == odd_documents.columns and cleaned.count() == odd_documents.count()
    assert drop_repeated_lines(no_documents).count() == 0


def test_every_character_starts_a_shingle(spark):
    rows = ["to be or not", "to be or not to be", "https://example.com/a/page-one", "a\tb  c", " x ",
            "水" * 5 + "火木金土日月年時分秒", "𝒳" * 14, *("".join(map(str, range(n)))[:n] for n in range(60, 160))]
    named = {}  # the hash of each shingle, the same in every line
    for line, hashes in (spark.createDataFrame([(r,) for r in rows], "line string")
                         .select("line", shingle_set("line")).collect()):
        assert len(hashes) == len(set(hashes)) == len(plain_shingles(line))
        named[line] = set(hashes)
    assert len(named) == len(rows)
    for a in rows:
        for b in rows:
            assert len(named[a] & named[b]) == len(plain_shingles(a) & plain_shingles(b))


def kept_together(spark, couples: list[tuple[str, str]]) -> tuple[int, int]:
    """How many of the similar ``couples`` end in one group, and how many there are."""
    docs = spark.createDataFrame([(i, "\n".join(c)) for i, c in enumerate(couples)], "doc_id bigint, text string")
    first = {(r["doc_id"], r["line_no"]): (r["kept_doc_id"], r["kept_line_no"])
             for r in repeated_lines(docs).collect()}
    sets = [(plain_shingles(a), plain_shingles(b)) for a, b in couples]
    alike = [i for i, (a, b) in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)]
    return sum(first.get((i, 0), (i, 0)) == first.get((i, 1)) for i in alike), len(alike)


def test_changed_numbers_among_short_words(spark):
    """Made-up lines of short words and numbers, each with a copy that has one number changed."""
    pick, couples = random.Random(4), []
    for _ in range(300):
        words = ["".join(pick.choices("abcdefghij", k=pick.randrange(1, 8))) for _ in range(35)]
        words[10:15] = map(str, pick.choices(range(10), k=5))
        line = " ".join(words)
        words[pick.randrange(10, 15)] = "10"
        couples.append((line, " ".join(words)))
    together, links = kept_together(spark, couples)
    assert together >= 0.99 * links > 200


@pytest.mark.parametrize("crowded", [100, 1_000_000])
def test_similar_variants_of_a_crowded_template(spark, monkeypatch, crowded):
    """One made-up notice under 2,000 names; each name has a second spelling."""
    monkeypatch.setattr(operator, "_CROWDED", crowded)
    pick, couples = random.Random(3), []
    for _ in range(2000):
        name = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=40))
        notice = "Copyright by {}. All rights reserved, see the licence for the terms of use and for the contact."
        couples.append((notice.format(name + "er"), notice.format(name + "re")))
    together, links = kept_together(spark, couples)
    assert together >= 0.99 * links > 1900


def test_long_words_with_a_common_start_stay(spark):
    texts = ["https://example.com/" + end for end in ("reports/2016/summary.html", "images/harbour-view.png")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert repeated_lines(docs).count() == 0


def test_columns_named_like_helpers(spark):
    rows = [(1, "the same line of text here\nanother line that stays", 5, "x", None),
            (2, "the same line of text here", 6, "y", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int, of string, of_text boolean")
    got = sorted(map(tuple, drop_repeated_lines(docs).collect()))
    assert got == [rows[0], (2, "", 6, "y", True)]


def test_last_links_joined_in_one_task(spark):
    pick = random.Random(5)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(220)] + [(None, 1), (3, None), (7, 7)]
    pairs = spark.createDataFrame(links, "a long, b long")
    want = sorted(map(tuple, connected_components(pairs).collect()))
    for one_task in (60, 1000):
        assert sorted(map(tuple, connected_components(pairs, one_task).collect())) == want
    assert connected_components(pairs.limit(0), 1000).count() == 0
