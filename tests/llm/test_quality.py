"""Quality measures against plain regular expressions, verdicts against labels."""

from __future__ import annotations

import re
from collections import Counter

from hourlens.llm.quality import document_quality, keep_good, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside |= {i, i + 1, i + 2}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated,
            len(inside))


def test_measures_of_odd_texts():
    for text in [None, "", " \n ", "a", "a b c", "a b c a b c", "a a a a", "a a a", "x y\nx y\n\n\n x y",
                 "é ß 漢字 # <b> |\r\n\v\f \x85 end", "one two\n" * 5000, "z" * 300_000]:
        assert measure(text) == expected(text), text


def test_measures_and_verdicts_of_the_corpus(spark, tables_dir):
    texts = {r["doc_id"]: r["text"] for r in
             spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    labels = {r["doc_id"]: r["quality"] for r in
              spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    rows = document_quality(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    right = []
    for row in rows:
        assert tuple(row)[1:6] == expected(texts[row["doc_id"]])
        assert row["base_failed"] == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"])
        assert not (row["base_failed"] and row["kept"])
        if not row["base_failed"] and labels.get(row["doc_id"]) is not None:
            right.append(row["kept"] == bool(labels[row["doc_id"]]))
    assert sum(right) >= 0.98 * len(right)


def test_keeping_good_documents(spark, odd_documents, no_documents):
    kept = keep_good(odd_documents)
    assert kept.columns == odd_documents.columns
    assert [r["doc_id"] for r in kept.collect()] == [6]
    assert keep_good(no_documents).count() == 0


def _reports(spark, n: int):
    """A usual source, and a clean one of ``n`` documents that is full of bars; made up for the test."""
    text = lambda i, bar: " ".join(f"{'abcdefghij'[(i + k) % 10] * (1 + k % 7)}{k}{bar}" for k in range(80))
    rows = [(i, text(i, ""), "en", "plain", 0) for i in range(400)]
    rows += [(1000 + i, text(i, " |"), "en", "tables", 0) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_a_clean_source_keeps_its_documents_as_it_grows(spark):
    for n in (99, 100, 101):
        assert keep_good(_reports(spark, n)).count() == 400 + n


def test_runs_agree(spark, tables_dir):
    first, second = (sorted(r["doc_id"] for r in document_quality(spark, tables_dir).where("kept").collect())
                     for _ in range(2))
    assert first == second


def test_texts_are_measured_once(spark, tables_dir):
    kept = keep_good(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    assert "ArrowEvalPython" not in kept._jdf.queryExecution().executedPlan().toString()
