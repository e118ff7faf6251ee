"""Benchmark overlap against a plain search of every window."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from hourlens.llm.decontaminate import (benchmark_overlap, item_windows, remove_contaminated,
                                        text_overlap, window_hits)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def run_of(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items):
    """n_words, n_hit and the item ids, by comparing every place with every window."""
    run, hit, found = run_of(text), set(), set()
    for item, body in items:
        words = run_of(body)
        size = min(13, len(words))
        windows = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else ()
        for at in range(len(run) - size + 1 if size else 0):
            if tuple(run[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(run), len(hit), sorted(found)


def test_equals_a_plain_search(spark, tables_dir):
    items = [(r["item_id"], r["text"]) for r in
             spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect()]
    texts = {r["doc_id"]: r["text"] for r in
             spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = benchmark_overlap(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    assert sum(r["contaminated"] for r in rows) > 0
    for row in rows:
        if row["n_hit"] or row["doc_id"] % 10 == 0:
            n_words, n_hit, found = expected(texts[row["doc_id"]], items)
            assert (row["n_words"], row["n_hit"], row["n_items"]) == (n_words, n_hit, len(found))
            assert row["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()
            assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


@pytest.fixture(scope="module")
def quiz(spark):
    # Made-up benchmark items: long, short, one word, none, NULL, and a repeated one.
    return spark.createDataFrame(
        [(1, " ".join(f"q{i}" for i in range(20))), (2, "Three short words"), (3, "Xylophone!"),
         (4, "..."), (5, None), (6, "three SHORT words"), (None, "nobody owns this")],
        "item_id bigint, text string")


def test_short_items_overlaps_and_blocks(spark, quiz):
    long_item = " ".join(f"q{i}" for i in range(20))
    texts = [f"well {long_item}, {long_item[:40]}", "three short words three short words",
             "a xylophone xylophone", "nothing here", "", None, "q1 " * 30]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    items = [(r["item_id"], r["text"]) for r in quiz.collect() if r["item_id"] is not None]
    want = sorted(tuple(expected(t, items)[1:]) for t in texts if expected(t, items)[1])
    got = sorted((r["n_hit"], r["items"]) for r in text_overlap(docs, quiz).collect())
    assert got == want
    whole = window_hits(docs, item_windows(quiz))
    blocks = window_hits(docs, item_windows(quiz), block_bytes=200)
    assert whole.count() == blocks.count() > 0


def test_removal_keeps_clean_rows_and_columns(spark, odd_documents, no_documents, quiz):
    kept = remove_contaminated(odd_documents, quiz)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count()
    dirty = odd_documents.withColumn("text", F.when(F.col("doc_id") == 1, "one XYLOPHONE")
                                     .otherwise(F.col("text")))
    assert remove_contaminated(dirty, quiz).count() == odd_documents.count() - 3
    assert remove_contaminated(no_documents, quiz).count() == 0
    assert remove_contaminated(odd_documents, quiz.limit(0)).count() == odd_documents.count()
