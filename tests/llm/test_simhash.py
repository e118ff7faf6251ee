"""Fingerprints and links against brute force."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from hourlens.llm.simhash import anchors, document_groups, drop_near_copies, fingerprint, groups, links


def expected(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts():
    for text in [None, "", " ", "One", "one TWO", "Éa b C d", "a b c d e f g", "x " * 70_000]:
        assert fingerprint(text) == expected(text)


def test_anchors_meet_whenever_two_bits_differ():
    pick = random.Random(3)
    for _ in range(500):
        value = pick.getrandbits(64)
        other = value ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64)
        assert anchors(value, 2)[0] in anchors(other, 2)[1]


def test_links_equal_brute_force(spark):
    pick = random.Random(4)
    values = [0]
    for _ in range(60):
        values.append(pick.getrandbits(64))
        for _ in range(12):
            values.append(values[-1] ^ 1 << pick.randrange(64) ^ (pick.random() < .5) << pick.randrange(64))
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for most in (1, 2, 3):
        want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert {tuple(r) for r in links(frame, most).collect()} == want


def test_groups_of_the_corpus(spark, tables_dir):
    texts = {r["doc_id"]: r["text"] for r in
             spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    marks = {i: expected(t) for i, t in texts.items()}
    group = {i: i for i in marks}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(marks)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"])
           for r in document_groups(spark, tables_dir).collect()}
    assert got == {i: (f"{marks[i]:016x}", root(i)) for i in ids}


def test_one_document_of_each_group_stays(spark, odd_documents, no_documents):
    kept = drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.orderBy("doc_id").collect()]
    marked = odd_documents.select("doc_id", F.lit(0).cast("long").alias("fingerprint"))
    assert {r["component_id"] for r in groups(marked).collect()} == {1}
    # Texts without words (2, 3, 4, NULL) are one group; both texts under id 1 stay, one once.
    assert ids == [None, 1, 1, 2, 5, 6]
    assert drop_near_copies(no_documents).count() == 0
