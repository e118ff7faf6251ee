"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from hourlens.llm import negatives

EMBEDDING = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, every: int = 50) -> set[tuple]:
    kept = {}
    for vec_id, vector, label in rows:
        if vec_id is None or vector is None or label is None:
            continue
        if any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, row), row)
    width = max((len(v) for _, v in kept.values()), default=0)
    ids = sorted(kept)
    x = np.array([kept[i][1] + [0] * (width - len(kept[i][1])) for i in ids], dtype=np.int64).reshape(len(ids), -1)
    found = set()
    for at, anchor in enumerate(ids):
        if anchor % every:
            continue
        ranked = sorted(zip((-(x @ x[at])).tolist(), ids))
        same = [(-s, i) for s, i in ranked if kept[i][0] == kept[anchor][0] and i != anchor][:5]
        for score, positive in same:
            fit = [(-s, i) for s, i in ranked if kept[i][0] != kept[anchor][0]
                   and 50 * score <= -100 * s <= 95 * score][:3]
            found |= {(anchor, positive, r + 1, i, score, s) for r, (s, i) in enumerate(fit)}
    return found


def test_corpus_embeddings(spark, tables_dir):
    rows = [(r["vec_id"], r["embedding"], r["label"] if r["label"] is None or r["vec_id"] % 7 else
             (r["label"] + 1) % 10) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()]
    got = [tuple(r) for r in negatives.embedding_negatives(spark, tables_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_clusters_copies_and_odd_rows(spark, monkeypatch):
    # Small leaves, so that the tree is deep and leaves out most of it.
    monkeypatch.setattr(negatives, "LEAF_ROWS", 20)
    pick = random.Random(5)
    centres = [[pick.gauss(0, 2) for _ in range(6)] for _ in range(12)]
    rows = [(i, [c + pick.gauss(0, 0.2) for c in centres[i % 12]], pick.randrange(3)) for i in range(1500)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 2) for i in range(1500, 2300)]  # copies: all ties
    rows += [(3000, None, 1), (3050, [1.0] * 6, None), (None, [1.0] * 6, 1), (3100, [1.0, None] * 3, 1),
             (3150, [1.0, math.nan] * 3, 1), (3200, [math.inf] * 6, 1), (3250, [1.0, 2.0], 1), (3300, [], 1),
             (3350, [0.0] * 6, 77), (50, rows[50][1], rows[50][2]), (100, [9.0] * 6, 2)]
    frame = spark.createDataFrame(rows, EMBEDDING).withColumn("leaf", F.lit("x")).repartition(4)
    got = [tuple(r) for r in negatives.hard_negatives(
        negatives.whole_vectors(frame), F.col("vec_id") % 50 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_subtrees_out_of_reach_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 20)
    pick = random.Random(6)
    rows = [(i, [100.0 * (i % 8 == d) + pick.random() for d in range(8)], i % 3) for i in range(2000)]
    index = negatives.build_index(negatives.whole_vectors(spark.createDataFrame(rows, EMBEDDING)))
    read = []
    monkeypatch.setattr(negatives, "files_below", lambda leaf: read.append(leaf) or [])
    x = np.floor(256 * np.array([rows[0][1]]))
    least = (x @ x.T) * 0.9
    negatives._search(index, x, np.array([0]), np.array([0]), negatives.Best(least, least * 2, 3), same=True)
    assert 0 < len(read) < 0.3 * negatives.BRANCHES ** index.tree.levels


def test_no_rows(spark):
    empty = negatives.whole_vectors(spark.createDataFrame([], EMBEDDING))
    assert negatives.hard_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0
