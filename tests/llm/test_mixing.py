"""Source targets against plain water filling, and what the mix promises."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourlens.llm.mixing import copies, draw, inclusion, mix_documents, mixed_sizes, plan_mix, source_targets


def shared_out(sizes: list[int], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Targets by resharing the excess until no source is above its limit."""
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    total, full = share * sum(sizes), set()
    while True:
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        left = total - sum(most * sizes[i] for i in full)
        target = [most * s if i in full else left * weights[i] / open_weight
                  for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in full and target[i] > most * s}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 5], [0, 10, 10, 7], [9],
                                   [5, 50, 500, 5000, 3, 30, 300]])
def test_targets_equal_resharing(spark, sizes):
    totals = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)],
                                   "source string, source_size bigint")
    got = [r["target"] for r in source_targets(totals).orderBy("source").collect()]
    assert got == pytest.approx(shared_out(sizes))


def test_the_mix_meets_its_targets(spark, tables_dir):
    rows = mixed_sizes(spark, tables_dir).collect()
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    taken, sizes, targets, longest = Counter(), Counter(), {}, defaultdict(int)
    for r in rows:
        doc = docs[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        assert r["taken"] <= 2 * r["size"]
        taken[doc["source"]] += r["taken"]
        sizes[doc["source"]] += r["size"]
        targets[doc["source"]] = r["target"]
        longest[doc["source"]] = max(longest[doc["source"]], r["size"])
        assert r["source_size"] is not None
    order = sorted(sizes, key=lambda s: (s is None, s))
    assert [targets[s] for s in order] == pytest.approx(shared_out([sizes[s] for s in order]))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source]
    assert sorted(rows) == sorted(mixed_sizes(spark, tables_dir).collect())


def test_documents_have_their_own_chances(spark):
    sizes = [10 + 40 * (i % 100) for i in range(400)]
    rows = spark.createDataFrame([(i, f"s{i % 2}", s) for i, s in enumerate(sizes)], "doc_id int, source string, size long")
    drawn, wanted, n = Counter(), {}, 12
    for seed in range(n):
        sized = rows.withColumn("draw", draw(F.col("doc_id"), seed=seed))
        plan = plan_mix(sized, share=0.5).withColumnRenamed("source", "of")
        result = sized.join(plan, F.col("source") == F.col("of")).withColumns({"times": copies(), "chance": inclusion()})
        for r in result.collect():
            drawn[r["doc_id"]] += r["times"] - r["whole"]
            wanted[r["doc_id"]] = r["chance"]
    for source in range(2):
        for third in range(3):  # short, middling and long documents
            some = [i for i, s in enumerate(sizes) if i % 2 == source and s // 1340 == third]
            chance = sum(wanted[i] for i in some) / len(some)
            assert sum(drawn[i] for i in some) / len(some) / n == pytest.approx(chance, abs=0.06)
        short, long = min(wanted[i] for i in range(source, 400, 2)), max(wanted[i] for i in range(source, 400, 2))
        assert 0 < short < long - 0.1 and long < 1


def test_mixed_documents_are_whole_rows(spark, odd_documents, no_documents):
    mixed = mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixed.exceptAll(odd_documents.union(odd_documents)).count() == 0
    assert mixed.where(F.coalesce("text", F.lit("")).rlike(r"^\s*$")).count() == 0
    assert mix_documents(no_documents).count() == 0
    blank = odd_documents.where("text is null or trim(text) = ''")
    assert mix_documents(blank).count() == 0
