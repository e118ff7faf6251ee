"""Judge documents by rules whose limits adapt to their language and source.

Each document is measured once (word and symbol counts, repeated lines and
phrases).  The measures of each language and source are summarised in quantile
sketches: counts of documents in buckets that grow by one percent.  Such counts add
up, so the same ones also describe a language and the whole corpus, and they are
the same in every run.  A document fails when a measure lies far outside what is
usual for its group: above the median by a fixed slack plus several times the spread
below the median.  Junk of up to half a group doesn't move these limits, and a group
without outliers loses nothing.  The fewer documents a source has, the more its
limits lean on those of its language, and those on the limits of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlens.llm.tables import documents, stored

LEAST_WORDS = 50
PRIOR_DOCUMENTS = 10  # a group of so many documents has limits halfway between its own and the larger group's
SPREADS = 6.0
GROWTH, FINEST = 1.01, 0.001  # buckets of a sketch: their growth, and the width of the first by that growth
# Measure: how far above the median a value is never held against a document.
SLACK = {"symbols": 0.1, "repeated_lines": 0.1, "repeated_words": 0.4, "word_length": 3.0}
SYMBOLS = "#*$%&|<>"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    code = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    _, pair = np.unique(code[:-1] * len(number) + code[1:], return_inverse=True)
    _, window, times = np.unique(pair[:-1] * len(number) + code[2:], return_inverse=True,
                                 return_counts=True)
    twice = times[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= twice
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``STATS`` for one whole text; NULL has no words."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATS]))
def text_stats(texts: pa.Array) -> pa.Array:
    columns = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(-1, len(STATS)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], STATS)


def base_failed(s: Column) -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _measures(s: Column) -> dict[str, Column]:
    words = F.greatest(s["n_words"], F.lit(1))
    return {"symbols": s["n_symbols"] / words, "repeated_lines": s["n_dup_lines"] / words,
            "repeated_words": s["n_repeat_words"] / words, "word_length": s["word_chars"] / words}


def sketches(stats: DataFrame) -> DataFrame:
    """``lang, source, measure, bucket, n``: documents by measure, without those that fail the fixed rules."""
    bucket = lambda value: F.round(F.log1p(value / FINEST) / F.log(F.lit(GROWTH))).cast("int")
    each = F.array(*(F.struct(F.lit(name).alias("measure"), bucket(value).alias("bucket"))
                     for name, value in _measures(F.col("stats")).items()))
    return (stats.where(~base_failed(F.col("stats"))).select("lang", "source", F.inline(each))
            .groupBy("lang", "source", "measure", "bucket").agg(F.count("*").alias("n")))


def _limits(sketches: DataFrame, *keys: str) -> DataFrame:
    """``keys, measure, documents, limit``: the upper limit of each measure, for each group."""
    group = Window.partitionBy(*keys, "measure")
    merged = (sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
              .withColumn("upto", F.sum("n").over(group.orderBy("bucket")))
              .withColumn("documents", F.sum("n").over(group)))
    value = (F.pow(F.lit(GROWTH), F.col("bucket")) - 1) * FINEST
    quantile = lambda rank: F.min(F.when(F.col("upto") >= rank * F.col("documents"), value))
    slack = F.element_at(F.create_map(*(F.lit(x) for item in SLACK.items() for x in item)), F.col("measure"))
    return (merged.groupBy(*keys, "measure", "documents").agg(quantile(0.5).alias("median"), quantile(0.25).alias("low"))
            .select(*keys, "measure", "documents",
                    (F.col("median") + slack + SPREADS * (F.col("median") - F.col("low"))).alias("limit")))


def group_limits(stats: DataFrame) -> DataFrame:
    """``lang, source, limits`` for every language and source with a document that may pass.

    ``stats`` has ``lang, source`` and the struct ``stats``.
    """
    counts = stored(sketches(stats), "sketches")
    blend = lambda own, larger: ((F.col(f"{own}.documents") * F.col(f"{own}.limit") + PRIOR_DOCUMENTS * larger)
                                 / (F.col(f"{own}.documents") + PRIOR_DOCUMENTS))
    of_all = _limits(counts).alias("a")
    of_lang = (_limits(counts, "lang").alias("l").join(of_all, F.col("l.measure") == F.col("a.measure"))
               .select("l.lang", "l.measure", blend("l", F.col("a.limit")).alias("limit")).alias("l"))
    limits = (_limits(counts, "lang", "source").alias("o")
              .join(of_lang, (F.col("o.measure") == F.col("l.measure")) & F.col("o.lang").eqNullSafe(F.col("l.lang")))
              .select("o.lang", "o.source", "o.measure", blend("o", F.col("l.limit")).alias("limit")))
    of = lambda name: F.max(F.when(F.col("measure") == name, F.col("limit")))
    return stored(limits.groupBy("lang", "source").agg(F.struct(*(of(m).alias(m) for m in SLACK)).alias("limits")),
                  "limits")


def _verdicts(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` (with ``lang, source, stats``) and the columns ``failed, kept``."""
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                           "limits")
    within = F.lit(True)
    for name, value in _measures(F.col("stats")).items():
        within &= F.coalesce(value <= F.col(f"limits.{name}"), F.lit(True))
    failed = base_failed(F.col("stats"))
    return (rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                      & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("failed", failed).withColumn("kept", ~failed & within))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; repeated rows stay.

    ``docs`` needs ``text, lang, source``.  NULL and empty texts have no words
    and go; NULL languages and sources are groups of their own.
    """
    measured = stored(docs.select(F.struct("*").alias("doc"), text_stats("text").alias("stats")), "measured")
    rows = measured.select("doc", "doc.lang", "doc.source", "stats")
    return _verdicts(rows, group_limits(rows.drop("doc"))).where("kept").select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    stats = stored(documents(spark, tables_dir).select(
        "doc_id", "lang", "source", text_stats("text").alias("stats")), "stats")
    return _verdicts(stats, group_limits(stats)).select(
        "doc_id", "stats.*", F.col("failed").alias("base_failed"), "kept")
