"""Mix documents of several sources to target weights.

Each source gets a target number of words.  A document is first copied as
often as its source's target holds the whole source; the rest of the target is
drawn by Pareto order sampling: every document gets a pseudo-random number
``u`` from its own values, is ranked by the odds of ``u`` over its inclusion
odds, and the lowest ranks are taken until the rest is full.  The sample size
is thus fixed, while every document has its own inclusion probability: longer
documents have a higher one than short ones, balanced so that the expected words
of a source still are its target.

The rank at which a source is full comes from two grouped sums (coarse rank
cells, then the fine cells of the one coarse cell where the target is
reached), so no source is ever sorted, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlens.llm.tables import WORD, documents, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
LONG = 1000  # words from which a document counts as rather long than short
_CELL_BITS = 12


def n_words(text: Column) -> Column:
    """Words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``target`` words per source, added to ``source, source_size`` (one row per source).

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    ``share`` of all words.  No target exceeds ``most`` times its source; what
    a full source can't take goes to the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("place") % F.lit(len(weights)) + 1).cast("int"))
    rows = (totals
            .withColumn("place", F.row_number().over(
                Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    # Raise one common level of words per weight: a source is full when the
    # level that fills it needs no more than there is to share out.
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    rows = (rows.withColumn("wanted", wanted)
            .withColumn("left_weight", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("full", F.coalesce(F.sum("most").over(before), F.lit(0.0))
                        + F.col("full_at") * F.col("left_weight") <= F.col("wanted")))
    taken = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return (rows.withColumn("level", F.try_divide(F.col("wanted") - taken, open_weight))
            .select(*totals.columns,
                    F.when(F.col("full"), F.col("most"))
                    .otherwise(F.least("most", F.col("level") * F.col("weight"))).alias("target")))


def _length_share() -> Column:
    """From 0 for very short documents to 1 for very long ones."""
    return F.col("size") / (F.col("size") + F.lit(LONG))


def inclusion() -> Column:
    """The chance that a document is drawn once more than its source's whole copies.

    Weighted by size, the chances of a source have the mean ``rest_share``.
    """
    return F.col("rest_share") + (F.least("rest_share", 1 - F.col("rest_share"))
                                  * (_length_share() - F.col("usual_length")))


def _rank_cell() -> Column:
    """The Pareto rank odds(u) / odds(inclusion), mapped to 2^24 ordered cells."""
    odds = F.col("draw") / (1 - F.col("draw"))
    rank = odds / (inclusion() / (1 - inclusion()))
    return F.floor(rank / (1 + rank) * F.lit(float(1 << 2 * _CELL_BITS))).cast("long")


def plan_mix(sized: DataFrame, weights=WEIGHTS, share: float = SHARE,
             most: float = MOST_COPIES) -> DataFrame:
    """One row per source: its words, target, certain copies and last rank taken.

    ``sized`` has ``source, size, draw`` per document, ``draw`` in (0, 1).
    """
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.coalesce(F.try_divide(F.sum(F.col("size") * _length_share()), F.sum("size")), F.lit(0.0)).alias("usual_length"))
    share_of = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = stored(
        source_targets(totals, weights, share, most)
        .withColumn("whole", F.floor(share_of))
        .withColumn("rest_share", share_of - F.floor(share_of))
        .withColumn("rest", F.col("rest_share") * F.col("source_size")), "targets")

    open_sources = targets.where("rest_share > 0").withColumnRenamed("source", "of")
    ranked = (sized.join(open_sources, F.col("source").eqNullSafe(F.col("of")))
              .select("source", "size", "rest", _rank_cell().alias("cell")))
    upto = Window.partitionBy("source").orderBy("part")

    coarse = (ranked.groupBy("source", "rest", F.shiftright("cell", _CELL_BITS).alias("part"))
              .agg(F.sum("size").alias("words"))
              .withColumn("upto", F.sum("words").over(upto)))
    edge = stored(coarse.where("upto >= rest - 0.5")
                  .groupBy("source").agg(F.min(F.struct("part", F.expr("upto - words AS base"))).alias("e"))
                  .select(F.col("source").alias("of"), "e.part", "e.base"), "edge")
    fine = (ranked.join(edge, F.col("source").eqNullSafe(F.col("of"))
                        & (F.shiftright("cell", _CELL_BITS) == F.col("part")))
            .groupBy("source", "rest", "base", F.col("cell").alias("part"))
            .agg(F.sum("size").alias("words"))
            .withColumn("upto", F.col("base") + F.sum("words").over(upto)))
    first = edge.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", (F.shiftleft("part", _CELL_BITS) - 1).alias("last"),
        F.abs(F.col("base") - F.col("rest")).alias("off"))
    cuts = (fine.select("source", F.col("part").alias("last"),
                        F.abs(F.col("upto") - F.col("rest")).alias("off"))
            .union(first)
            .groupBy("source").agg(F.min_by("last", F.struct("off", "last")).alias("last"))
            .withColumnRenamed("source", "of"))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                  .drop("of", "rest"), "mix")


def copies() -> Column:
    """How often a document joined with its source's plan row is taken."""
    drawn = F.when(F.col("rest_share") > 0, _rank_cell() <= F.col("last")).otherwise(False)
    return F.when(F.col("size") > 0, F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("long")
                  ).otherwise(F.lit(0).cast("long"))


def draw(*keys: Column, seed: int = 1) -> Column:
    """A number in (0, 1) that depends on the document's own values only."""
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (mixed + F.lit(0.5)) / F.lit(float(1 << 52))


def mix_documents(docs: DataFrame, seed: int = 1, weights=WEIGHTS, share: float = SHARE,
                  most: float = MOST_COPIES) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    ``docs`` needs ``doc_id, text, source`` and keeps all its columns.  A NULL
    source is a source of its own; documents without a word are left out;
    equal rows are drawn alike; an empty table gives an empty table.
    """
    size = n_words(F.col("text"))
    chance = draw(F.col("doc_id"), F.col("source"), size, seed=seed)
    sized = stored(docs.select("source", size.alias("size"), chance.alias("draw")), "sizes")
    plan = plan_mix(sized, weights, share, most).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"), chance.alias("draw"))
    times = copies()
    return (rows.join(plan, F.col("doc.source").eqNullSafe(F.col("of")))
            .withColumn("times", times).where("times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
            .select("doc.*"))


def mixed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus, the words the mix takes from it.

    ``doc_id, size, source_size, target, taken``: the document's and its
    source's words, the source's target and the words taken, copies counted.
    """
    size = n_words(F.col("text"))
    sized = stored(documents(spark, tables_dir)
                   .select("doc_id", "source", size.alias("size"),
                           draw(F.col("doc_id"), F.col("source"), size).alias("draw")), "sizes")
    plan = plan_mix(sized).withColumnRenamed("source", "of")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies()).alias("taken")))
