"""Find lines that repeat, word for word or nearly, and keep one of each.

A line's shingles are its stretches of 12 characters, one from every character.
MinHash signatures, cut into bands, bring similar lines into common buckets.
Each line is first compared with its bucket's first and last.  While crowded buckets are
left, lines are compared with others drawn from theirs, for as long as that settles at
least half of those; so large groups of near copies are linked without forming their
pairs.  Buckets that still hold unlinked lines are settled by an exact join: of two
similar lines, the rarest fifth or so of the shingles must have one in common.
Variants of one template differ in just those, so they meet only where they are alike.
A pair counts only if the exact Jaccard similarity of the shingles is high enough.
Linked lines form components of a distributed graph, of which the first occurrence stays.

Shingles are hashed in Arrow batches: as SQL rows, one for each character of the
corpus, they cost about ten times as much.  Equal lines share one digest and are one node
from the start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlens.llm.components import connected_components
from hourlens.llm.tables import documents, stored

SIMILAR = 0.8
BANDS, ROWS = 9, 3  # 99.8 % of pairs at 0.8 share a band
SHINGLE = 12
_CHUNK = 1 << 20  # characters hashed at a time
_FEW_LINKS = 200_000  # links that one task joins
_CROWDED = 100  # lines in a bucket from which on others are drawn before the exact join


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, line_no, line`` of every line with a word in it.

    ``text_key`` tells documents apart that share an id.
    """
    # The key is computed before the lines are exploded, once for each text.
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .select("doc_id", "text_key",
                    F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"\S")))


def _hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles of ``lines``, and where those of each line start."""
    spaced = [" ".join(line.split()).ljust(SHINGLE, "\0") for line in lines]
    sizes = np.fromiter(map(len, spaced), np.int64, len(spaced))
    one = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    factor = 0x9E3779B97F4A7C15
    power = lambda n: np.uint64(pow(factor, n, 1 << 64))
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    twelve = eight[:-4] * power(4) + four[8:]
    whole = np.ones(len(one), bool)  # shingles that don't reach into the next line
    for back in range(1, SHINGLE):
        whole[np.cumsum(sizes) - back] = False
    h = twelve[whole[:len(twelve)]]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32)), np.cumsum(sizes - SHINGLE + 1) - (sizes - SHINGLE + 1)


def _runs(sizes: Iterable[int]) -> Iterator[slice]:
    """Successive rows in runs of about ``_CHUNK`` characters."""
    first = size = last = 0
    for last, more in enumerate(sizes, 1):
        size += more
        if size >= _CHUNK:
            yield slice(first, last)
            first, size = last, 0
    if first < last:
        yield slice(first, last)


def _sets(lines: list[str]) -> np.ndarray:
    """The different shingles of each line, sorted: its number in the upper 24 bits, a hash below."""
    h, starts = _hashes(lines)
    number = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(starts, append=len(h)))
    return np.unique(number << np.uint64(40) | h >> np.uint64(24))


@F.arrow_udf(T.ArrayType(T.LongType()))
def line_buckets(lines: pa.Array) -> pa.Array:
    """A line's bucket in each band.

    The minimum of ``hash XOR constant`` picks each shingle of a set with equal
    chance, so one hash per shingle serves all minima.
    """
    found = [np.empty((0, BANDS), np.uint64)]
    lines = lines.to_pylist()
    for run in _runs(map(len, lines)):
        chunk = lines[run]
        h, starts = _hashes(chunk)
        low = h.astype(np.uint32)
        least = [np.minimum.reduceat(low ^ np.uint32(i * 0x9E3779B1 & 0xFFFFFFFF), starts).astype(np.uint64)
                 for i in range(BANDS * ROWS)]
        bands = []
        for b in range(BANDS):
            bucket = np.full(len(chunk), b + 1, np.uint64)
            for row in least[b * ROWS:(b + 1) * ROWS]:
                bucket = (bucket ^ row) * np.uint64(0x9E3779B97F4A7C15)
                bucket ^= bucket >> np.uint64(29)
            bands.append(bucket)
        found.append(np.stack(bands, axis=1))
    values = np.concatenate(found).view(np.int64).ravel()
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, BANDS, dtype=np.int32), values)


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(lines: pa.Array) -> pa.Array:
    """Hashes of the different shingles of a line."""
    lines, sets = lines.to_pylist(), []
    for run in _runs(map(len, lines)):
        keys = _sets(lines[run])
        ends = np.cumsum(np.bincount((keys >> np.uint64(40)).astype(np.int64)))
        sets += np.split((keys & np.uint64((1 << 40) - 1)).astype(np.int64), ends[:-1])
    return pa.array(sets, pa.list_(pa.int64()))


@F.arrow_udf(T.DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the shingles of two lines."""
    a, b = a.to_pylist(), b.to_pylist()
    shares = [np.empty(0)]
    for run in _runs(len(one) + len(other) for one, other in zip(a, b)):
        one, other = _sets(a[run]), _sets(b[run])
        both = np.intersect1d(one, other, assume_unique=True)
        one, other, both = (np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=run.stop - run.start)
                            for keys in (one, other, both))
        shares.append(both / (one + other - both))
    return pa.array(np.concatenate(shares), pa.float64())


def line_id(line: Column) -> Column:
    """Short name of a line while similar ones are sought; should two share one, both are compared."""
    return F.xxhash64(line)


def bucket_ends(placed: DataFrame) -> DataFrame:
    """``bucket, low, high, n``: first, last and number of lines of each bucket that has several."""
    return (placed.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                         F.count("*").alias("n")).where("n > 1"))


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def unsettled(crowded: DataFrame, linked: DataFrame) -> DataFrame:
    """``bucket, id, component`` of the rows of ``crowded`` whose bucket holds several components."""
    groups = connected_components(linked, _FEW_LINKS).withColumnRenamed("node", "id")
    named = crowded.select("bucket", "id").join(groups, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = (named.groupBy("bucket").agg(F.min("component").alias("one"), F.max("component").alias("other"))
             .where("one < other").select("bucket"))
    return stored(named.join(mixed, "bucket", "left_semi"), "unsettled")


def crowded_rows(rows: DataFrame) -> int:
    """How many of ``rows`` are in a crowded bucket."""
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > _CROWDED)
    return sizes.agg(F.sum("n")).first()[0] or 0


def drawn(rows: DataFrame, draw: int) -> DataFrame:
    """``a, b``: each line with one drawn from its bucket, if they are not linked yet."""
    pick = F.min_by(F.struct(F.col("id").alias("b"), F.col("component").alias("other")),
                    F.xxhash64("id", F.lit(draw))).alias("pick")
    picks = rows.groupBy("bucket").agg(pick).select("bucket", "pick.*")
    return _pairs(rows.join(picks, "bucket").where("component <> other").select(F.col("id").alias("a"), "b"))


def rare_pairs(sets: DataFrame, similar: float) -> DataFrame:
    """``a, b``: every pair of different components that can be similar, and few others.

    ``sets`` has ``key, component, set``.  Each set is put in one common order,
    rarest shingles first.  Two sets that share enough have their first common
    shingle so early in both that enough can still follow.
    """
    # Short rows, since there is one for each shingle.
    sizes = sets.select("key", "component", F.size("set").alias("size"))
    each = sets.select("key", F.explode("set").alias("h"))
    # Shingles of one line only come first in the order, so counting them is enough.
    shared = each.groupBy("h").agg(F.count("*").alias("times")).where("times > 1")
    line = Window.partitionBy("key")
    early = stored(each.join(shared, "h").join(sizes, "key")
                   .withColumn("at", F.col("size") - F.count("*").over(line)
                               + F.row_number().over(line.orderBy("times", "h")))
                   .where(F.col("at") <= F.col("size") - F.ceil(similar * F.col("size") - 1e-6) + 1)
                   .drop("times"), "rare")
    one, other = (early.select("h", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "component", "size", "at")))
                  for side in "ab")
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) + 1
    enough = most * (1 + similar) >= similar * (F.col("size_a") + F.col("size_b")) - 1e-6
    return (one.join(other, "h").where("key_a < key_b AND component_a <> component_b").where(enough)
            .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())


def similar_lines(lines: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``a, b``: digests of different lines that are similar; they link all lines that
    are similar and share a bucket."""
    named = lines.select(line_id(F.col("line")).alias("id"), "line")
    placed = (stored(named.select("id", line_buckets("line").alias("buckets")).distinct(), "signatures")
              .select("id", F.explode("buckets").alias("bucket")))
    shared = stored(placed.join(bucket_ends(placed), "bucket"), "buckets")
    texts = stored(named.join(shared.select("id").distinct(), "id", "left_semi").distinct(), "texts")

    def alike(pairs: DataFrame) -> DataFrame:
        sides = (texts.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")
        both = reduce(lambda found, side: found.join(side, side.columns[0]), sides, pairs)
        return stored(both.where(similarity("line_a", "line_b") >= similar - 1e-9)
                      .select("a", "b", _digest(F.col("line_a")).alias("of_a"), _digest(F.col("line_b")).alias("of_b")),
                      "linked")

    linked = alike(_pairs(shared.select(F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b"))))
    # Of up to three lines, comparisons with the first and the last leave no pair out.
    rest = unsettled(shared.where("n > 3"), linked)
    before, draw = None, 0
    while (size := crowded_rows(rest)) and (before is None or size <= before / 2):
        linked = linked.union(alike(drawn(rest, draw)))
        rest = unsettled(rest, linked)
        before, draw = size, draw + 1
    if not rest.isEmpty():
        left = rest.select(F.col("id").alias("key"), "component").distinct()
        sets = stored(texts.select(F.col("id").alias("key"), "line").join(left, "key")
                      .select("key", "component", shingle_set("line").alias("set")), "sets")
        linked = linked.union(alike(rare_pairs(sets, similar)))
    return linked.select(F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b"))


def repeated_lines(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Every line that an earlier one makes redundant, and that earlier line.

    ``doc_id, text_key, line_no, kept_doc_id, kept_line_no``; earlier means a
    smaller ``doc_id`` (NULL first), then a smaller line number.  NULL, empty
    and blank lines never repeat; repeated rows count as one document, and their lines
    are listed for each row.
    """
    lines = text_lines(docs)
    places = stored(lines.select("doc_id", "text_key", "line_no", _digest(F.col("line")).alias("key")),
                    "places")
    group = connected_components(similar_lines(lines, similar), _FEW_LINKS).withColumnRenamed("node", "key")
    place = F.struct("doc_id", "line_no", "text_key")
    named = stored(places.join(stored(group, "groups"), "key", "left")
                   .select(place.alias("place"), F.coalesce("component", "key").alias("line")), "named")
    first = (named.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where("first < last").select("line", "first"))
    return (named.join(first, "line").where("place <> first")
            .select("place.doc_id", "place.text_key", "place.line_no",
                    F.col("first.doc_id").alias("kept_doc_id"),
                    F.col("first.line_no").alias("kept_line_no")))


def drop_repeated_lines(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` without the repeated lines of ``text``; all rows and columns stay."""
    gone = (repeated_lines(docs, similar).groupBy("doc_id", "text_key")
            .agg(F.collect_set("line_no").alias("gone"))
            .select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"), "gone"))
    # The document stays one column, so that none of its own can have a name used here.
    old = F.col("doc.text")
    lines = F.split(old, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    return (docs.select(F.struct("*").alias("doc"))
            .join(stored(gone, "gone"), F.col("doc.doc_id").eqNullSafe(F.col("of"))
                  & (F.xxhash64(old) == F.col("of_text")), "left")
            .select(F.col("doc").withField("text", F.when(F.col("gone").isNull(), old).otherwise(text)).alias("doc"))
            .select("doc.*"))


def document_line_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every redundant line of the corpus, with the line that stays in its place."""
    return repeated_lines(documents(spark, tables_dir)).drop("text_key")
