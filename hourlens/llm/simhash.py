"""Near copies of documents by SimHash, found through a covering code.

A document's fingerprint has 64 bits, each the majority of that bit in the
hashes of its word shingles.  Fingerprints that differ in few bits are linked.

Candidates come from anchor points: the code words of two binary Golay codes
over 23 bits each.  That code is perfect: every 23-bit block lies within 3 bits
of exactly one code word, its home.  If two fingerprints differ by ``d1 + d2``
bits in the two blocks, the home anchor of one lies within ``3 + d1`` and
``3 + d2`` bits of the other.  So each distinct fingerprint goes to its home
and, as a guest, to all anchors within the covering radius plus the threshold,
and each anchor compares its residents with its guests.  A fingerprint has at
most 2,080 neighbours within two bits, whatever the number of documents.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.llm.components import connected_components
from hourlens.llm.tables import documents, stored

SHINGLE = 3
MOST_BITS = 2
PLACED_TOGETHER = 10_000  # fingerprints that one task assigns to anchors
SLOTS = 1 << 20
_HASHES_AT_ONCE = 1 << 16
# The binary Golay code: block length, check bits, covering radius, generator polynomial.
_LENGTH, _CHECKS, _RADIUS, _GENERATOR = 23, 11, 3, 0b110001110101


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as an unsigned number; a text without words has 0."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                              for i in range(at, min(n, at + _HASHES_AT_ONCE))), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))
    return signed(text)


def _syndrome(blocks: np.ndarray) -> np.ndarray:
    """The remainder of each block by the generator polynomial; 0 for code words."""
    rest = blocks.copy()
    for bit in range(_LENGTH - 1, _CHECKS - 1, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - _CHECKS), 0)
    return rest


@lru_cache
def _errors(most_bits: int) -> dict[tuple[int, int], np.ndarray]:
    """By syndrome and extra distance d, the bit patterns that lead to code words
    within the covering radius (d = 0) or exactly d bits beyond it."""
    found: dict[tuple[int, int], list[int]] = {}
    for weight in range(_RADIUS + most_bits + 1):
        patterns = np.array([sum(1 << b for b in bits)
                             for bits in combinations(range(_LENGTH), weight)], np.int64)
        for pattern, syndrome in zip(patterns, _syndrome(patterns), strict=True):
            found.setdefault((int(syndrome), max(0, weight - _RADIUS)), []).append(int(pattern))
    return {key: np.array(value, np.int64) for key, value in found.items()}


def anchors(value: int, most_bits: int) -> tuple[int, list[int]]:
    """The home anchor of a fingerprint, and all anchors it must visit."""
    mask, none = (1 << _LENGTH) - 1, np.empty(0, np.int64)
    blocks = np.array([value & mask, value >> _LENGTH & mask], np.int64)
    first, second = ([block ^ _errors(most_bits).get((int(s), d), none)
                      for d in range(most_bits + 1)]
                     for block, s in zip(blocks, _syndrome(blocks), strict=True))
    visits = [(a[:, None] << _LENGTH | b[None, :]).ravel()
              for d, a in enumerate(first) for b in second[:most_bits + 1 - d]]
    return int(visits[0][0]), np.concatenate(visits).tolist()


def links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``a, b``: the linked pairs among the distinct values of ``fingerprint``."""
    @F.pandas_udf("home long, visits array<long>")
    def places(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([anchors(int(v) & (1 << 64) - 1, most_bits) for v in values],
                            columns=["home", "visits"])

    spread = distinct.repartition(distinct.count() // PLACED_TOGETHER + 1)
    placed = stored(spread.select("fingerprint", places("fingerprint").alias("at")), "anchors")
    residents = placed.select(F.col("at.home").alias("anchor"), F.col("fingerprint").alias("a"))
    guests = placed.select(F.explode("at.visits").alias("anchor"), F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    return residents.join(guests, "anchor").where((F.col("a") < F.col("b")) & near).select("a", "b")


def groups(marked: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``fingerprint, component, component_id`` for the distinct fingerprints of ``marked``.

    ``marked`` has ``doc_id, fingerprint``; ``component`` names the fingerprints
    reachable over links, ``component_id`` is the smallest ``doc_id`` among them.
    """
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    found = stored(connected_components(links(distinct, most_bits)), "linked")
    named = (distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return stored(named.join(firsts, "component")
                  .select("fingerprint", "component", "component_id"), "groups")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE,
                     most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest ``doc_id``.

    All columns stay.  NULL ids come last; of rows with equal ids, that with
    the smallest digest of its values stays, and repeated rows stay once.
    Texts without words are copies of each other.
    """
    whole_row = F.unhex(F.md5(F.to_json(F.struct("*"))))
    marked = stored(docs.select("doc_id", whole_row.alias("row"),
                                fingerprints(F.col("text"), shingle).alias("fingerprint")), "marked")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    stays = (marked.join(groups(marked, most_bits), "fingerprint")
             .groupBy("component").agg(F.min(order).alias("best"))
             .select("best.row", F.lit(True).alias("stays")))
    # Rows to leave out, or to reduce to one; all others stay where they are.
    touched = stored(marked.groupBy("row").count().join(stays, "row", "left")
                     .where("stays IS NULL OR count > 1").select("row", "stays"), "copies")
    slot = F.pmod(F.xxhash64("row"), F.lit(SLOTS)).alias("slot")
    rows = docs.select(F.struct("*").alias("doc"), whole_row.alias("row")).select("doc", "row", slot)
    # At most SLOTS numbers. Documents with none of them are certainly untouched and never shuffled.
    slots = F.broadcast(touched.select(slot).distinct())
    others = rows.join(slots, "slot", "left_anti")
    some = rows.join(slots, "slot", "left_semi")
    once = some.join(touched.where("stays"), "row", "left_semi").dropDuplicates(["row"])
    return others.union(some.join(touched, "row", "left_anti").select(*others.columns)).union(
        once.select(*others.columns)).select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document of the corpus."""
    marked = stored(documents(spark, tables_dir).select(
        "doc_id", fingerprints(F.col("text")).alias("fingerprint")), "fingerprints")
    return marked.join(groups(marked), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
