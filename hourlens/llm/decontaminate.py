"""Find passages of benchmark items in training documents, and remove them.

Every item is cut into windows of 13 consecutive normalised words (a shorter
item is one window).  The windows are broadcast as a hash table, in blocks of a
checked size, keyed by three words of the window; each word position of each
document probes it, and a probe that finds its key compares the whole window.
The documents themselves are not shuffled.

Hits depend on the text alone, so they are kept per text digest: repeated rows,
NULL ids and groups of copies need no special treatment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.llm.tables import documents, stored
from hourlens.operators.joins import measured_size
from hourlens.sources.tables import read_table

WINDOW = 13
LEAST_SHARE = 20  # contaminated from one hit word in this many
BLOCK_BYTES = 64 * 1024 * 1024
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; NULL has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(plain, _NO_WORD), lambda w: w != "")


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _probe(run: Column | str, at, size) -> Column:
    """Hash of the first, middle and last word of the window of ``size`` words at ``at``."""
    word = lambda i: F.get(F.col(run), i)
    return F.xxhash64(size, word(at), word(at + F.floor(size / 2).cast("int")), word(at + size - 1))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``size, passage, items``: each distinct window and the items that hold it.

    ``items`` has ``item_id, text``; an item without a word has no window.
    """
    run = items.select("item_id", words(F.col("text")).alias("run")).where(F.size("run") > 0)
    size = F.least(F.size("run"), F.lit(window))
    return (run.withColumn("size", size)
            .select("item_id", "size", "run",
                    F.explode(F.sequence(F.lit(1), F.size("run") - size + 1)).alias("at"))
            .select("item_id", "size", F.slice("run", F.col("at"), F.col("size")).alias("passage"))
            .groupBy("size", "passage")
            .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def window_hits(docs: DataFrame, windows: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``text_key, at, size, items``: every occurrence of a window in a document text.

    A table of windows too large for one broadcast goes out in blocks, each
    compared with all documents.
    """
    spark = docs.sparkSession
    windows = stored(windows.withColumn("probe", _probe("passage", F.lit(0), F.col("size"))),
                     "windows")
    _, held = measured_size(windows.select("probe", "size", F.to_json("passage").alias("p"),
                                           F.to_json("items").alias("i")))
    blocks = 1 + held // block_bytes
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # 13 at most
    run = docs.select(digest(F.col("text")).alias("text_key"), words(F.col("text")).alias("run"))
    if not sizes:
        return spark.createDataFrame([], "text_key binary, at int, size int, items array<string>")
    places = (run.where(F.size("run") >= min(sizes))
              .select("text_key", "run", F.explode(
                  F.sequence(F.lit(0), F.size("run") - min(sizes))).alias("at")))
    if len(sizes) > 1:
        places = places.withColumn("size", F.explode(F.array(*map(F.lit, sizes))))
        places = places.where(F.col("at") + F.col("size") <= F.size("run"))
    else:
        places = places.withColumn("size", F.lit(sizes[0]))
    found = None
    for block in range(blocks):
        part = (windows.where(F.pmod("probe", F.lit(blocks)) == block)
                .select("probe", "passage", "items", F.col("size").alias("window_size")))
        hits = (places.join(F.broadcast(part), (_probe("run", F.col("at"), F.col("size"))
                                                == F.col("probe"))
                            & (F.col("size") == F.col("window_size"))
                            & (F.slice("run", F.col("at") + 1, F.col("size")) == F.col("passage")))
                .select("text_key", "at", "size", "items"))
        found = hits if found is None else found.union(hits)
    return found


def text_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``text_key, n_hit, items`` of every distinct text that holds a window.

    ``n_hit`` counts the words inside any occurrence, each once.
    """
    hits = window_hits(docs, item_windows(items, window))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    reach = lambda seen, h: F.struct(
        (seen["hit"] + F.greatest(F.lit(0), h["at"] + h["size"] - F.greatest(seen["end"], h["at"])))
        .alias("hit"), F.greatest(seen["end"], h["at"] + h["size"]).alias("end"))
    covered = F.aggregate(F.array_sort("places"), start, reach, lambda seen: seen["hit"])
    return (hits.groupBy("text_key")
            .agg(F.collect_set(F.struct("at", "size")).alias("places"),
                 F.collect_set("items").alias("items"))
            .select("text_key", covered.cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * LEAST_SHARE >= n_words)


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that benchmark passages make up a twentieth of.

    All columns and repeated rows stay; NULL and empty texts are clean; without
    items every document is clean.
    """
    hit = stored(text_overlap(docs, items, window), "overlap").select("text_key", "n_hit")
    rows = docs.select(F.struct("*").alias("doc"), digest(F.col("text")).alias("text_key"))
    return (rows.join(hit, "text_key", "left")
            .where(F.col("n_hit").isNull()
                   | ~is_contaminated(F.col("n_hit"), F.size(words(F.col("doc.text")))))
            .select("doc.*"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus, how much of it benchmark passages make up."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    hit = stored(text_overlap(docs, read_table(spark, tables_dir, "benchmark")), "overlap")
    n_words = F.size(words(F.col("text"))).cast("long")
    rows = docs.select("doc_id", digest(F.col("text")).alias("text_key"), n_words.alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hit, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))
