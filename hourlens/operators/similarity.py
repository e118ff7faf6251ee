"""Near-duplicate search among frames of the same camera.

The distance of two frames is never smaller than the difference of their summed
brightness over the upper half of the picture, divided by the root of its number of
pixels; likewise for the lower half.  So the frames of a camera are laid out in cells
by these two values, and only frames of the same or of adjoining cells can be similar.
Those are compared by matrix products, in blocks of bounded size; so a camera with very
many frames, or one that shows the same picture for months, is spread over many tasks.
Every similar pair is found, with its exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlens.session import work_dir
from hourlens.sources import files

BLOCK = 16_384  # frames that one task compares with as many others
CELL = 60.0  # narrower cells would only make more blocks
_ROWS = 256  # rows of a matrix product
_PAIRS = 500_000  # pairs returned at a time


def _cells(pixels: Column, dim: int, width: float) -> Column:
    """``x, y``: the summed brightness of both halves of a picture, in steps of ``width``."""
    half = dim // 2
    total = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    step = lambda part, size: F.floor(total(part) / F.lit(width * size ** 0.5))
    return F.struct(step(F.slice(pixels, 1, half), half).alias("x"),
                    step(F.slice(pixels, half + 1, dim - half), dim - half).alias("y"))


def _blocks(placed: DataFrame, max_rows: int) -> DataFrame:
    """``camera_id, cell, shards, shard``: the blocks of every cell; few frames are one cell."""
    sizes = placed.groupBy("camera_id", "cell").agg(F.count("*").alias("n"))
    return (sizes.withColumn("shards", F.ceil(F.col("n") / max_rows))
            .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1))))


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """``camera_id, one, other``: blocks of the same or of adjoining cells, each pair once."""
    near = [F.struct((F.col("cell.x") + dx).alias("x"), (F.col("cell.y") + dy).alias("y"))
            for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    block = F.struct("cell", "shard")
    one = blocks.select("camera_id", block.alias("one"), F.explode(F.array(*near)).alias("cell"))
    return (one.join(blocks.select("camera_id", "cell", block.alias("other")), ["camera_id", "cell"])
            .where("one <= other").select("camera_id", "one", "other"))


def _comparison(radius: float, dim: int):
    """Function that finds the similar pairs among the frames of two blocks, or of one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        paths = rows["path"].combine_chunks()
        values = rows["pixels"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        side = rows["side"].to_numpy()
        same = not side.any()
        left = np.flatnonzero(side < 2)
        right = left if same else np.flatnonzero(side == 2)
        # Sums over bytes are exact in these floats, but for the last bit of a total.
        others = values[right].astype(np.float32)
        squares = np.einsum("ij,ij->i", others, others)
        for start in range(0, len(left), _ROWS):
            part = left[start:start + _ROWS]
            own = values[part].astype(np.float32)
            rest = squares[None, :] - 2 * (own @ others.T)
            a, b = np.nonzero(rest <= (radius ** 2 + 4 - np.einsum("ij,ij->i", own, own))[:, None])
            if same:
                later = b > a + start
                a, b = a[later], b[later]
            for first in range(0, len(a), _PAIRS):
                i, j = part[a[first:first + _PAIRS]], right[b[first:first + _PAIRS]]
                apart = np.concatenate([
                    np.square(values[i[n:n + 10_000]].astype(np.int64) - values[j[n:n + 10_000]]).sum(axis=1)
                    for n in range(0, len(i), 10_000)])
                distance = np.sqrt(apart)
                hit = distance <= radius
                yield pa.RecordBatch.from_arrays(
                    [paths.take(pa.array(i[hit])), paths.take(pa.array(j[hit])),
                     rows["camera_id"].combine_chunks().take(pa.array(i[hit])), pa.array(distance[hit])],
                    ["one", "other", "camera_id", "distance"])
    return compare


def near_duplicate_pairs(frames: DataFrame, radius: float, dim: int = 192, max_rows: int = BLOCK) -> DataFrame:
    """Pairs ``path_a < path_b`` of one camera within ``radius`` of each other.

    ``frames`` holds ``path, camera_id, pixels`` with ``dim`` grey values each, 0 to 255.
    """
    spark = frames.sparkSession
    cell = _cells(F.col("pixels"), dim, max(radius, CELL))
    placed = files.write_and_reload(spark, frames.select(
        "path", F.col("camera_id").cast("bigint").alias("camera_id"),
        F.col("pixels").cast("array<smallint>").alias("pixels"), cell.alias("cell")), work_dir(spark, "placed"))
    # A camera with no more frames than a block holds needs no cells.
    few = (placed.groupBy("camera_id").agg(F.count("*").alias("n")).where(F.col("n") <= max_rows)
           .select("camera_id", F.lit(True).alias("few")))
    whole = F.struct(F.lit(0).cast("bigint").alias("x"), F.lit(0).cast("bigint").alias("y"))
    placed = placed.join(few, "camera_id", "left").withColumn("cell", F.when(F.col("few"), whole).otherwise(F.col("cell")))
    blocks = files.write_and_reload(spark, _blocks(placed, max_rows), work_dir(spark, "blocks"))
    pairs = _block_pairs(blocks)
    # Side 0: the block is compared with itself; 1 and 2: with another one.
    sides = (pairs.where("one = other").select("camera_id", F.col("one").alias("block"), "one", "other", F.lit(0).alias("side"))
             .union(pairs.where("one < other").select("camera_id", F.col("one").alias("block"), "one", "other", F.lit(1)))
             .union(pairs.where("one < other").select("camera_id", F.col("other").alias("block"), "one", "other", F.lit(2))))
    shards = blocks.select("camera_id", "cell", "shards").distinct()
    dealt = placed.join(shards, ["camera_id", "cell"]).select(
        "camera_id", "path", "pixels",
        F.struct("cell", F.pmod(F.xxhash64("path"), "shards").alias("shard")).alias("block"))
    found = (dealt.join(sides, ["camera_id", "block"])
             .select("path", "camera_id", "pixels", "side", "one", "other")
             .groupBy("camera_id", "one", "other")
             .applyInArrow(_comparison(radius, dim), "one string, other string, camera_id bigint, distance double"))
    return found.where("one <> other").select(
        F.least("one", "other").alias("path_a"), F.greatest("one", "other").alias("path_b"), "camera_id", "distance")
