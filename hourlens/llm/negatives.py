"""Mine hard negatives: rows of another label that score almost like a true match.

The vectors are indexed by a tree.  Each node holds a few split points, and a
vector goes to the nearest of them, level by level, down to a leaf.  Every split
point also knows how near and how far the vectors below each of its siblings lie.
A search wants scores within a window; with the norms of a subtree, that is a
range of distances around the anchor, and by the triangle inequality a range of
distances to each split point.  Subtrees whose known ranges don't meet it are
left out, and leaves that remain are compared exactly, so the results are those
of a full comparison.

The tree is fitted on a bounded sample and has a bounded number of nodes; the
leaves are Parquet files in the shared work folder, and a leaf of any size is
read in small batches.  Anchors are searched in blocks, spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.llm.tables import files_below, input_file, stored
from hourlens.session import work_dir
from hourlens.sources.tables import read_table

BRANCHES, MOST_LEVELS = 8, 4
LEAF_ROWS = 4096        # rows aimed at in a leaf, until the tree has its full depth
SAMPLE_ROWS = 20_000    # rows that the split points are chosen from, about
SCORES_AT_ONCE = 1 << 22
POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, "
         "positive_score long, negative_score long")


class Tree(NamedTuple):
    """Node 0 is the root; child ``j`` of node ``v`` is node ``BRANCHES * v + j + 1``."""

    levels: int
    points: np.ndarray  # node, split point, component


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with components times ``scale``, rounded down.

    Rows without an id, a label or a vector, or with a component that is NULL or
    not finite, are left out.  Rows that share an id count as one: the one with the
    smallest label, then vector.  Shorter vectors are filled up with zeros.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    # NaN counts as greater than infinity.
    return (rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long"), F.struct(
                F.col("label").cast("int").alias("label"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)


def _apart(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row of ``x`` to every one of ``points``."""
    return np.sqrt(np.maximum(_squares(x)[:, None] + _squares(points) - 2 * x @ points.T, 0))


def fit_tree(sample: np.ndarray, levels: int) -> Tree:
    """Split points far apart from each other, chosen among the sample's rows of each node."""
    nodes = sum(BRANCHES ** level for level in range(levels))
    points = np.zeros((nodes, BRANCHES, sample.shape[1]))
    members = {0: sample}
    for node in range(nodes):
        own = members.pop(node)
        if not len(own):
            continue
        chosen, gap = [0], _apart(own, own[:1])[:, 0]
        while len(chosen) < BRANCHES:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _apart(own, own[chosen[-1:]])[:, 0])
        points[node] = own[chosen]
        nearest = _apart(own, points[node]).argmin(axis=1)
        members |= {BRANCHES * node + j + 1: own[nearest == j] for j in range(BRANCHES)}
    return Tree(levels, points)


def _paths(tree: Tree, x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every node and branch that rows of ``x`` take: the rows, and their distances to the node's points."""
    rows = {0: np.arange(len(x))}
    for _ in range(tree.levels):
        below = {}
        for node, own in rows.items():
            apart = _apart(x[own], tree.points[node])
            nearest = apart.argmin(axis=1)
            for j in np.unique(nearest):
                went = nearest == j
                below[BRANCHES * node + int(j) + 1] = own[went]
                yield node, int(j), own[went], apart[went]
        rows = below


def _place(tree: Tree):
    first_leaf = len(tree.points)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = np.zeros(batch.num_rows, np.int32)
            for node, j, rows, _ in _paths(tree, _matrix(batch)):
                if (child := BRANCHES * node + j + 1) >= first_leaf:
                    leaf[rows] = child
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])
    return place


def _measure(tree: Tree):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of the distances to a node's points, and of the squared norms, below each of its branches."""
        for batch in batches:
            x = _matrix(batch)
            found = []
            for node, j, rows, apart in _paths(tree, x):
                values = np.column_stack([apart, _squares(x[rows])])
                found += [(node, j, i, low, high) for i, (low, high) in
                          enumerate(zip(values.min(axis=0), values.max(axis=0)))]
            yield pa.RecordBatch.from_pylist([dict(zip(("node", "branch", "point", "low", "high"), f)) for f in found],
                                             pa.schema([("node", pa.int32()), ("branch", pa.int32()),
                                                        ("point", pa.int32()), ("low", pa.float64()),
                                                        ("high", pa.float64())]))
    return measure


class Index(NamedTuple):
    tree: Tree
    ranges: np.ndarray  # node, branch, split point (the last: squared norms), low and high
    leaves: str


def build_index(vectors: DataFrame) -> Index:
    """Fit the tree, write every row to its leaf and measure the subtrees."""
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    every = size["n"] // SAMPLE_ROWS + 1
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).limit(2 * SAMPLE_ROWS)
    levels = 1
    while levels < MOST_LEVELS and size["n"] > LEAF_ROWS * BRANCHES ** levels:
        levels += 1
    sample = sample.select("vector").toArrow()
    tree = fit_tree(_matrix(sample) if sample.num_rows else np.zeros((0, size["width"] or 0)), levels)

    leaves = work_dir(vectors.sparkSession, "leaves")
    placed = vectors.mapInArrow(_place(tree), "vec_id long, label int, vector array<long>, leaf int")
    placed.hint("rebalance", "leaf").write.partitionBy("leaf").parquet(leaves)
    ranges = np.full((len(tree.points), BRANCHES, BRANCHES + 1, 2), np.nan)
    measured = (vectors.mapInArrow(_measure(tree), "node int, branch int, point int, low double, high double")
                .groupBy("node", "branch", "point").agg(F.min("low"), F.max("high")))
    for node, branch, point, low, high in measured.collect():  # bounded by the size of the tree
        ranges[node, branch, point] = low, high
    return Index(tree, ranges, leaves)


class Best:
    """The best ``k`` rows found for each anchor and window, by score, then smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k  # anchor, window
        self.scores = np.full((*low.shape, k), -np.inf)
        self.ids = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The lowest score that can still change the result."""
        return np.maximum(self.low, self.scores[..., -1])

    def add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        least = self.least()[anchors]
        for w in range(self.low.shape[1]):
            row, at = np.nonzero(allowed & (scores >= least[:, w, None])
                                 & (scores <= self.high[anchors, w, None]))
            if not len(row):
                continue
            old = np.unique(row)
            rows = np.concatenate([np.repeat(old, self.k), row])
            score = np.concatenate([self.scores[anchors[old], w].ravel(), scores[row, at]])
            found = np.concatenate([self.ids[anchors[old], w].ravel(), ids[at]])
            order = np.lexsort((found, -score, rows))
            start = np.searchsorted(rows[order], old)
            first = order[start[:, None] + np.arange(self.k)]
            self.scores[anchors[old], w], self.ids[anchors[old], w] = score[first], found[first]


def _search(index: Index, x: np.ndarray, own_ids: np.ndarray, labels: np.ndarray, best: Best, same: bool) -> None:
    """Fill ``best`` with rows of the anchors' own label (``same``, themselves left out) or of others."""
    norms, slack = _squares(x), 1e-3
    batch_rows = max(64, SCORES_AT_ONCE // len(x))

    def compare(leaf: int, anchors: np.ndarray) -> None:
        for path in files_below(f"{index.leaves}/leaf={leaf}"):
            with input_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(batch_rows, columns=["vec_id", "label", "vector"]):
                    ids, label = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
                    allowed = (labels[anchors, None] == label) == same
                    if same:
                        allowed &= own_ids[anchors, None] != ids
                    best.add(anchors, ids, x[anchors] @ _matrix(batch).T, allowed)

    def descend(node: int, anchors: np.ndarray) -> None:
        if node >= len(index.tree.points):
            return compare(node, anchors)
        apart = _apart(x[anchors], index.tree.points[node])
        for j in apart.mean(axis=0).argsort():
            (low, high), norm = index.ranges[node, j, :-1].T, index.ranges[node, j, -1]
            if np.isnan(norm[0]):  # no row went there
                continue
            # Scores within the window mean distances from ``near`` to ``far``.
            least = best.least()[anchors]
            far = norms[anchors, None] + norm[1] - 2 * least
            near = np.sqrt(np.maximum(norms[anchors, None] + norm[0] - 2 * best.high[anchors], 0))
            reach = np.sqrt(np.maximum(far, 0))[..., None] + slack
            to = apart[:, None]
            meets = ((to + reach >= low) & (to - reach <= high) & (near[..., None] - slack - to <= high)).all(axis=2)
            stay = (meets & (far >= 0) & (least <= best.high[anchors])).any(axis=1)
            if stay.any():
                descend(BRANCHES * node + int(j) + 1, anchors[stay])

    descend(0, np.arange(len(x)))


def _mine(index: Index, positives: int, negatives: int, least: int, most: int):
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            everything = np.full((len(x), 1), np.inf)
            near = Best(-everything, everything, positives)
            _search(index, x, ids, labels, near, same=True)
            score = near.scores[:, 0]
            there = np.isfinite(score)
            whole = np.where(there, score, 0).astype(np.int64)
            windows = Best(np.where(there, -(-least * whole // 100), np.inf),
                           np.where(there, most * whole // 100, -np.inf), negatives)
            _search(index, x, ids, labels, windows, same=False)
            a, p, r = np.nonzero(np.isfinite(windows.scores))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (ids[a], near.ids[a, 0, p], (r + 1).astype(np.int32), windows.ids[a, p, r],
                                       whole[a, p], windows.scores[a, p, r].astype(np.int64))],
                [part.split()[0] for part in MINED.split(", ")])
    return mine


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_PERCENT, most: int = MOST_PERCENT) -> DataFrame:
    """For each anchor and each of its ``positives``, its ``negatives`` best rows of another label.

    ``vectors`` has ``vec_id, label, vector`` (whole numbers, one row per id, see
    ``whole_vectors``).  Scores are inner products with the anchor, exact below 2^53;
    the higher comes first, then the smaller id.  A negative's score lies between
    ``least`` and ``most`` percent of the positive's.  Anchors without a positive, and
    positives without such a negative, give no rows; an empty table gives an empty one.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    vectors = stored(vectors.select("vec_id", "label", F.concat("vector", zeros).alias("vector"),
                                    is_anchor.alias("is_anchor")), "vectors")
    index = build_index(vectors.drop("is_anchor"))
    anchors = vectors.where("is_anchor").drop("is_anchor")
    # Each block of anchors reads the leaves it needs, so blocks are as large as keeps all cores busy.
    blocks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    return (anchors.repartition(blocks, "vec_id")
            .mapInArrow(_mine(index, positives, negatives, least, most), MINED))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with every seventh label moved on by one."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(whole_vectors(rows.withColumn("label", moved)), F.col("vec_id") % 50 == 0)
