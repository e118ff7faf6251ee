"""Connected components of a distributed graph, by randomised contraction.

Every step gives each node a pseudo-random rank, lets it point at the lowest
ranked node among itself and its neighbours, and replaces the links by links
between the nodes pointed at.  Each component with a link left loses nodes in
every step, a constant share of them on average, whatever its shape; so long
chains take a logarithmic number of steps.  Everything is a grouped minimum
(combined before the shuffle) or an equi-join (which adaptive execution splits
where one node holds many links); no neighbourhood is ever gathered.  Callers may
have the last links, up to a number they set, joined by union-find in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlens.llm.tables import stored


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links ``a < b``; loops and links with a NULL end are dropped."""
    return (pairs.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, head`` for the links ``a, b``; linked nodes have the smallest of them as head."""
    above, kind = {}, None

    def head(node):
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            above.setdefault(a, a)
            above.setdefault(b, b)
            low, high = sorted((head(a), head(b)))
            above[high] = low
    if above:
        nodes = list(above)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(head, nodes), kind)], ["node", "head"])


def connected_components(pairs: DataFrame, one_task: int = 0) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    ``component`` is the smallest node reachable.  Nodes without a link to
    another node do not appear; an empty graph gives an empty table.  Once no more
    than ``one_task`` links are left, a single task joins them, which saves the
    many short steps at the end.
    """
    links = stored(_links(pairs.select("a", "b")), "links")
    pointers = []
    while (left := links.count()) > one_task:
        step = F.lit(len(pointers))
        ends = links.union(links.select("b", "a"))
        head = F.min(F.struct(F.xxhash64("b", step).alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", step).alias("rank"), F.col("a").alias("node"))
        heads = stored(ends.groupBy("a").agg(head.alias("best"))
                       .select(F.col("a").alias("node"), F.least("best", own)["node"].alias("head")),
                       "heads")
        pointers.append(heads)
        links = stored(_links(
            links.join(heads.select(F.col("node").alias("a"), F.col("head").alias("c")), "a")
            .join(heads.select(F.col("node").alias("b"), F.col("head").alias("d")), "b")
            .select(F.col("c").alias("a"), F.col("d").alias("b"))), "links")
    if left:
        kind = links.schema["a"].dataType.simpleString()
        pointers.append(stored(links.coalesce(1).mapInArrow(_union_find, f"node {kind}, head {kind}"), "heads"))
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last step back: each table holds only the nodes of its own step.
    found = pointers.pop()
    while pointers:
        later = found.select(F.col("node").alias("head"), F.col("head").alias("last"))
        found = (pointers.pop().join(later, "head", "left")
                 .select("node", F.coalesce("last", "head").alias("head")))
    found = stored(found, "found")
    names = found.groupBy("head").agg(F.min("node").alias("component"))
    return found.join(names, "head").select("node", "component")
