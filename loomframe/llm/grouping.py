"""Groups of similar items without comparing all pairs: buckets, loose clusters, exact blocks, components.

Both near-duplicate jobs work alike. Items that share a bucket are compared by small sketches, which
joins them into loose clusters that no true link leaves. Within a cluster, blocks of items meet every
other block, so that each pair is compared exactly once in some task of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomframe.llm.storage import stored
from loomframe.llm.textarrays import text_bytes

BUCKET_ROWS = 512  # rows of a bucket that one pass compares
BLOCK_ROWS = 64  # rows of a cluster in one block
LAST_EDGES = 10_000  # so few edges are followed to their end in one task

#: For a pivot's index: which items are near it, and which are so close that they need no turn as pivot.
Near = Callable[[int], tuple[np.ndarray, np.ndarray]]
#: From sketches to their comparison; True asks for the one of pivots, whose close items may link: it has a wider
#: limit, and no item is close but the pivot itself.
Compare = Callable[[np.ndarray, bool], Near]


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple]:
    """Runs of rows that agree in the first ``keys`` columns: (key, nodes, payload bytes, payload offsets,
    further columns).

    Rows come sorted by key: ``keys`` columns of integers, then a node, a binary payload, and numbers.
    """
    rest: pa.RecordBatch | None = None
    for batch in batches:
        if rest is not None and rest.num_rows:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        of = np.column_stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = np.flatnonzero((of[1:] != of[:-1]).any(1)) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        if last:
            yield from _split(batch.slice(0, last), of[:last], cuts[:-1], keys)
        rest = batch.slice(last)
    if rest is not None and rest.num_rows:
        of = np.column_stack([rest.column(i).to_numpy() for i in range(keys)])
        yield from _split(rest, of, np.empty(0, int), keys)


def _split(batch: pa.RecordBatch, of: np.ndarray, cuts: np.ndarray, keys: int) -> Iterator[tuple]:
    nodes = batch.column(keys).to_numpy()
    data, offsets = text_bytes(batch.column(keys + 1))
    further = [batch.column(i).to_numpy() for i in range(keys + 2, batch.num_columns)]
    bounds = [0, *cuts.tolist(), len(nodes)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield of[a], nodes[a:b], data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], [c[a:b] for c in further]


def connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    labels = np.arange(len(linked))
    while True:
        reached = np.minimum(labels, np.where(linked, labels, len(labels)).min(1, initial=len(labels)))
        reached = reached[reached]
        if (reached == labels).all():
            return labels
        labels = reached


def _pivot_groups(size: int, near: Near) -> tuple[np.ndarray, np.ndarray]:
    """Loose groups of one bucket, and which items served as pivots.

    Each pivot joins all that is near it, and what is very close to it needs no turn of its own: an
    item linked to that one is still near the pivot. So the work grows with the number of pivots.
    """
    parent, pivots, open_ = np.arange(size), np.zeros(size, bool), np.ones(size, bool)
    for i in range(size):
        if open_[i]:
            pivots[i] = True
            around, close = near(i)
            around[i] = True
            found = np.unique(parent[around])
            parent[np.isin(parent, found)] = found[0]
            open_ &= ~close
    return parent, pivots


def loose_clusters(members: DataFrame, sketches: DataFrame, compare: Compare) -> DataFrame:
    """(node, cluster) of all nodes that are near another one in some bucket.

    ``members`` has (bucket, node), ``sketches`` (node, sketch) with sketches of one size. A large
    bucket is compared in parts first; then blocks of the parts' pivots meet in separate tasks. Two linked
    items of different parts may each be beside their pivot, so pivots are joined from further apart.
    """
    counts = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(counts, "bucket").select(
        "bucket", F.ceil(F.col("size") / BUCKET_ROWS).cast("int").alias("parts"), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for key, nodes, data, _, _ in groups(batches, 3):
            parent, pivots = _pivot_groups(len(nodes), compare(data.reshape(len(nodes), -1), False))
            told = (parent != np.arange(len(nodes))) | (pivots & (key[1] > 1))
            out.append((np.full(told.sum(), key[0]), np.full(told.sum(), key[1]), nodes[told], nodes[parent[told]], pivots[told]))
            if len(out) == 1000:
                yield _edges(out)
                out = []
        if out:
            yield _edges(out)

    def link_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, data, _, _ in groups(batches, 3):
            parent, _ = _pivot_groups(len(nodes), compare(data.reshape(len(nodes), -1), True))
            told = parent != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[told]), pa.array(nodes[parent[told]])], names=["node", "root"])

    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    first = stored(shared.join(sketches, "node").select("bucket", "parts", part, "node", "sketch")
                   .repartition("bucket", "part").sortWithinPartitions("bucket", "part")
                   .mapInArrow(link, "bucket long, parts long, node long, root long, pivot boolean"))
    pivots = first.where("pivot and parts > 1").join(sketches, "node").select(F.col("bucket").alias("cluster"), "node", "sketch")
    between = stored(block_pairs(pivots, BUCKET_ROWS).mapInArrow(link_pivots, "node long, root long"))
    return components(first.select("node", "root").unionByName(between))


def _edges(out: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*out, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "parts", "node", "root", "pivot"])


def block_pairs(clustered: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """(cluster, low, high, node, payload, ..., block) with every pair of a cluster's nodes in one cell.

    ``clustered`` has (cluster, node, payload, ...). Its nodes are dealt over blocks of about
    ``rows``; a cell holds two blocks, or one with itself. Rows come sorted by cell.
    """
    counts = clustered.groupBy("cluster").agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(F.lit("block"), F.col("node")), F.col("blocks")).cast("int")
    return (clustered.join(counts, "cluster").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), *clustered.columns[1:], "block")
            .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high"))


def components(edges: DataFrame) -> DataFrame:
    """(node, cluster) of every node of ``edges`` (node, root); nodes that edges connect share a cluster.

    In each round every node moves to the neighbour that comes first in a random order, edges move
    along, and those that became loops vanish. The number of nodes falls by a constant share each time.
    """
    edges = stored(edges.select(F.least("node", "root").alias("a"), F.greatest("node", "root").alias("b")).distinct())
    moves: list[DataFrame] = []
    while edges.count() > LAST_EDGES:
        both = edges.union(edges.select("b", "a"))
        rank = F.xxhash64(F.lit(len(moves)), F.col("b"))
        own = F.xxhash64(F.lit(len(moves)), F.col("a"))
        first = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b").alias("to"))).alias("first"))
        move = stored(first.select("a", F.when(own < F.col("first.rank"), F.col("a")).otherwise(F.col("first.to")).alias("to")))
        moves.append(move)
        ends = edges.join(move, "a").select("b", F.col("to").alias("low")).join(move.select(F.col("a").alias("b"), F.col("to").alias("high")), "b")
        edges = stored(ends.where("low <> high").select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct())
    kind = edges.schema["a"].dataType.simpleString()
    moves.append(stored(edges.coalesce(1).mapInArrow(_follow, f"a {kind}, to {kind}")))
    found = moves[0].select(F.col("a").alias("node"), F.col("to").alias("cluster"))
    for move in moves[1:]:
        found = found.join(move, F.col("cluster") == F.col("a"), "left").select("node", F.coalesce("to", "cluster").alias("cluster"))
    return stored(found)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of a few edges, one node that stands for all it is connected with."""
    parent: dict = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kind = pa.int64()
    for batch in batches:
        kind = batch.column(0).type
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            parent[top(a)] = top(b)
    if nodes := list(parent):
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([top(x) for x in nodes], kind)], names=["a", "to"])
