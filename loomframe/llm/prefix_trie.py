"""The trie of conversation openings, built by halving depths (a van Emde Boas layout).

Conversations are cut at half depth. Each distinct first half gets a name; then the trie above the cut and
the forests below it are cut at half their own depth, all at once, until every depth is cut. So a
conversation of n turns takes log2(n) passes, and no task holds a whole conversation. At last the totals of
each forest are grafted on the nodes above its cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomframe.llm.storage import placed, python_ready, stored

NODE = ["depth", "node"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of ``conversations`` (conv_id, turn, role, text) in order: conv_id, ``place`` from 0, a ``key``
    that equal turns share, and ``words``.

    Turns follow their number, null first; of equal numbers, role and text decide. A null role or text is
    empty. Rows without conv_id are left out, repeated rows are turns of their own, other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    key = F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(" "), "role", "text"), 256))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    table = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", key.alias("key"), words.alias("words")))
    return placed(table, ["conv_id"], "place")


def _halves(turns: DataFrame, levels: int) -> list[DataFrame]:
    """For each level b the runs of 2**b turns that end at a cut: conv_id, ``depth`` of the cut, the run's key
    and the words of its last turn."""
    out, runs = [], turns.select("conv_id", F.col("place").alias("run"), "key", "words")
    for level in range(levels):
        if level:
            second = F.col("run") % 2 == 1
            runs = stored(runs.groupBy("conv_id", F.shiftright("run", 1).alias("run")).agg(
                F.max(F.when(~second, F.col("key"))).alias("left"), F.max(F.when(second, F.col("key"))).alias("right"), F.max(F.when(second, F.col("words"))).alias("words"))
                .where("right is not null").select("conv_id", "run", F.unhex(F.sha2(F.concat("left", "right"), 256)).alias("key"), "words"))
        out.append(runs.where("run % 2 = 0").select("conv_id", F.shiftleft(F.col("run") + 1, level).alias("depth"), "key", "words"))
    return out


def _name_prefixes(turns: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """(conv_id, depth, node, words) for every opening of every conversation, from depth 0.

    ``node`` is the smallest conv_id that begins with the same turns. A cut's prefix is told by the node at
    the start of its segment and by the turns between, so all segments of a level are named in one pass.
    """
    first = conversations.agg(F.min("conv_id")).collect()[0][0]
    paths = [conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(first).cast("long").alias("node"), F.lit(0).cast("long").alias("words"))]
    for level, cuts in reversed(list(enumerate(_halves(turns, levels)))):
        above = reduce(DataFrame.unionByName, paths).select("conv_id", (F.col("depth") + (1 << level)).alias("depth"), F.col("node").alias("above"))
        found = stored(cuts.join(above, ["conv_id", "depth"]))
        prefix = ["depth", "above", "key"]
        shared = stored(found.groupBy(*prefix).agg(F.min("conv_id").alias("node"), F.count("*").alias("n")).where("n > 1").drop("n"))
        paths.append(stored(found.join(shared, prefix, "left").select("conv_id", "depth", F.coalesce("node", "conv_id").alias("node"), "words")))
    return reduce(DataFrame.unionByName, paths)


def _graft(nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """(depth, node, leaves, saved) summed over all nodes below each node.

    A node belongs to one forest for each bit of its depth: the one whose cut is the depth without the lower
    bits. Every forest's total goes to the nodes above its cut, down from the start of the cut's segment.
    """
    path = paths.select(F.col("conv_id").alias("node"), "depth", F.col("node").alias("at"))
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    cuts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda b: F.when(F.expr("depth").bitwiseAND(_bit(b)) != 0, F.expr("depth").bitwiseAND(-_bit(b)))), lambda m: m.isNotNull())
    forests = (nodes.where("depth > 0").select("node", "leaves", "saved", F.explode(cuts).alias("depth"))
               .join(path, ["node", "depth"]).groupBy("depth", F.col("at").alias("node")).agg(*sums))
    start = F.col("depth").bitwiseAND(F.col("depth") - 1)
    return (forests.select("node", "leaves", "saved", F.explode(F.sequence(start, F.col("depth") - 1)).alias("depth"))
            .join(path, ["node", "depth"]).groupBy("depth", F.col("at").alias("node")).agg(*sums))


def _bit(b: Column) -> Column:
    return F.pow(F.lit(2), b).cast("long")


def _id_digests(members: DataFrame) -> DataFrame:
    """(depth, node, ends_sha256) of ``members`` (depth, node, conv_id): the hash of each node's conv_ids in
    order, joined by commas. Ids are joined where they lie after sorting, so that of a node with very many
    members few rows meet, and they pass through the hash one after another."""
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        of = np.column_stack([batch.column(i).to_numpy() for i in (0, 1)])
        cuts = np.flatnonzero((of[1:] != of[:-1]).any(1)) + 1
        return zip([0, *cuts.tolist()], [*cuts.tolist(), len(of)], strict=True)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, spans = list(map(str, batch.column(2).to_pylist())), list(runs(batch))
                begins = pa.array([a for a, _ in spans])
                yield pa.RecordBatch.from_arrays([*[batch.column(i).take(begins) for i in range(3)], pa.array([",".join(ids[a:b]) for a, b in spans])], names=["depth", "node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for depth, node, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 3)], strict=True):
                if (depth, node) == last:
                    digest.update(b",")
                else:
                    done += [(*last, digest.hexdigest())] if last else []
                    last, digest = (depth, node), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield digests(done)
        if last:
            yield digests([(*last, digest.hexdigest())])

    def digests(done: list[tuple]) -> pa.RecordBatch:
        depths, nodes, values = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(depths, pa.int64()), pa.array(nodes, pa.int64()), pa.array(values)], names=[*NODE, "ends_sha256"])

    python_ready(members)
    order = [*NODE, "conv_id"]
    pieces = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, "depth long, node long, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(hashed, "depth long, node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all openings: one row per distinct sequence of first turns, from the empty one.

    ``turns`` is as :func:`ordered_turns` gives it; ``conversations`` has the conv_id of every conversation
    once, also of those without turns. A node is told by its ``depth`` and its ``conv_id``, the smallest one of
    the ``n_convs`` conversations that begin so. Further columns: ``parent_conv_id``; ``n_children``; ``n_leaves``
    (childless nodes in the node's subtree, itself included); ``saved_tokens`` (words that needn't be processed again if
    every turn below is processed once for each node: its words times the conversations beyond the first);
    ``ends_sha256`` (hash of the conv_ids that end here, in order, joined by commas). Without conversations
    there are no rows.
    """
    conversations = stored(conversations.select("conv_id"))
    turns = stored(turns)
    levels = int(turns.agg(F.coalesce(F.max("place") + 1, F.lit(0))).collect()[0][0]).bit_length()
    paths = _name_prefixes(turns, conversations, levels)
    path = paths.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    counted = stored(paths.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.max("words").alias("words")).join(path, NODE, "left"))
    children = counted.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(counted.join(children, NODE, "left").select(
        *NODE, "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    below = _graft(nodes, paths, levels).select(*NODE, F.col("leaves").alias("leaves_below"), F.col("saved").alias("saved_below"))
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    ends = conversations.join(lengths, "conv_id", "left").select("conv_id", F.coalesce("length", F.lit(0)).alias("depth")).join(paths, ["conv_id", "depth"])
    return nodes.join(below, NODE, "left").join(_id_digests(ends), NODE, "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of the openings of ``conversations`` (conv_id, turn, role, text); see :func:`prefix_trie`."""
    turns = stored(ordered_turns(conversations))
    return prefix_trie(turns, turns.select("conv_id").distinct())
