"""Density-based clustering (DBSCAN) on two coordinates, as joins and label propagation.

Points fall into square cells whose diagonal is just under eps, so all points of a cell are
neighbours. A cell with min_samples points is full: its points are core points of one cluster,
and no pair within it is ever written. Only the few points of the other cells are compared one
by one, and whether two full cells touch is decided on boxes that are split until it is clear.
Work and output thus grow with the number of points, however many lie at one place. Connected core
points are merged round by round, so the number of rounds is logarithmic.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomframe.llm.grouping import components
from loomframe.llm.storage import python_ready
from loomframe.operators.ordering import global_rank
from loomframe.session import cut_lineage

REACH = range(-2, 3)  # cells up to two away can hold points within eps
SPLIT_BITS = 2        # every round splits the sides of a box in four
FINEST_BITS = 50      # boxes of this size hold points that are equal but for rounding


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(F.pow(dx, 2) + F.pow(dy, 2))


def _around(cells: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Every row once for each offset, with ``cx`` and ``cy`` moved by it."""
    moves = F.array(*[F.struct(F.lit(dx).alias("_dx"), F.lit(dy).alias("_dy")) for dx, dy in offsets])
    moved = {"cx": F.col("cx") + F.col("_dx"), "cy": F.col("cy") + F.col("_dy")}
    return cells.select("*", F.inline(moves)).withColumns(moved).drop("_dx", "_dy")


def touching_cells(full: DataFrame, side: float, eps: float) -> DataFrame:
    """Pairs (a, b) of full cells, named by their ``head``, that hold two points within eps.

    Two boxes are settled if their nearest sides are further apart than eps, or if the first point of
    each is near enough. The others are split, and their parts compared in the next round.
    """
    cells = full.select("head", "cx", "cy").distinct()
    onwards = [(dx, dy) for dx in REACH for dy in REACH if (dx, dy) > (0, 0)]
    unsettled = (_around(cells.withColumnRenamed("head", "a"), onwards).join(cells.withColumnRenamed("head", "b"), ["cx", "cy"])
                 .select("a", "b", *[F.lit(0).cast("long").alias(c) for c in ("ax", "ay", "bx", "by")]))
    unsettled = cut_lineage(unsettled)
    found = [unsettled.select("a", "b").limit(0)]
    for bits in range(0, FINEST_BITS + 1, SPLIT_BITS):
        if unsettled.isEmpty():
            break
        concerned = unsettled.select(F.explode(F.array("a", "b")).alias("head")).distinct()
        place = {c: F.floor((F.col(c) / side - F.col(f"c{c}")) * 2**bits).alias(f"q{c}") for c in "xy"}
        boxes = full.join(concerned, "head", "left_semi").groupBy("head", *place.values()).agg(
            *[f(c).alias(n + c) for n, f in (("min_", F.min), ("max_", F.max)) for c in "xy"], F.min(F.struct("x", "y")).alias("first"))
        boxes = cut_lineage(boxes)
        pairs = unsettled
        for s in "ab":
            part = boxes.select(F.col("head").alias(s), *[F.shiftright(f"q{c}", SPLIT_BITS).alias(s + c) for c in "xy"], F.struct(*boxes.columns).alias(f"box_{s}"))
            pairs = pairs.join(part, [s, f"{s}x", f"{s}y"])
        gap = [F.greatest(F.col(f"box_b.min_{c}") - F.col(f"box_a.max_{c}"), F.col(f"box_a.min_{c}") - F.col(f"box_b.max_{c}"), F.lit(0.0)) for c in "xy"]
        apart = [F.col(f"box_a.first.{c}") - F.col(f"box_b.first.{c}") for c in "xy"]
        tested = cut_lineage(pairs.where(_length(*gap) <= eps).select(
            "a", "b", *[F.col(f"box_{s}.q{c}").alias(s + c) for s in "ab" for c in "xy"], (_length(*apart) <= eps).alias("near")))
        found.append(tested.where("near").select("a", "b").distinct())
        unsettled = cut_lineage(tested.drop("near").join(found[-1], ["a", "b"], "left_anti"))
    return reduce(DataFrame.unionByName, found)


def connected_min_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest node id) of every node, given undirected edges (a, b).

    The graph shrinks by a constant share a round, so a long chain takes few rounds too.
    """
    python_ready(edges)
    ends = components(edges.select(F.col("a").alias("node"), F.col("b").alias("root")))
    least = ends.groupBy("cluster").agg(F.min("node").alias("label"))
    labels = ends.join(least, "cluster").select(F.col("node").alias("n"), "label")
    return cut_lineage(nodes.select("n").join(labels, "n", "left").select("n", F.coalesce("label", "n").alias("label")))


def dbscan(points: DataFrame, key: str, x: str, y: str, eps: float, min_samples: int) -> DataFrame:
    """DBSCAN labels: ``key, cluster, size``. A point counts itself; a core point has at least
    ``min_samples`` points within eps; cores within eps share a cluster; a border point joins
    the cluster of its nearest core (ties to the smaller core id); others are noise (-1), also
    points without finite coordinates. Clusters are numbered from 0 by their smallest member id;
    noise size counts the noise."""
    side = eps / math.sqrt(2) * (1 - 1e-9)
    finite = [F.abs(F.col(c).cast("double")) < float("inf") for c in (x, y)]
    pts = points.where(finite[0] & finite[1]).select(F.col(key).alias("k"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    pts = cut_lineage(pts.withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)}))
    cells = pts.groupBy("cx", "cy").agg(F.min("k").alias("head"), F.count(F.lit(1)).alias("n"))
    heads = cut_lineage(cells.where(F.col("n") >= min_samples).drop("n"))
    pts = cut_lineage(pts.join(heads, ["cx", "cy"], "left"))  # head: only in full cells
    full, loose = pts.where("head IS NOT NULL"), pts.where("head IS NULL")

    # a loose point meets the other loose ones one by one, a full cell by its nearest point and a count
    seekers = _around(loose.select(F.col("k").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), "cx", "cy"), [(dx, dy) for dx in REACH for dy in REACH])
    met = seekers.join(pts, ["cx", "cy"]).select("a", F.col("k").alias("b"), "head", _length(F.col("ax") - F.col("x"), F.col("ay") - F.col("y")).alias("d")).where(F.col("d") <= eps)
    met = cut_lineage(met.groupBy("a", "head", F.when(F.col("head").isNull(), F.col("b")).alias("single")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("d", "b")).alias("nearest")))
    loose_core = cut_lineage(met.groupBy("a").agg(F.sum("n").alias("n")).where(F.col("n") >= min_samples).select("a"))
    to_core = cut_lineage(met.join(loose_core.select(F.col("a").alias("single"), F.lit(True).alias("core")), "single", "left")
                          .where("head IS NOT NULL OR core").select("a", F.coalesce("head", "single").alias("b"), "nearest"))

    nodes = heads.select(F.col("head").alias("n")).unionByName(loose_core.select(F.col("a").alias("n")))
    edges = to_core.join(loose_core, "a", "left_semi").where("a != b").select("a", "b").unionByName(touching_cells(full, side, eps))
    comp = connected_min_labels(edges, nodes)
    border = (to_core.join(loose_core, "a", "left_anti").groupBy("a").agg(F.min_by("b", "nearest").alias("n"))
              .join(comp, "n").select(F.col("a").alias("n"), "label"))
    inside = full.select("k", F.col("head").alias("n")).join(comp, "n").select(F.col("k").alias("n"), "label")
    lone = comp.join(loose_core.select(F.col("a").alias("n")), "n", "left_semi")
    members = cut_lineage(inside.unionByName(lone).unionByName(border))
    firsts = members.groupBy("label").agg(F.min("n").alias("first"))
    numbered = global_rank(firsts, ["first"], "_r").select("label", (F.col("_r") - 1).cast("int").alias("cluster"))
    sized = members.join(numbered, "label")
    sizes = sized.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    clustered = sized.join(sizes, "cluster").select(F.col("n").alias(key), "cluster", "size")
    noise = points.select(key).join(members.select(F.col("n").alias(key)), key, "left_anti")
    noise_n = noise.count()
    return clustered.unionByName(noise.select(key, F.lit(-1).alias("cluster"), F.lit(noise_n).cast("bigint").alias("size")))
