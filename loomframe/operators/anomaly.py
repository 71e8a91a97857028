"""Isolation forest (Liu, Ting and Zhou, 2008) per group, grown and scored with Spark.

Growing: each (group, tree) draws a Bernoulli subsample of about ``sample_size`` rows by a
hash of (seed, tree, row key), so a tree's input is bounded whatever the group size; one
``applyInPandas`` call per (group, tree) grows that tree. Scoring: each group's rows are dealt
into slices of bounded size, and every slice meets the group's trees in a task of its own; the
``contamination`` share of highest scores in the group is flagged by a distributed rank.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from loomframe.functions import unit_hash
from loomframe.operators.ordering import grouped_rank
from loomframe.session import ship_package

NODE_SCHEMA = ["node int", "feature int", "split double", "left int", "right int", "size long"]


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes (node, feature, split, left, right, size) of one isolation tree; leaves have feature -1."""
    nodes: list[list] = []

    def build(idx, depth):
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx)])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        spans = sub.max(axis=0) - sub.min(axis=0)
        usable = np.nonzero(spans > 0)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        split = float(rng.uniform(lo, hi))
        left_idx, right_idx = idx[sub[:, f] < split], idx[sub[:, f] >= split]
        if len(left_idx) == 0 or len(right_idx) == 0:
            return me
        nodes[me][1], nodes[me][2] = f, split
        nodes[me][3] = build(left_idx, depth + 1)
        nodes[me][4] = build(right_idx, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def path_lengths(x: np.ndarray, nodes: pd.DataFrame) -> np.ndarray:
    """Path length of every row of x through one tree (leaf depth plus c(leaf size))."""
    feature, split, left, right = (nodes[c].to_numpy() for c in ("feature", "split", "left", "right"))
    at, depth = np.zeros(len(x), dtype=np.int64), np.zeros(len(x))
    inner = np.nonzero(feature[at] >= 0)[0]
    while len(inner):  # all rows go down one level at a time
        n = at[inner]
        at[inner] = np.where(x[inner, feature[n]] < split[n], left[n], right[n])
        depth[inner] += 1
        inner = inner[feature[at[inner]] >= 0]
    return depth + np.array([_c(s) for s in nodes["size"]])[at]


def isolation_flags(df: DataFrame, group: str, key: str, features: list[str], trees: int = 100,
                    sample_size: int = 256, contamination: float = 0.01, seed: int = 42,
                    slice_rows: int = 100_000) -> DataFrame:
    """Adds ``score`` (higher is more isolated) and ``label`` (-1 for the flagged share, else 1)
    to every row; within each group round(contamination * n) rows are flagged (at least one),
    highest scores first, ties by ``key``. A task scores about ``slice_rows`` rows at a time."""
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(group, key, *[F.col(f).cast("double").alias(f) for f in features])
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    limit = int(math.ceil(math.log2(max(sample_size, 2))))
    draws = (rows.join(sizes, group)
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
             .where(unit_hash(seed, "tree", group, key) < F.lit(float(sample_size)) / F.col("_n")))
    gtype = df.schema[group].dataType.simpleString()

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        g, t = pdf[group].iloc[0], int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, t, zlib.crc32(str(g).encode())])
        nodes = grow_tree(pdf[features].to_numpy(), rng, limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", t)
        out.insert(0, group, g)
        return out

    forest = draws.groupBy(group, "tree").applyInPandas(grow, f"{group} {gtype}, tree int, " + ", ".join(NODE_SCHEMA))
    c_psi = _c(sample_size)
    slices = F.ceil(F.col("_n") / slice_rows).cast("int")

    def score(pdf: pd.DataFrame, trees_of_group: pd.DataFrame) -> pd.DataFrame:
        x = pdf[features].to_numpy()
        lengths = [path_lengths(x, nodes.sort_values("node")) for _, nodes in trees_of_group.groupby("tree")] if len(x) else []
        mean = np.mean(lengths, axis=0) if lengths else np.zeros(len(x))
        return pd.DataFrame({group: pdf[group], key: pdf[key], "_n": pdf["_n"], "score": np.power(2.0, -mean / c_psi)})

    sliced = rows.join(sizes, group).withColumn("_slice", F.pmod(F.xxhash64(key), slices).cast("int"))
    copies = forest.join(sizes, group).select(*forest.columns, F.explode(F.sequence(F.lit(0), slices - 1)).alias("_slice"))
    schema = StructType([df.schema[group], df.schema[key], StructField("_n", LongType()), StructField("score", DoubleType())])
    scored = sliced.groupBy(group, "_slice").cogroup(copies.groupBy(group, "_slice")).applyInPandas(score, schema)
    ranked = grouped_rank(scored, [group], [F.col("score").desc(), F.col(key)], "_rank")
    flagged = F.col("_rank") <= F.greatest(F.lit(1), F.rint(contamination * F.col("_n")))
    return df.join(ranked.select(group, key, "score", F.when(flagged, -1).otherwise(1).alias("label")), [group, key])
