"""Density-based clusters of small point sets, against a comparison of all pairs."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pytest

from loomframe.operators.density import connected_min_labels, dbscan


def all_pairs_clusters(points, eps, min_samples):
    """{id: cluster} by comparing every point with every other."""
    ids = sorted(k for k, x, y in points if x is not None and y is not None)
    at = {k: np.array([x, y]) for k, x, y in points if k in set(ids)}
    xy = np.array([at[k] for k in ids]).reshape(-1, 2)
    dist = np.sqrt((xy[:, None, 0] - xy[None, :, 0])**2 + (xy[:, None, 1] - xy[None, :, 1])**2)
    core = (dist <= eps).sum(axis=1) >= min_samples
    root = np.where(core, np.arange(len(ids)), -1)
    changed = True
    while changed:
        changed = False
        for i in np.flatnonzero(core):
            low = root[(dist[i] <= eps) & core].min()
            if low < root[i]:
                root[i], changed = low, True
    for i in np.flatnonzero(~core):
        near = np.flatnonzero((dist[i] <= eps) & core)
        if len(near):
            root[i] = root[min(near, key=lambda j: (dist[i, j], j))]
    first = {r: min(np.flatnonzero(root == r)) for r in set(root[root >= 0])}
    order = sorted(first, key=first.get)
    clusters = {k: order.index(r) if r >= 0 else -1 for k, r in zip(ids, root)}
    return {k: clusters.get(k, -1) for k, _, _ in points}


def clouds(seed):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-6, 6, (7, 2))
    spread = rng.uniform(0.05, 0.9, 7)
    which = rng.integers(0, 7, 500)
    near = centres[which] + rng.normal(size=(500, 2)) * spread[which, None]
    return [(int(k), float(x), float(y)) for k, (x, y) in zip(rng.permutation(600), np.vstack([near, rng.uniform(-8, 8, (100, 2))]))]


def grid():
    """Points exactly eps apart, and two full places with a gap just above eps."""
    line = [(i, 0.5 * i, 0.0) for i in range(12)]
    places = [(100 + i, 20.0, 20.0 + 0.001 * (i % 5)) for i in range(30)] + [(200 + i, 20.5000001, 20.0 + 0.001 * (i % 5)) for i in range(30)]
    return line + places + [(300, None, 1.0), (301, 2.0, None)]


@pytest.mark.parametrize("points, eps", [(clouds(1), 0.5), (clouds(2), 0.3), (grid(), 0.5)])
def test_clusters_equal_all_pairs(spark, points, eps):
    rows = spark.createDataFrame(points, "id long, x double, y double")
    found = dbscan(rows, "id", "x", "y", eps, 3).collect()
    expected = all_pairs_clusters(points, eps, 3)
    assert {r.id: r.cluster for r in found} == expected and len(found) == len(points)
    sizes = list(expected.values())
    assert all(r.size == sizes.count(r.cluster) for r in found)


def test_one_place_may_hold_most_points(spark):
    # 200,000 points at two neighbouring places: their pairs would be 20 billion rows
    rows = spark.range(200_000).selectExpr("id", "if(id % 2 = 0, 1.0, 1.3) + id % 7 * 1e-4 as x", "2.0 as y")
    assert [tuple(r) for r in dbscan(rows, "id", "x", "y", 0.5, 10).groupBy("cluster", "size").count().collect()] == [(0, 200_000, 200_000)]


def test_no_points(spark):
    assert dbscan(spark.createDataFrame([], "id long, x double, y double"), "id", "x", "y", 0.5, 3).count() == 0


def test_a_long_chain_gets_one_label(spark):
    """Its many rounds must not make the plans of later ones larger."""
    nodes = spark.range(3000).selectExpr("id as n")
    labels = connected_min_labels(spark.range(2999).selectExpr("id as a", "id + 1 as b"), nodes)
    assert labels.count() == 3000 and labels.where("label <> 0").isEmpty()
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        labels.explain(mode="cost")
    assert "KiB" in plan.getvalue() and "E+" not in plan.getvalue()


def test_a_long_chain_takes_few_jobs(spark):
    """Each job keeps plans and code in the driver's memory."""
    spark.sparkContext.setJobGroup("chain", "a chain of 3,000 nodes")
    labels = connected_min_labels(spark.range(2999).selectExpr("id as a", "id + 1 as b"), spark.range(3000).selectExpr("id as n"))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert labels.count() == 3000 and len(jobs) < 30


def test_labels_of_names(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "y")], "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in "abcxyz"], "n string")
    assert {r.n: r.label for r in connected_min_labels(edges, nodes).collect()} == dict(zip("abcxyz", "aaaxxz"))
