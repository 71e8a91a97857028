"""Near-duplicate embeddings against all pairs, and main texts of made-up pages."""

from __future__ import annotations

import json
import os

import numpy as np

from loomframe.llm import grouping, near_duplicates, near_vectors
from loomframe.llm.storage import stored


def test_links_and_components_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 24))
    vectors = [base[rng.integers(40)] + rng.normal(size=24) * rng.choice([0, 0.1, 0.25, 0.35]) for _ in range(500)] + [base[0]] * 200
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    rows += [(900, None, "a"), (901, [], "a"), (902, [0.0] * 24, "a"), (903, [float("nan")] * 24, "a"), (904, [None] * 24, "a"), (905, [1.0, 2.0], "a"), (905, [2.0, 4.0], "a"), (None, [5.0], "a")]
    table = stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    labels = grouping.connected(linked)
    found = near_vectors.near_vectors(table).collect()
    got = {r.vec_id: r for r in found if r.vec_id is not None and r.vec_id < 900}
    assert len(found) == len(rows)
    assert all(got[i].n_links == linked[i].sum() - 1 and got[i].component_id == labels[i] and got[i].kept == (labels[i] == i) for i in range(len(vectors)))
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in found if r.vec_id in range(900, 905))
    assert all(r.n_links == 1 for r in found if r.vec_id == 905)
    assert near_vectors.near_vectors(table.where("vec_id < 0")).count() == 0


def test_pivots_of_linked_items_are_near():
    angles = np.arccos(0.95) * np.array([0, 0.5, 1.5, 1.99, 2.1])
    near = near_vectors._nearby(0.95)(near_vectors.encode_vectors(np.column_stack([np.cos(angles), np.sin(angles)] + [0 * angles] * 6)), True)
    assert near(0)[0].tolist() == [True, True, True, True, False] and near(0)[1].sum() == 1
    sketches = np.zeros((2, near_duplicates.REGISTERS), np.uint16)
    sketches[1, near_duplicates.REGISTERS // 2:] = 1
    assert near_duplicates._alike(sketches.view(np.uint8), True)(0)[0].all()


def test_many_pivots_of_a_bucket_meet_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BUCKET_ROWS", 8)

    def compare(sketches, among_pivots=False):
        places = np.ascontiguousarray(sketches).view(">i8")[:, 0]
        if len(places) > 60:
            raise ValueError("a task compares too many items at once")
        return lambda i: (abs(places - places[i]) <= 1, places == places[i])

    nodes = spark.range(200).withColumnRenamed("id", "node")
    sketches = stored(nodes.selectExpr("node", "unhex(lpad(hex(node), 16, '0')) as sketch"))
    found = grouping.loose_clusters(nodes.selectExpr("1L as bucket", "node"), sketches, compare).collect()
    assert len(found) == 200 and len({r.cluster for r in found}) == 1


def test_components_follow_long_chains(spark, monkeypatch):
    monkeypatch.setattr(grouping, "LAST_EDGES", 10)
    edges = spark.range(1, 400).selectExpr("id as node", "id - if(id % 100 = 0, 0, 1) as root").where("node <> root")
    found = {}
    for r in grouping.components(edges).collect():
        found.setdefault(r.cluster, set()).add(r.node)
    assert sorted(map(min, found.values())) == [0, 100, 200, 300] and sum(map(len, found.values())) == 400
