"""Friendship analytics against plain-Python breadth-first search over the same edges."""

from __future__ import annotations

import hashlib
import random
from collections import deque

import pandas as pd
import pytest
from loomframe.plans import social_graph as sg


@pytest.fixture(scope="module")
def graph(sf_small):
    nodes = pd.read_parquet(f"{sf_small}/graph_nodes.parquet")
    edges = pd.read_parquet(f"{sf_small}/graph_edges.parquet")
    fr = edges[(edges.edge_type == "HAS_FRIEND") & (edges.src != edges.dst)][["src", "dst"]].drop_duplicates()
    adj: dict[int, list[int]] = {}
    for s, d in fr.itertuples(index=False):
        adj.setdefault(int(s), []).append(int(d))
    users = sorted(int(x) for x in nodes[nodes.label == "User"].node_id)
    return users, adj


def _bfs(adj, s):
    dist, sigma, order, preds = {s: 0}, {s: 1.0}, [], {}
    q = deque([s])
    while q:
        v = q.popleft()
        order.append(v)
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                sigma[w] = 0.0
                q.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
                preds.setdefault(w, []).append(v)
    return dist, sigma, order, preds


def _betweenness(users, adj, sources):
    bc = {u: 0.0 for u in users}
    for s in sources:
        dist, sigma, order, preds = _bfs(adj, s)
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in preds.get(w, []):
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s and w in bc:
                bc[w] += delta[w]
    return bc


def test_closeness(spark, sf_small, graph):
    users, adj = graph
    reached = {u: 0 for u in users}
    total = {u: 0 for u in users}
    for s in users:
        dist = _bfs(adj, s)[0]
        for v, d in dist.items():
            if v != s and v in reached:
                reached[v] += 1
                total[v] += d
    got = {r.node_id: r for r in sg.friend_closeness(spark, sf_small).collect()}
    assert set(got) == set(users)
    for u in users:
        assert got[u].reached == reached[u] and got[u].total_distance == total[u]
        expect = reached[u] / total[u] if reached[u] else 0.0
        assert got[u].closeness == pytest.approx(expect)


def test_betweenness_exact(spark, sf_small, graph):
    users, adj = graph
    expect = _betweenness(users, adj, users)
    got = {r.node_id: r.betweenness for r in sg.friend_betweenness(spark, sf_small).collect()}
    assert set(got) == set(users)
    for u in users:
        assert got[u] == pytest.approx(expect[u], rel=1e-9, abs=1e-9)


def test_betweenness_sampled(spark, sf_small, graph):
    users, adj = graph
    sample = [u for u in users if int(hashlib.md5(f"42:{u}".encode()).hexdigest()[:8], 16) < 0.05 * (1 << 32)]
    sums = _betweenness(users, adj, sample)
    rows = sg.friend_betweenness_sampled(spark, sf_small).collect()
    assert {r.sources for r in rows} == {len(sample)}
    scale = len(users) / len(sample) if sample else 0.0
    for r in rows:
        assert r.estimate == pytest.approx(sums[r.node_id] * scale, rel=1e-9, abs=1e-9)


def test_shortest_paths_are_smallest(spark, sf_small, graph):
    users, adj = graph
    src = users[0]
    dist = _bfs(adj, src)[0]
    best = {src: [src]}
    for v in sorted(dist, key=dist.get):
        if v == src:
            continue
        cands = [best[u] + [v] for u in best if dist.get(u) == dist[v] - 1 and v in adj.get(u, [])]
        best[v] = min(cands)
    got = {r.node_id: (r.hops, list(r.path)) for r in sg.friend_shortest_paths(spark, sf_small).collect()}
    assert got == {v: (dist[v], best[v]) for v in dist}
