"""Weighted routes against Dijkstra's algorithm, and searches with a hop limit against plain ones."""

from __future__ import annotations

import heapq
import random

import pytest
from loomframe.plans.roads import road_edges, road_shortest_routes
from loomframe.plans.social_graph import friendships, genre_spread_by_hops
from loomframe.sources import read_table


def dijkstra(edges, source) -> dict:
    """node -> (cost, path), the fewest edges and then the smallest ids deciding among equal costs."""
    onwards: dict[int, list] = {}
    for a, b, cost in edges:
        if cost is not None and cost >= 0:
            onwards.setdefault(a, []).append((b, cost))
    best, queue = {}, [(0, 1, [source])]
    while queue:
        cost, length, path = heapq.heappop(queue)
        if path[-1] not in best:
            best[path[-1]] = (cost, path)
            for b, step in onwards.get(path[-1], []):
                heapq.heappush(queue, (cost + step, length + 1, [*path, b]))
    return best


def test_roads(spark, sf_small):
    roads = read_table(spark, sf_small, "road_links")
    edges = [tuple(r) for r in road_edges(roads).collect()]
    assert len(edges) == 2 * roads.count() - roads.where("one_way").count()
    found = {r.place_id: (r.metres, r.path) for r in road_shortest_routes(spark, sf_small).collect()}
    assert found == dijkstra(edges, min(min(e[:2]) for e in edges))


def test_genre_spread(spark, sf_small):
    onwards: dict[int, set] = {}
    for r in friendships(spark, sf_small).collect():
        onwards.setdefault(r.src, set()).add(r.dst)
    labels = {r.node_id: r.label for r in read_table(spark, sf_small, "graph_nodes").collect()}
    fans: dict[int, set] = {node: set() for node, label in labels.items() if label == "Genre"}
    for r in read_table(spark, sf_small, "graph_edges").where("edge_type = 'INTERESTED_IN'").collect():
        fans[r.dst].add(r.src)
    expected = {}
    for genre, level in fans.items():
        seen: set = set()
        for hops in range(4):
            level = level - seen
            seen |= level
            expected[genre, hops] = (len(level), len(seen))
            level = {b for a in level for b in onwards.get(a, ())}
    found = genre_spread_by_hops(spark, sf_small).collect()
    assert {(r.genre_id, r.hops): (r.users, r.total) for r in found} == expected and len(found) == len(expected)
