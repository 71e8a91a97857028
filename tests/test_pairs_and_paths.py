"""Jobs whose results pair many rows: what they shuffle, and ties among equal vectors."""

from __future__ import annotations

import math
from loomframe.plans import social_graph


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_paths_to_books_are_not_shuffled(spark, tmp_path):
    nodes = [(1, "User", "ann", None, None), (2, "User", "bob", None, None), (3, "Genre", None, "crime", None), (4, "Book", None, None, "M"), (5, "Book", None, None, "N"), (6, "Movie", None, None, "O")]
    edges = [(1, 3, "INTERESTED_IN"), (1, 3, "INTERESTED_IN"), (2, 3, "INTERESTED_IN"), (4, 3, "BELONGS_TO"), (5, 3, "BELONGS_TO"), (6, 3, "BELONGS_TO")]
    spark.createDataFrame(nodes, "node_id long, label string, username string, name string, title string").write.parquet(f"{tmp_path}/graph_nodes.parquet")
    spark.createDataFrame(edges, "src long, dst long, edge_type string").write.parquet(f"{tmp_path}/graph_edges.parquet")
    paths = social_graph.user_genre_books(spark, str(tmp_path))
    last = next(line for line in _plan(paths).splitlines() if "Join" in line)
    assert "genre_id" in last and "slice" in last
    assert sorted(map(tuple, paths.collect())) == [(u, n, "crime", b, t) for u, n in ((1, "ann"), (2, "bob")) for b, t in ((4, "M"), (5, "N"))]
