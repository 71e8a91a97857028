"""Table loading behaviour: partition-scoped reloads and restart-safe streaming appends."""

from __future__ import annotations

from loomframe.plans import posts


def test_post_stream_restart_adds_nothing(spark, sf_tiny):
    cols = posts.FLAT
    first = sorted(tuple(r) for r in posts.post_stream_to_table(spark, sf_tiny).select(*cols).collect())
    again = sorted(tuple(r) for r in posts.post_stream_to_table(spark, sf_tiny).select(*cols).collect())
    assert first == again and len(first) == len(set((r[0], r[1]) for r in first))
