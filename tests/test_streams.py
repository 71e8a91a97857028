"""Streaming jobs equal their batch counterparts, and a restart adds nothing."""

from __future__ import annotations

from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from loomframe.plans import posts as P


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _rearranged(spark, source, target, name, order, files):
    """A copy of a table as a folder of part files, the latest rows in the first file."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    rank = F.ntile(files).over(Window.orderBy(F.col(order).desc()))
    for part in range(1, files + 1):
        df.withColumn("_part", rank).where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def _histories(rows) -> set:
    """(uri, version, cid, text, valid_from, valid_to, current) of deliveries (uri, cid, indexed_at, text)."""
    first: dict[tuple, tuple] = {}
    for uri, cid, at, text in rows:
        first[uri, cid] = min(first.get((uri, cid), (at, text)), (at, text))
    posts: dict[str, list] = {}
    for (uri, cid), (at, text) in first.items():
        posts.setdefault(uri, []).append((at, cid, text))
    return {(uri, i + 1, cid, text, at, versions[i + 1][0] if i + 1 < len(versions) else None, i + 1 == len(versions))
            for uri, found in posts.items() for versions in [sorted(found)] for i, (at, cid, text) in enumerate(versions)}


class _State(dict):
    """A map state that counts what is asked of it."""

    calls = 0

    def _counted(self, value):
        self.calls += 1
        return value

    def containsKey(self, key):
        return self._counted(key in self)

    def getValue(self, key):
        return self._counted(self[key])

    def updateValue(self, key, value):
        self[self._counted(key)] = value

    def iterator(self):
        return self._counted(iter(list(self.items())))


def test_repeated_deliveries_leave_the_state_alone():
    history, state = P.version_history(), _State()
    history.versions = state
    # made-up deliveries of one post
    rows = [Row(cid=c, indexed_at=at, text=t) for c, at, t in [("b", "3", "y"), ("a", "2", "x"), ("a", "1", "z"), ("a", "1", "w"), ("b", "4", "")]]
    told = [(r.version, r.cid, r.text, r.valid_from, r.valid_to, r.current) for r in history.handleInputRows(("u",), iter(rows), None)]
    assert told == [(1, "a", "w", "1", "3", False), (2, "b", "y", "3", None, True)] and state.calls == 3
    assert not list(history.handleInputRows(("u",), iter(rows), None)) and state.calls == 4
