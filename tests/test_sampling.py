"""Alias tables give every item exactly its share."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from loomframe.operators.sampling import alias_table


def test_alias_tables_keep_the_shares(spark):
    rng = random.Random(1)
    rows = [(g, i, rng.choice([1, 1, 2, 7, 60])) for g in range(40) for i in range(1 + g % 17)] + [(99, i, 5) for i in range(8)]
    found = alias_table(spark.createDataFrame(rows, "g long, item long, n long"), "g", "item", "n").collect()
    totals, shares = Counter(), Counter()
    for g, _, n in rows:
        totals[g] += n
    for r in found:
        assert 0 <= r.slot < r.slots and 0 <= r.keep <= 1
        shares[r.g, r.item] += r.keep / r.slots
        shares[r.g, r.other] += (1 - r.keep) / r.slots
    assert len(found) == len({(r.g, r.slot) for r in found}) == len(rows)
    assert all(shares[g, i] == pytest.approx(n / totals[g]) for g, i, n in rows)
