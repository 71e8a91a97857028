"""The trie of conversation openings against a dictionary of all openings."""

from __future__ import annotations

import hashlib
import random
import re

from loomframe.llm.prefix_trie import conversation_trie
from loomframe.llm.storage import stored
from loomframe.sources.tables import read_table


def expected(conversations: dict) -> set:
    """All nodes of the trie of {conv_id: [(role, text), ...]}, by brute force."""
    members: dict[tuple, list] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    parents = {node[:-1] for node in members if node}
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[b]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", b[-1][1])) for b in below if b)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(other[:-1] == node for other in members if other), sum(b not in parents for b in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def by_conversation(rows) -> dict:
    out: dict[int, list] = {}
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2:])):
        out.setdefault(conv, []).append((role, text))
    return out


def test_openings_of_made_up_conversations(spark):
    rng = random.Random(3)  # turns of a few made-up words, so that many conversations begin alike
    rows = [(conv, turn, rng.choice(["user", "bot"]) if rng.random() < 0.1 else "user", rng.choice(["a", "b c", "b  c", " "]) if rng.random() < 0.3 else "a b")
            for conv in range(3, 150) for turn in range(rng.choice([1, 2, 5, 8, 9, 21]))]
    rows += [(200 + i, t, "user", "a b") for i in range(60) for t in range(6)]  # many copies
    rows += [(300, None, None, None), (300, 0, "user", "x"), (300, 0, "user", "x"), (301, None, "", ""), (301, 5, "user", "x")]
    table = stored(spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, depth int"))
    found = [tuple(r) for r in conversation_trie(table).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(by_conversation(rows))
    assert conversation_trie(table.where("conv_id < 0")).count() == 0


def test_openings_of_the_conversations(spark, sf_small):
    table = read_table(spark, sf_small, "conversations")
    found = conversation_trie(table.withColumn("conv_id", table["conv_id"] - 1)).collect()
    assert {tuple(r) for r in found} == expected(by_conversation((r.conv_id - 1, r.turn, r.role, r.text) for r in table.collect()))
