"""Groups of equal texts against a dictionary of the whole texts."""

from __future__ import annotations

import hashlib
import random

from loomframe.llm.exact_duplicates import block_key, copied_documents, exact_duplicates, text_names
from loomframe.llm.storage import stored
from loomframe.sources.tables import read_table


def expected(rows) -> dict:
    """doc_id -> result, from a dictionary of all texts."""
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\v\f\r"), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group), min(group)[1] == doc_id, hashlib.sha256(bare.encode()).hexdigest())
            for bare, group in groups.items() for _, doc_id in group}


def results(df) -> dict:
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_documents_are_grouped_by_their_whole_text(spark, sf_small):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf_small, "documents").collect()]
    assert results(copied_documents(spark, sf_small)) == expected(rows)


def test_names_tell_every_difference_whatever_the_cuts(spark):
    rng = random.Random(5)  # texts over two letters, made up so that blocks recur in many orders
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(20))) for _ in range(300)] + ["é", "é", "ab" * 400, "ab" * 399 + "aa", "ab" * 400 + "a"]
    table = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: (r.level, r.name) for r in text_names(table, size=2).collect()}
    assert len(found) == len(texts) and len({(found[i], text) for i, text in enumerate(texts)}) == len(set(texts))
    assert len(set(found.values())) == len(set(texts))


def test_blocks_that_share_a_key_are_told_apart(spark):
    def weak(block: bytes, attempt: int) -> bytes:
        return block[:1] if attempt < 2 else block_key(block, attempt)

    table = stored(spark.createDataFrame([(i, f"a{i % 7}") for i in range(30)], "doc_id long, text string"))
    assert len({(r.level, r.name) for r in text_names(table, key=weak).collect()}) == 7


def test_odd_rows(spark):
    rows = [(1, "a b", 0), (2, "ab ", 0), (3, "a  b", 0), (4, None, 0), (5, "", 0), (6, " \n", 0), (7, "a b", 0), (8, "x" * 100_000, 0), (9, "x" * 100_000 + " ", 0), (10, "x" * 100_001, 0)]
    table = stored(spark.createDataFrame(rows, "doc_id long, text string, name int"))
    found = results(exact_duplicates(table))
    assert found == expected([r[:2] for r in rows])
    assert found[1][0] == 3 and found[4][0] == 6 and found[8][0] == 9 and found[10][1] == 1
    repeated = exact_duplicates(table.union(table)).collect()
    assert len(repeated) == 20 and sum(r.kept for r in repeated) == 5 and all(r.group_size % 2 == 0 for r in repeated)
    nameless = exact_duplicates(table.selectExpr("cast(null as long) as doc_id", "text")).collect()
    assert len(nameless) == 10 and sum(r.kept for r in nameless) == 5
    assert exact_duplicates(table.where("doc_id < 0")).count() == 0
