"""The whole pipeline: every stage's decision takes effect on made-up and generated documents."""

from __future__ import annotations

import corpus_pipeline
from loomframe.llm.storage import stored
from loomframe.sources.tables import read_table


def test_stages_keep_columns_and_drop_what_they_should(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    passage = read_table(spark, sf_small, "benchmark").where("length(text) > 80").first().text
    clean = docs.where("lang is not null and n_chars > 500").orderBy("doc_id").first()
    added = [(10**6, clean.text + " end"), (10**6 + 1, clean.text + " end"), (10**6 + 2, clean.text[:400] + " " + passage)]
    rows = stored(spark.createDataFrame([(i, text, clean.lang, "made up", len(text)) for i, text in added], docs.schema))
    distinct = corpus_pipeline.distinct_documents(spark, rows, sf_small)
    assert distinct.columns == docs.columns and {r.doc_id for r in distinct.collect()} == {10**6, 10**6 + 2}
    left = corpus_pipeline.uncontaminated_documents(spark, distinct, sf_small)
    assert left.columns == docs.columns and 10**6 + 2 not in {r.doc_id for r in left.collect()}


def test_the_whole_run_encodes_distinct_documents(spark, sf_small):
    found = corpus_pipeline.run(spark, sf_small).collect()
    ids = {r.doc_id for r in found}
    total = read_table(spark, sf_small, "documents").count()
    assert len(ids) == len(found) and total / 3 < len(found) < total
