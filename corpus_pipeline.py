"""From raw documents to token ids, in five stages that each work on what the one before has kept.

    corpus_pipeline.run(spark, "/data/tables")

Every stage takes (spark, documents, folder of tables); its result is written to the shared folder in
``spark.checkpoint.dir`` and read again, so a lost executor costs no more than a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomframe.llm import byte_bpe, decontamination, language_id, near_duplicates, quality
from loomframe.llm.storage import crc_fold, stored
from loomframe.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, doesn't reject."""
    labels = read_table(spark, data_dir, "labels").where(crc_fold("doc_id", 5) != 0)
    return quality.keep_good(docs, quality.train_quality_model(stored(quality.document_features(docs)), labels))


def identified_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is known beyond doubt."""
    return language_id.keep_identified(docs, language_id.train_language_model(docs.where(crc_fold("doc_id", 3) != 1)))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: four fifths of their runs of five words in common."""
    return near_duplicates.drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("language", identified_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
