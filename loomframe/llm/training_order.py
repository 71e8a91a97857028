"""Token sequences written in training order: a keyed shuffle of the whole corpus, ready to be read in sequence."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.byte_bpe import coder, share_ranks
from loomframe.llm.storage import numbered, python_ready
from loomframe.llm.textarrays import blocks, mix
from loomframe.session import output_location
from loomframe.sources.tables import read_table

ROUNDS = 6


def permute(places: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. count-1, applied to ``places``.

    A Feistel network permutes the next even power of two; results beyond ``count`` go through it
    again until they fall within.
    """
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(key % 2**64))
    out = np.array(places, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def token_sequences(documents: DataFrame, length: int, end_token: int, ranks_path: str | None = None) -> DataFrame:
    """Fixed-length token sequences of every document: (doc_id, part, n_tokens, token_bytes, tokens).

    A document's ids are followed by ``end_token`` and cut every ``length`` ids; its last sequence is
    filled up with ``end_token``. ``tokens`` holds the ids as little-endian numbers of
    ``token_bytes`` bytes: two, or four if the vocabulary or ``end_token`` needs them. A null or empty
    text gives one sequence with the end alone.
    """
    ranks = share_ranks(python_ready(documents), ranks_path)
    width = 2 if max(end_token, *ranks.value.values()) < 1 << 16 else 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                ids, bounds = coder(ranks).encode(data, offsets)
                sizes = np.diff(bounds) + 1
                parts = -(-sizes // length)
                begins = np.cumsum(parts) - parts
                out = np.full(int(parts.sum()) * length, end_token, f"<u{width}")
                out[np.arange(len(ids)) + np.repeat(begins * length - bounds[:-1], sizes - 1)] = ids
                rows = np.repeat(np.arange(len(sizes)), parts)
                part = np.arange(len(rows)) - begins[rows]
                tokens = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width * length).astype(np.int32)), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + rows)), pa.array(part, pa.int32()), pa.array(np.minimum(length, sizes[rows] - part * length), pa.int32()), pa.array(np.full(len(rows), width), pa.int32()), tokens],
                                                 names=["doc_id", "part", "n_tokens", "token_bytes", "tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, f"doc_id {kind}, part int, n_tokens int, token_bytes int, tokens binary")


def write_in_training_order(sequences: DataFrame, path: str, key: int, per_shard: int) -> None:
    """Write every row of ``sequences`` at its slot of a keyed permutation.

    Shard k holds slots ``k * per_shard`` up to the next shard's, in order, so a slot gives its shard
    and row at once. The same rows, key and split of the input give the same order.
    """
    placed = numbered(sequences, [], "place")
    count = placed.count()

    @F.pandas_udf("long")
    def slot(places: pd.Series) -> pd.Series:
        return pd.Series(permute(places.to_numpy(), count, key))

    (placed.withColumn("slot", slot("place")).drop("place")
     .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
     .repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))


def read_from_slot(spark: SparkSession, path: str, slot: int, per_shard: int) -> DataFrame:
    """The sequences from ``slot`` on, earlier shards left unread: how training resumes."""
    rows = spark.read.parquet(path)
    return rows.where((F.col("shard") >= slot // per_shard) & (F.col("slot") >= slot))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 512 ids, shuffled and written to shards of 4,096 sequences."""
    path = output_location(spark, f"training-order-{uuid.uuid4().hex}")
    sequences = token_sequences(read_table(spark, data_dir, "documents"), length=512, end_token=50256)
    write_in_training_order(sequences, path, key=20240229, per_shard=4096)
    return read_from_slot(spark, path, 0, 4096)
