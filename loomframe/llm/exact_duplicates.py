"""Exact duplicates by block naming: texts are equal if and only if they get the same name.

A text without white space is cut into blocks of fixed size. Distinct blocks are sorted and numbered,
then distinct pairs of neighbouring numbers, and so on, until one number is left of each text. No two
texts share it, so documents are compared by a few bytes however long they are.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import numbered, python_ready, stored
from loomframe.llm.textarrays import blocks
from loomframe.sources.tables import read_table

BLOCK_BYTES = 1 << 14
WHITE_SPACE = b" \t\n\v\f\r"


def block_key(block: bytes, attempt: int) -> bytes:
    """The key that a block is sorted by; another attempt gives other keys."""
    return hashlib.blake2b(block, digest_size=16, salt=attempt.to_bytes(8, "little")).digest()


def _texts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, UTF-8 texts) of consecutive rows, a bounded amount at a time."""
    for first, data, offsets in blocks(column):
        joined = data.tobytes()
        yield first, [joined[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def _cut(text: bytes, size: int) -> list[bytes]:
    """The blocks of a text without white space; an empty text is one empty block."""
    return [text[i:i + size] for i in range(0, max(len(text), 1), size)]


def _proven_attempt(texts: DataFrame, size: int, key: Callable[[bytes, int], bytes]) -> int:
    """The first attempt whose keys differ for all different blocks, as a comparison of their contents shows.

    Blocks travel compressed, and copies within a task only once.
    """
    for attempt in count():
        def contents(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, rows in _texts(batch.column(0)):
                    found = {b for text in rows for b in _cut(text.translate(None, WHITE_SPACE), size)}
                    yield pa.RecordBatch.from_arrays([pa.array([key(b, attempt) for b in found], pa.binary()), pa.array([zlib.compress(b, 1) for b in found], pa.binary())], names=["key", "block"])

        compared = texts.select("text").mapInArrow(contents, "key binary, block binary").groupBy("key").agg(F.min("block").alias("low"), F.max("block").alias("high"))
        if not compared.where("low <> high").count():
            return attempt


def _with_names(parts: DataFrame, keys: list[str]) -> DataFrame:
    """``parts`` with the place of their keys among all distinct ones as ``name``, in place of the keys."""
    names = numbered(parts.select(*keys).distinct().orderBy(*keys), [], "name")
    return parts.join(names, keys).drop(*keys)


def text_names(documents: DataFrame, size: int = BLOCK_BYTES, key: Callable[[bytes, int], bytes] = block_key) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): a row number, doc_id, ``n_chars`` and ``text_sha256``
    of the text without white space, and its identity (``level``, ``name``).

    Two rows have the same identity exactly when their texts are equal but for white space. A null text
    counts as empty; other columns are ignored. Blocks have ``size`` bytes, so a text of n blocks is named
    after log2(n) passes, in which only texts that long take part.
    """
    python_ready(documents)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    attempt = _proven_attempt(texts, size, key)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in _texts(batch.column(1)):
                bare = [text.translate(None, WHITE_SPACE) for text in rows]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(rows)),
                    pa.array([int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64)) for text in rows], pa.int64()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in bare]),
                    pa.array([[key(b, attempt) for b in _cut(text, size)] for text in bare], pa.list_(pa.binary()))],
                    names=["doc_id", "n_chars", "text_sha256", "keys"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    described = stored(texts.mapInArrow(describe, f"doc_id {kind}, n_chars long, text_sha256 string, keys array<binary>")
                       .withColumn("row", F.monotonically_increasing_id()))
    cut = described.select("row", F.size("keys").alias("parts"), F.posexplode("keys").alias("place", "key"))
    parts = stored(_with_names(cut, ["key"]))
    identities = parts.where("parts = 1").select("row", F.lit(0).alias("level"), "name")
    for level in count(1):
        longer = parts.where("parts > 1")
        if longer.isEmpty():
            break
        second = F.col("place") % 2 == 1
        pairs = longer.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.ceil(F.first("parts") / 2).alias("parts"), F.max(F.when(~second, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("right"))
        parts = stored(_with_names(pairs, ["left", "right"]))
        identities = identities.unionByName(parts.where("parts = 1").select("row", F.lit(level).alias("level"), "name"))
    return described.drop("keys").join(identities, "row")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``documents`` (doc_id, text), white space aside.

    One row per input row: doc_id, ``keep_id`` (the row of the group that stays), ``group_size``, ``kept``,
    ``text_sha256``. The row with the most characters stays, of several the one with the smallest doc_id
    (a null one first), of repeated rows any one. Null texts count as empty, and empty texts are equal.
    """
    named = stored(text_names(documents))
    best = F.struct((-F.col("n_chars")).alias("n_chars"), "doc_id", "row")
    shared = stored(named.groupBy("level", "name").agg(F.min(best).alias("best"), F.count("*").alias("rows")).where("rows > 1"))
    alone = F.col("rows").isNull()
    return named.join(shared, ["level", "name"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"), (alone | (F.col("row") == F.col("best.row"))).alias("kept"), "text_sha256")


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
