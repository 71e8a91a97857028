"""Near-duplicate documents: HyperMinHash sketches find candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.grouping import Near, block_pairs, components, connected, groups, loose_clusters
from loomframe.llm.storage import python_ready, stored
from loomframe.llm.textarrays import NOT_SPACE, blocks, mix, span_hashes, window_hashes, word_spans
from loomframe.sources.tables import read_table

#: Two sets of similarity 0.8 share no band with probability (1 - 0.8 ** 6) ** 36, about 2 in 100,000.
BAND_ROWS, BANDS = 6, 36
REGISTERS = BAND_ROWS * BANDS
MANTISSA_BITS = 10
COLLISION = 1 / (3 << MANTISSA_BITS)  # two unrelated minima agree in leading zeros and mantissa
FILTER_BITS = 26  # size of the filter that picks out documents to read again

_draw = np.random.default_rng(41)
_FACTORS = _draw.integers(0, 2**31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted hashes of each document's distinct runs of ``words`` words (A-Z as a-z, split at white
    space); a shorter text is one run, one without words has none."""
    starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
    hashes = span_hashes(data, starts, ends)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        out.append(np.unique(window_hashes(hashes[a:b], min(words, b - a))) if b > a else hashes[:0])
    return out


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have the same."""
    total = shingles.sum(dtype=np.uint64, keepdims=True) * np.uint64(0x9E3779B97F4A7C15) ^ np.bitwise_xor.reduce(shingles, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers: leading zeros and next bits of the least value under each hash function."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, (low[None, i:i + 2048] * _FACTORS + _SHIFTS).min(1), out=least)
    length = np.frexp(least.astype(float))[1].astype(np.uint64)  # bits up to the leading one
    mantissa = (least.astype(np.uint64) << (np.uint64(MANTISSA_BITS + 1)) >> np.maximum(length, 1)) & np.uint64((1 << MANTISSA_BITS) - 1)
    return ((np.uint64(32) - length) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def _alike(sketches: np.ndarray, among_pivots: bool = False) -> Near:
    """Items near a pivot by estimated similarity: 0.9 makes an item close, 0.55 near.

    Pivots are near from 0.45: those of two linked items, each close to its pivot, may have 0.6 in common.
    """
    matrix = sketches.view(np.uint16)

    def near(i: int) -> tuple[np.ndarray, np.ndarray]:
        share = ((matrix == matrix[i]).mean(1) - COLLISION) / (1 - COLLISION)
        return share >= (0.45 if among_pivots else 0.55), np.arange(len(matrix)) == i if among_pivots else share >= 0.9

    return near


def linked_sets(data: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets (sorted 64-bit hashes, one after another) have 100 * both >= percent * either."""
    sizes, n = np.diff(offsets) // 8, len(offsets) - 1
    values = data.view(np.uint64)
    rows = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    column = np.cumsum(fresh) - 1
    shared = (np.bincount(column) > 1)[column] if len(column) else fresh
    rows, column = rows[shared], np.cumsum(fresh[shared]) - 1
    both = np.zeros((n, n))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        has = np.zeros((n, 4096), np.float32)
        has[rows[a:b], column[a:b] - first] = 1
        both += has @ has.T
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _membership(nodes: DataFrame) -> np.ndarray:
    """A filter of fixed size, one bit for each place, that is set at the place of every node in ``nodes``."""
    place = F.shiftrightunsigned(F.col("node"), 64 - FILTER_BITS)
    words = nodes.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(node, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS >> 6, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def _maybe_among(nodes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """True for every node in the filter ``members``, and for a few others."""
    places = nodes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (members[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document (doc_id, text) under links of at least ``percent`` similarity.

    Similarity is the Jaccard index of the sets of runs of ``words`` words. One row per input row:
    doc_id, text_hash (of the exact text), n_shingles, and ``component``, which equals for documents
    that links connect and is null for those without words, which link with nothing. Texts with the
    same set are treated as one from the start, however many there are.
    """
    spark = python_ready(documents)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                n = len(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), batch.column(2).slice(first, n), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["doc_id", "text_hash", "n_shingles", "node", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    sketched = stored(texts.mapInArrow(sketch, f"doc_id {kind}, text_hash long, n_shingles long, node long, sketch binary"))
    sketches = stored(sketched.where("node is not null").groupBy("node").agg(F.first("sketch").alias("sketch")))
    members = sketches.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS))))).alias("bucket"))
    loose = loose_clusters(members, sketches, _alike)
    wanted = spark.sparkContext.broadcast(_membership(loose))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                sets = [s for s in shingle_sets(data, offsets, words) if len(s)]
                nodes = np.array([set_id(s) for s in sets], np.int64)
                among = _maybe_among(nodes, wanted.value)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[among]), pa.array([s.tobytes() for s, a in zip(sets, among, strict=True) if a], pa.binary())], names=["node", "payload"])

    sets = texts.select("text").mapInArrow(full_sets, "node long, payload binary").groupBy("node").agg(F.first("payload").alias("payload"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, data, offsets, _ in groups(batches, 3):
            roots = connected(linked_sets(data, offsets, percent))
            told = roots != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[told]), pa.array(nodes[roots[told]])], names=["node", "root"])

    clustered = stored(loose.join(sets, "node").select("cluster", "node", "payload"))
    linked = components(block_pairs(clustered).mapInArrow(confirm, "node long, root long"))
    return sketched.drop("sketch").join(linked, "node", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("cluster", "node").alias("component"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, less all but one of each component.

    The one with the smallest doc_id stays; of repeated rows of it, one. Documents without words stay.
    """
    found = stored(near_duplicates(documents, words, percent).where("component is not null"))
    row = F.struct("doc_id", "text_hash")
    shared = stored(found.groupBy("component").agg(F.min(row).alias("kept"), F.count("*").alias("rows")).where("rows > 1"))
    extra = found.join(shared, "component").select("doc_id", "text_hash", (row == F.col("kept")).alias("stays"))
    listed = stored(extra.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.first("stays").alias("__stays"), F.count("*").alias("__rows"))
                    .where("not __stays or __rows > 1"))

    def same(rows: DataFrame) -> Column:
        return rows["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(rows["text"].cast("string")) == F.col("__hash"))

    clear, suspect = _divide(documents, listed)
    once = clear.unionByName(suspect.join(listed, same(suspect), "left_anti"))
    repeated = listed.where("__stays")
    if repeated.isEmpty():
        return once
    return once.unionByName(suspect.join(repeated, same(suspect), "left_semi").dropDuplicates(["doc_id", "text"]))


def _divide(documents: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that are surely not in ``listed``, and the others: only those need a join, which
    would send their texts over the network."""
    wanted = documents.sparkSession.sparkContext.broadcast(_membership(listed.select(F.xxhash64("__id", "__hash").alias("node"))))
    keyed = documents.select("*", F.xxhash64("doc_id", F.xxhash64(F.col("text").cast("string"))).alias("__key"))

    def part(inside: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                among = _maybe_among(batch.column(batch.num_columns - 1).to_numpy(), wanted.value)
                rows = pa.RecordBatch.from_arrays(batch.columns[:-1], schema=pa.schema(list(batch.schema)[:-1]))
                yield rows.filter(pa.array(among == inside))

        return keyed.mapInArrow(pick, documents.schema)

    return part(False), part(True)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by pairs of neighbouring words."""
    found = stored(near_duplicates(read_table(spark, data_dir, "documents"), words=2))
    first = stored(found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1"))
    return found.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("smallest", "doc_id")).alias("kept"))
