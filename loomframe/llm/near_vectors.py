"""Near-duplicate embeddings: randomly rotated binary codes choose the pairs whose cosine is computed exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.grouping import Near, block_pairs, components, connected, groups, loose_clusters
from loomframe.llm.storage import python_ready, stored
from loomframe.llm.textarrays import mix, text_bytes
from loomframe.sources.tables import read_table

CODE_ROTATIONS = 4  # a stored code has this many bits for each dimension (see dimensions)
DEVIATIONS = 4.0  # half width of the estimates' confidence bounds
MISSED = 1e-3  # share of pairs at the threshold that may meet in no bucket


@lru_cache(8)
def _rotation(size: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of vectors with ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng([size, number]).normal(size=(size, size)))[0]


def banding(count: int, cosine: float) -> tuple[int, int]:
    """Bits in a bucket's key and number of keys for each of ``count`` vectors.

    Keys are long enough that unrelated vectors seldom meet, and as many as it takes for a pair at
    the threshold to meet with probability 1 - ``MISSED``.
    """
    bits = min(60, int(np.log2(max(count, 2))) + 5)
    agree = (1 - np.arccos(cosine) / np.pi) ** bits
    return bits, int(np.ceil(np.log(MISSED) / np.log1p(-agree)))


def encode_vectors(vectors: np.ndarray) -> np.ndarray:
    """A row of bytes for each unit vector: itself, the signs of its rotated forms, and the factor that
    turns products with those signs into unbiased estimates of inner products."""
    signs = np.hstack([vectors @ _rotation(vectors.shape[1], i) for i in range(CODE_ROTATIONS)])
    factor = np.abs(signs).sum(1, keepdims=True) / (CODE_ROTATIONS * np.sqrt(vectors.shape[1]))
    parts = [np.ascontiguousarray(vectors).view(np.uint8), factor.view(np.uint8), np.packbits(signs > 0, axis=1)]
    return np.hstack([p.reshape(len(vectors), -1) for p in parts])


def dimensions(width: int) -> int:
    """Dimensions of the vector in a sketch of ``width`` bytes: 8 for each number, half a byte of signs, 8 for the factor."""
    return (width - 8) * 2 // 17


def _nearby(cosine: float) -> type:
    """Comparison of a bucket's sketches: an angle of half the threshold's makes a vector close, and one
    and a half times the threshold's makes it near, so that what a close vector links to is near. Pivots
    are near up to twice the threshold's: each may be half of it away from one of two linked vectors."""
    limit = np.arccos(cosine)

    def compare(sketches: np.ndarray, among_pivots: bool = False) -> Near:
        widest = (2 if among_pivots else 1.5) * limit + 1e-9
        size = dimensions(sketches.shape[1])
        exact = np.ascontiguousarray(sketches[:, :8 * size]).view(float)
        factor = np.ascontiguousarray(sketches[:, 8 * size:8 * size + 8]).view(float)[:, 0]
        signs = np.unpackbits(sketches[:, 8 * size + 8:], axis=1, count=CODE_ROTATIONS * size).astype(np.float32) * 2 - 1
        bound = DEVIATIONS * np.sqrt(np.maximum(1 - factor**2, 0) / max(1, CODE_ROTATIONS * (size - 1))) / factor

        def near(i: int) -> tuple[np.ndarray, np.ndarray]:
            query = np.hstack([exact[i] @ _rotation(size, r) for r in range(CODE_ROTATIONS)])
            estimate = signs @ query / (CODE_ROTATIONS * np.sqrt(size)) / factor
            found = np.flatnonzero(estimate + bound >= np.cos(min(widest, np.pi)))
            angle = np.full(len(exact), np.pi)
            angle[found] = np.arccos(np.clip(exact[found] @ exact[i], -1, 1))
            return angle <= widest, np.arange(len(exact)) == i if among_pivots else angle <= 0.5 * limit

        return near

    return compare


def _usable(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, unit vectors) for each length of vector, without null, zero and non-finite ones."""
    rows = [(i, np.array(v, float)) for i, v in enumerate(column.to_pylist()) if v and None not in v]
    for size in {len(v) for _, v in rows}:
        at = np.array([i for i, v in rows if len(v) == size])
        values = np.array([v for _, v in rows if len(v) == size])
        with np.errstate(all="ignore"):
            values = values / np.abs(values).max(1, keepdims=True)
            values = values / np.sqrt((values * values).sum(1, keepdims=True))
        good = np.isfinite(values).all(1)
        if good.any():
            yield at[good], values[good]


def near_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings`` (vec_id, embedding).

    Rows link if their cosine is at least ``cosine``; equal vectors are treated as one from the start.
    Vectors that are null, empty, zero or hold a null or non-finite number link with nothing, and
    vectors of different lengths don't link. ``component_id`` is the smallest vec_id that links reach.
    """
    python_ready(embeddings)
    kind = embeddings.schema["vec_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches = np.zeros(batch.num_rows, np.int64), np.full(batch.num_rows, None, object)
            used = np.zeros(batch.num_rows, bool)
            for rows, vectors in _usable(batch.column(1)):
                words = (vectors + 0.0).view(np.uint64)
                hashes = mix((mix(words + np.arange(words.shape[1], dtype=np.uint64))).sum(1, dtype=np.uint64) + np.uint64(words.shape[1]))
                nodes[rows], used[rows] = hashes.view(np.int64), True
                sketches[rows] = [x.tobytes() for x in encode_vectors(vectors)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, mask=~used), pa.array(sketches, pa.binary())], names=["vec_id", "node", "sketch"])

    rows = stored(embeddings.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(sketch, f"vec_id {kind}, node long, sketch binary"))
    sketches = stored(rows.where("node is not null").groupBy("node").agg(F.first("sketch").alias("sketch"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest")))
    bits, bands = banding(sketches.count(), cosine)

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for width in np.unique(np.diff(offsets)):
                at = np.flatnonzero(np.diff(offsets) == width)
                size = dimensions(int(width))
                vectors = np.stack([data[offsets[i]:offsets[i] + 8 * size].view(float) for i in at])
                turns = -(-bits * bands // size)
                signs = np.hstack([vectors @ _rotation(size, CODE_ROTATIONS + i) for i in range(turns)])[:, :bits * bands] > 0
                keys = signs.reshape(len(at), bands, bits) @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))
                keys = mix(keys + mix(np.arange(bands, dtype=np.uint64) * np.uint64(65537) + np.uint64(size)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), batch.column(0).take(pa.array(np.repeat(at, bands)))], names=["bucket", "node"])

    members = stored(sketches.select("node", "sketch").mapInArrow(bucket, "bucket long, node long"))
    loose = loose_clusters(members, sketches.select("node", "sketch"), _nearby(cosine))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, nodes, data, _, (copies, block) in groups(batches, 3):
            vectors = data.reshape(len(nodes), -1).view(float)
            linked = vectors @ vectors.T >= cosine
            np.fill_diagonal(linked, False)
            counted = linked if key[1] == key[2] else linked & (block[:, None] != block)  # pairs of one block have a cell of their own
            links = counted @ copies
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[connected(linked)]), pa.array(links.astype(np.int64))], names=["node", "root", "links"])

    vector = F.expr("substring(sketch, 1, 8 * ((length(sketch) - 8) * 2 div 17))")
    clustered = stored(loose.join(sketches, "node").select("cluster", "node", vector.alias("payload"), "copies"))
    cells = stored(block_pairs(clustered).mapInArrow(confirm, "node long, root long, links long"))
    links = cells.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(cells.where("node <> root").select("node", "root"))
    nodes = stored(sketches.drop("sketch").join(links, "node", "left").join(joined, "node", "left").withColumn("cluster", F.coalesce("cluster", "node")))
    first = nodes.groupBy("cluster").agg(F.min("smallest").alias("component_id"))
    found = nodes.join(first, "cluster").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = stored(found.where("n_links > 0"))
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("sketch").join(linked, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
