"""Benchmark decontamination: documents that repeat ten words in a row of a benchmark item."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import python_ready, stored
from loomframe.llm.textarrays import ALPHANUMERIC, blocks, span_hashes, window_hashes, word_spans
from loomframe.sources.tables import read_table

WINDOW = 10


class WindowSet:
    """Windows of benchmark words by hash, with their wording and the items they come from."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, wordings: list[str], items: list[list[str]]) -> None:
        order = np.argsort(hashes)
        self.hashes, self.sizes = hashes[order], np.unique(sizes)
        self.wordings, self.items = [wordings[i].encode() for i in order], [items[i] for i in order]
        self.maybe = np.zeros(1 << 22, bool)  # most windows of a text are ruled out here
        self.maybe[self._bits(hashes)] = True

    def _bits(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & np.uint64((1 << 22) - 1)

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
        """Word starts, word ends and document bounds of a block, and (first word, words, window) of each hit."""
        starts, ends, bounds = word_spans(data, offsets, ALPHANUMERIC)
        words, found = span_hashes(data, starts, ends), []
        last = np.repeat(bounds[1:], np.diff(bounds))  # where the word's document ends
        for size in self.sizes.tolist():
            hashes = window_hashes(words, size)
            at = np.flatnonzero(self.maybe[self._bits(hashes)])
            at = at[at + size <= last[at]]
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            same = self.hashes[place] == hashes[at]
            for i, k in zip(at[same].tolist(), place[same].tolist(), strict=True):
                wording = b" ".join(data[a:b].tobytes() for a, b in zip(starts[i:i + size], ends[i:i + size], strict=True))
                if wording.lower() == self.wordings[k]:  # bytes.lower() changes A-Z only
                    found.append((i, size, k))
        return starts, ends, bounds, found


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, words, wording, item) of every window of the items in (item, text) rows."""
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            starts, ends, bounds = word_spans(data, offsets, ALPHANUMERIC)
            hashes, out = span_hashes(data, starts, ends), []
            for row in range(len(offsets) - 1):
                a, b = bounds[row:row + 2].tolist()
                size = min(WINDOW, b - a)
                words = [data[s:e].tobytes().lower() for s, e in zip(starts[a:b], ends[a:b], strict=True)]
                for i, h in enumerate(window_hashes(hashes[a:b], size) if size else []):
                    out.append((int(h.view(np.int64)), size, b" ".join(words[i:i + size]).decode(), batch.column(0)[first + row].as_py()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.string()), strict=True)], names=["hash", "words", "wording", "item"])


def _window_sets(benchmark: DataFrame, most: int) -> Iterator[WindowSet]:
    """The benchmark's windows, in sets of about ``most`` at a time that may be broadcast."""
    python_ready(benchmark)
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    windows = stored(rows.mapInArrow(_windows, "hash long, words int, wording string, item string")
                     .groupBy("hash", "words", "wording").agg(F.sort_array(F.collect_set("item")).alias("items")))
    sets = -(-windows.count() // most)
    for i in range(sets):
        part = windows.where(F.pmod("hash", F.lit(sets)) == i).toPandas()
        if len(part):
            yield WindowSet(part["hash"].to_numpy(np.int64).view(np.uint64), part["words"].to_numpy(), part["wording"].tolist(), [list(x) for x in part["items"]])


def find_passages(documents: DataFrame, benchmark: DataFrame, most_windows: int = 1_000_000) -> DataFrame:
    """What each document (doc_id, text) repeats of the benchmark (item_id, text).

    A window is ten consecutive words of an item, or the whole of a shorter item. One row per
    document: doc_id, n_words, and ``passages``, an array of (first word, number of words, items).
    Null and empty texts have no words; an item without an id still counts as a passage, with an
    empty list of items. ``most_windows`` bounds what is broadcast at once; a larger benchmark is
    looked up in several passes, each adding to ``passages``.
    """
    spark = python_ready(documents)
    schema = "doc_id {}, text string, n_words long, passages array<struct<first:int,words:int,items:array<string>>>".format(
        documents.schema["doc_id"].dataType.simpleString())
    rows = documents.select("doc_id", F.col("text").cast("string"))
    rows = rows.selectExpr("doc_id", "text", "cast(null as long) n_words", "cast(array() as array<struct<first:int,words:int,items:array<string>>>) passages")
    passes = 0
    for windows in _window_sets(benchmark, most_windows):
        shared = spark.sparkContext.broadcast(windows)

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, passages = [], batch.column(3).to_pylist()
                for first, data, offsets in blocks(batch.column(1)):
                    _, _, bounds, found = shared.value.hits(data, offsets)
                    counts.append(np.diff(bounds))
                    for i, size, k in found:
                        row = int(np.searchsorted(bounds, i, "right")) - 1
                        passages[first + row].append({"first": i - int(bounds[row]), "words": size, "items": shared.value.items[k]})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(passages, batch.column(3).type)],
                    names=batch.schema.names)

        rows = (stored(rows) if passes else rows).mapInArrow(look_up, schema)
        passes += 1
    if not passes:  # no item has a word
        rows = rows.withColumn("n_words", F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), 1)).cast("long"))
    return rows.select("doc_id", "n_words", "passages")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, most_windows: int = 1_000_000) -> DataFrame:
    """The documents, with all their columns, that repeat no window of the benchmark."""
    spark = python_ready(documents)
    at = documents.columns.index("text")
    for windows in _window_sets(benchmark, most_windows):
        shared = spark.sparkContext.broadcast(windows)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for first, data, offsets in blocks(batch.column(at)):
                    _, _, bounds, found = shared.value.hits(data, offsets)
                    keep[first + np.searchsorted(bounds, [i for i, _, _ in found], "right") - 1] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def summarise_passages(found: DataFrame) -> DataFrame:
    """Per document: words, words within any passage, items met, a digest of their ids, and the verdict."""
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, items, digests = [], [], []
            for passages in batch.column(2).to_pylist():
                covered, ids = set(), set()
                for p in passages:
                    covered.update(range(p["first"], p["first"] + p["words"]))
                    ids.update(p["items"])
                hit.append(len(covered))
                items.append(len(ids))
                digests.append(sha256(",".join(sorted(ids)).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hit, pa.int64()), pa.array(items, pa.int64()), pa.array(digests, pa.string()), pa.array([h > 0 for h in hit], pa.bool_())],
                                             names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(summary, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages in all documents."""
    return summarise_passages(find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))
