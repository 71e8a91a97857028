"""Byte-level BPE: token ids of whole texts from a vocabulary of ranks, and back to bytes.

A block of texts is cut into pieces (words with their leading space, numbers, runs of signs, white
space) by comparing neighbouring characters' classes. Every new piece is encoded once and kept in a
table; pieces of similar length are merged together as rows of a padded matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import python_ready
from loomframe.llm.textarrays import HashIndex, blocks, gather, mix, span_hashes
from loomframe.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_PIECE = 256  # bytes; longer pieces are merged one by one with a heap
KEPT_PIECES = 1 << 20  # pieces a task keeps encoded before it starts afresh

OTHER, LETTER, NUMBER, SPACE = range(4)
_WHITE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    first = [unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)]
    out = np.array([{"L": LETTER, "N": NUMBER}.get(c, OTHER) for c in first], np.uint8)
    out[_WHITE] = SPACE
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def piece_starts(text: str, firsts: np.ndarray) -> np.ndarray:
    """Character positions where pieces begin; ``firsts`` are the documents' first characters.

    A piece is a run of letters, of digits, or of other signs, each with one space before it if
    there is one; or an English contraction; or white space, of which the last character before a
    visible one stands apart.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    kind = _classes()[codes]
    new_text = np.zeros(n + 1, bool)
    new_text[firsts[firsts < n]] = new_text[0] = new_text[n] = True
    run = new_text[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    white = kind == SPACE
    starts = run.copy()
    joins = (codes[:-1] == 32) & ~white[1:] & ~new_text[1:n]  # a space and the sign after it
    starts[1:][joins] = False
    starts[:-1] |= white[:-1] & ~white[1:] & ~new_text[1:n]
    quotes = np.flatnonzero((codes[:-1] == 39) & starts[:-1] & (kind[1:] == LETTER) & ~new_text[1:n])
    if len(quotes):
        padded = np.concatenate((codes, [0, 0]))
        inner = np.concatenate((run | (kind != LETTER), [True, True]))  # True where a run of letters doesn't go on
        a, b = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(a, [ord(c) for c in "stmd"])
        long = ~inner[quotes + 2] & np.isin(a * 256 + b, [ord(x) * 256 + ord(y) for x, y in ("re", "ve", "ll")])
        for at, size in ((quotes[short], 2), (quotes[long], 3)):
            starts[at + 1] = False
            after = at + size
            starts[after[~inner[after]]] = True
    return np.flatnonzero(starts)


class ByteBPE:
    """Encoder and decoder for one vocabulary of byte sequences ranked from 0."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32 | right) + 1] = rank
        self.pairs = HashIndex(2 * len(pairs))
        keys = mix(np.fromiter(pairs, np.uint64, len(pairs)))
        self.pairs.add(keys, np.fromiter(pairs.values(), np.int32, len(pairs)))
        tokens = sorted(ranks.items(), key=lambda x: x[1])
        self.bytes = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[r for _, r in tokens]] = [len(t) for t, _ in tokens]
        self.places = np.cumsum(self.lengths) - self.lengths
        self._forget()

    def _forget(self) -> None:
        """Start the table of encoded pieces with the vocabulary itself: such a piece is one token."""
        self.known = HashIndex(KEPT_PIECES)
        self.ids = np.flatnonzero(self.lengths).astype(np.int32)
        self.first, self.count = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)
        ends = self.places[self.ids] + self.lengths[self.ids]
        self.known.add(self._keys(self.bytes, self.places[self.ids], ends), np.arange(len(self.ids), dtype=np.int32))

    @staticmethod
    def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(data, starts, ends, fold=False) | np.uint64(1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, a large number where the pair doesn't merge."""
        keys = mix((left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)) + np.uint64(1))
        found = self.pairs.find(keys.ravel()).reshape(keys.shape)
        return np.where(found < 0, np.iinfo(np.int32).max, found)

    def _merge_matrix(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge padded rows of byte tokens until no pair of any row is in the vocabulary."""
        none, active = np.iinfo(np.int32).max, np.arange(len(tokens))
        columns = np.arange(tokens.shape[1] - 1)
        work, left = tokens.copy(), sizes.copy()
        ranks = self._rank(work[:, :-1], work[:, 1:])
        ranks[columns >= left[:, None] - 1] = none
        while len(active):
            at = ranks.argmin(1)  # the leftmost of the smallest
            rows = np.arange(len(at))
            best = ranks[rows, at]
            done = best == none
            if done.any():
                tokens[active[done]], sizes[active[done]] = work[done], left[done]
                work, left, ranks, active, at, best = (x[~done] for x in (work, left, ranks, active, at, best))
                rows = np.arange(len(at))
                if not len(active):
                    break
            work[rows, at] = best
            later = columns > at[:, None]  # what stands after the merged pair moves up by one
            work[:, 1:-1] = np.where(later[:, 1:], work[:, 2:], work[:, 1:-1])
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = none
            left -= 1
            for side in (at - 1, at):
                some = np.flatnonzero((side >= 0) & (side < left - 1))
                ranks[some, side[some]] = self._rank(work[some, side[some]], work[some, side[some] + 1])
            ended = np.flatnonzero(at >= left - 1)
            ranks[ended, np.minimum(at[ended], ranks.shape[1] - 1)] = none
        return tokens, sizes

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, in n log n steps."""
        parts = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n, spans = len(parts), list(range(1, len(parts) + 1))
        before, alive = list(range(-1, n - 1)), [True] * n

        def rank(i: int) -> int | None:
            j = spans[i]
            return self.ranks.get(piece[i:spans[j]]) if j < n else None

        heap = [(r, i, i + 1, spans[i + 1]) for i in range(n - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, j, end = heapq.heappop(heap)
            if not (alive[i] and spans[i] == j and j < n and alive[j] and spans[j] == end):
                continue
            parts[i], spans[i], alive[j] = merged, end, False
            if end < n:
                before[end] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, (r, k, spans[k], spans[spans[k]]))
        return [p for p, a in zip(parts, alive, strict=True) if a]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Encode pieces that the table doesn't hold and add them."""
        sizes = ends - starts
        order = np.argsort(sizes, kind="stable")
        starts, ends, keys, sizes = starts[order], ends[order], keys[order], sizes[order]
        ids, counts, low = [self.ids], [], 0
        while low < len(sizes) and sizes[low] <= LONG_PIECE:
            width = int(sizes[low]) + 2  # one bucket: lengths that differ by up to two, 4096 rows at most
            high = min(int(np.searchsorted(sizes, width, "right")), low + 4096)
            size = sizes[low:high]
            tokens = np.zeros((high - low, max(2, int(size[-1]))), np.int32)
            filled = np.arange(tokens.shape[1]) < size[:, None]
            tokens[filled] = self.of_byte[data[gather(size, starts[low:high])]]
            tokens, size = self._merge_matrix(tokens, size.copy())
            ids.append(tokens[np.arange(tokens.shape[1]) < size[:, None]])
            counts.append(size)
            low = high
        for a, b in zip(starts[low:].tolist(), ends[low:].tolist(), strict=True):
            ids.append(np.array(self._merge_long(data[a:b].tobytes()), np.int32))
            counts.append(np.array([len(ids[-1])]))
        self.known.add(keys, np.arange(len(self.first), len(self.first) + len(keys), dtype=np.int32))
        self.ids = np.concatenate(ids)
        self.count = np.concatenate([self.count, *counts])
        self.first = np.cumsum(self.count) - self.count

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block of texts, and the n+1 token offsets of the texts."""
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        begins = piece_starts(data.tobytes().decode("utf-8"), np.searchsorted(leads, offsets[:-1]))
        starts = leads[begins]
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = self._keys(data, starts, ends)
        found = self.known.find(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            fresh, which = np.unique(keys[missing], return_index=True)
            if len(fresh) > self.known.room():
                self._forget()
                missing = np.arange(len(keys))
                missing = missing[self.known.find(keys) < 0]
                fresh, which = np.unique(keys[missing], return_index=True)
                if len(fresh) > self.known.room():
                    self.known = _larger(self.known, len(fresh))
            at = missing[which]
            self._learn(data, starts[at], ends[at], fresh)
            found = self.known.find(keys)
        counts = self.count[found]
        tokens = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[gather(counts, self.first[found])], tokens[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a run of token ids stands for."""
        return self.bytes[gather(self.lengths[ids], self.places[ids])]


def _larger(index: HashIndex, more: int) -> HashIndex:
    """A table with room for ``more`` keys besides those of ``index``."""
    out, full = HashIndex(2 * (index.filled + more)), index.keys != 0
    out.add(index.keys[full], index.values[full])
    return out


_latest: list = [None, None]


def coder(shared: Broadcast) -> ByteBPE:
    """This worker's coder for a broadcast vocabulary; it keeps its table between tasks."""
    if _latest[0] is not shared.value:
        _latest[:] = shared.value, ByteBPE(shared.value)
    return _latest[1]


def share_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary to all executors; by default the multilingual one in ``TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def encode_texts(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, ids, n_tokens, restored) of every document: the token ids of its whole text, none for a
    null or empty one, and whether decoding them gives the text's bytes again."""
    ranks = share_ranks(python_ready(documents), ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                ids, bounds = coder(ranks).encode(data, offsets)
                sizes = np.concatenate(([0], np.cumsum(coder(ranks).lengths[ids])))[bounds]
                decoded = coder(ranks).decode(ids)
                restored = [np.array_equal(data[a:b], decoded[c:d]) for a, b, c, d in zip(offsets[:-1], offsets[1:], sizes[:-1], sizes[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(offsets) - 1), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(np.diff(bounds), pa.int64()), pa.array(restored, pa.bool_())], names=["doc_id", "ids", "n_tokens", "restored"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_tokens long, restored boolean")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""
    ranks = share_ranks(python_ready(encoded), ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [coder(ranks).decode(np.array(ids or [], np.int64)).tobytes().decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def _digits(size: int) -> np.ndarray:
    """The decimal digits of 0 .. size-1 and a comma, padded with zero bytes to one width."""
    return np.array([f"{i}," for i in range(size)], "S").view(np.uint8).reshape(size, -1)


def round_trip(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    One row per document: doc_id, n_tokens, a digest of the ids written in decimal with commas, and
    a digest of the decoded bytes, which equals that of the text.
    """
    ranks = share_ranks(python_ready(documents), ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(ranks)
        written = _digits(len(bpe.lengths))
        for batch in batches:
            out: list[list] = [[], [], []]
            for _, data, offsets in blocks(batch.column(1)):
                ids, bounds = bpe.encode(data, offsets)
                text = written[ids]
                widths = np.concatenate(([0], np.cumsum((text != 0).sum(1))))[bounds]
                text = text[text != 0]
                sizes = np.concatenate(([0], np.cumsum(bpe.lengths[ids])))[bounds]
                decoded = bpe.decode(ids)
                out[0].append(np.diff(bounds))
                out[1] += [sha256(text[a:max(a, b - 1)]).hexdigest() for a, b in zip(widths[:-1], widths[1:], strict=True)]
                out[2] += [sha256(decoded[a:b]).hexdigest() for a, b in zip(sizes[:-1], sizes[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(out[0]) if out[0] else [], pa.int64()), pa.array(out[1], pa.string()), pa.array(out[2], pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded with the multilingual vocabulary and decoded again."""
    return round_trip(read_table(spark, data_dir, "documents"))
