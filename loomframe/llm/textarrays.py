"""Text columns as flat NumPy arrays: word spans and word hashes of many documents at once.

Tasks receive Arrow batches; these helpers look at the UTF-8 bytes of a whole block of documents
instead of looping over strings. A block holds about ``BLOCK_BYTES`` of text (one longer document
is a block of its own), so memory stays bounded however long a batch is. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z

#: Bytes that belong to words: all but white space, or digits, letters and everything beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        factors = np.full((2, max(n, BLOCK_BYTES + 1)), _BASE)
        factors[1] = pow(int(_BASE), -1, 1 << 64)
        factors[:, 0] = 1
        _powers, _inverses = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the n+1 offsets between them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows that hold about ``block_bytes`` together."""
    data, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, belongs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n+1 word offsets of the documents."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = belongs[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = ~inside
    finishes[0] = False
    finishes[1:] &= inside[:-1]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    touching = cuts[inside[cuts] & inside[cuts - 1]]  # words of neighbouring documents that meet
    begins[touching] = True
    finishes[touching] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``fold`` takes A-Z as a-z."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def gather(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices that read the ranges ``starts[i] .. starts[i] + lengths[i]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, document borders ignored."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out *= _BASE
        out += words[i:i + n]
    return mix(out)


class HashIndex:
    """Open-addressed table from 64-bit keys to 32-bit values, filled and read by whole arrays.

    Key 0 marks an empty place and must not be used.
    """

    def __init__(self, capacity: int) -> None:
        size = 1 << max(10, int(2 * capacity - 1).bit_length())
        self.mask = np.uint64(size - 1)
        self.keys = np.zeros(size, np.uint64)
        self.values = np.full(size, -1, np.int32)
        self.filled = 0

    def room(self) -> int:
        """How many more keys fit before searches slow down."""
        return len(self.keys) // 2 - self.filled

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys ^ (keys >> np.uint64(29))) & self.mask

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that the table doesn't hold yet."""
        self.filled += len(keys)
        places = self._places(keys)
        while len(keys):
            free = self.keys[places] == 0
            self.keys[places[free]] = keys[free]
            placed = self.keys[places] == keys
            self.values[places[placed]] = values[placed]
            keys, values, places = keys[~placed], values[~placed], (places[~placed] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where the table has none."""
        places = self._places(keys)
        found = self.keys[places]
        out = self.values[places]
        open_ = np.flatnonzero(found != keys)
        out[open_] = -1
        open_ = open_[found[open_] != 0]
        places = places[open_]
        while len(open_):
            places = (places + np.uint64(1)) & self.mask
            found = self.keys[places]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[places[hit]]
            on = ~hit & (found != 0)
            open_, places = open_[on], places[on]
        return out
