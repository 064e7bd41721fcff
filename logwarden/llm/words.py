"""Words of Arrow text columns as numpy arrays: one pass over the bytes of many documents at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words are known by a 64-bit hash, which costs a few array operations a byte instead of one
Python object a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=U64) | U64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {base: np.ones(1, U64) for base in (_BASE, _BASE_INVERSE)}


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well spread 64-bit values, the same for the same input and seed everywhere."""
    x = x + U64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) & (2**64 - 1))
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate([known, known * U64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:count]


@dataclass
class Words:
    """The words of some documents, in order."""

    data: np.ndarray  # all bytes
    bounds: np.ndarray  # where each document starts, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte behind each word
    first: np.ndarray  # each document's first word, and the number of all words
    sums: np.ndarray  # weighted byte codes before each byte, for hashes of any span

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from starts to ends; equal spans have equal hashes."""
        back = _powers_of(_BASE_INVERSE, len(self.data) + 1)
        return mixed((self.sums[ends] - self.sums[starts]) * back[starts])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row behind the last, bytes, bounds of the rows in them); null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """The words of the documents that lie in data at bounds; lower makes A-Z equal to a-z."""
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word also starts and ends where its document does.
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), sums)


def window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of `size` words that lies in one document."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    total = np.zeros(count, U64)
    for k in range(size):
        total = total * U64(_BASE) + hashes[k : k + count]
    # Runs that start among the last size - 1 words of a document reach into the next one.
    room = np.repeat(words.first[1:], words.counts)[:count] - np.arange(count)
    whole = np.flatnonzero(room >= size)
    return whole, mixed(total[whole])


def joined(words: Words, keep: np.ndarray) -> list[memoryview]:
    """Each document's kept words with one space between them."""
    lengths = np.where(keep, words.ends - words.starts + 1, 0)
    sizes = np.concatenate([[0], np.cumsum(lengths)])
    # Each kept word with the byte behind it, which becomes the space; the last one's is cut off.
    at = np.repeat(words.starts - sizes[:-1], lengths) + np.arange(sizes[-1])
    text = np.append(words.data, 0)[at].astype(np.uint8)
    text[sizes[1:][keep] - 1] = 32
    bounds = sizes[words.first].tolist()
    text = memoryview(text.tobytes())
    return [text[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
