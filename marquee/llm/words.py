"""Word boundaries and word hashes of many texts at once, over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  These six never occur inside a multi-byte UTF-8
character, so cutting bytes cuts the text at the same places.  All functions
work on one slice of an Arrow column; slices hold a bounded number of bytes,
except that a text longer than the bound makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# Bytes that separate terms: all of ASCII but its letters, and digits where they count.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
NOT_LETTERS_OR_DIGITS = NOT_LETTERS.copy()
NOT_LETTERS_OR_DIGITS[48:58] = False

# Odd multiplier of the word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
A_TO_Z_LOWER = np.arange(256, dtype=np.uint8)
A_TO_Z_LOWER[65:91] += 32


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose ``column`` holds at most ``limit`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    sizes = np.asarray(pc.fill_null(pc.binary_length(values), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offset into them (one more than rows); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a slice in order: byte positions, 64-bit hashes, and ``first[i]`` the first word of row i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def __post_init__(self) -> None:
        self.hash = self.hash_between(self.start, self.end)

    def hash_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to each end."""
        return mix((self.sums[end] - self.sums[start]) * _powers(_INVERSE, len(self.sums))[start])

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word, or of the whole word if it is shorter."""
        return self.hash_between(self.start, np.minimum(self.start + size, self.end))

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling; the longest so far is kept."""
    kept = _KEPT_POWERS.get(base, np.ones(1, np.uint64))
    while len(kept) < n:
        kept = np.concatenate([kept, kept * np.uint64(pow(base, len(kept), 1 << 64))])
        if len(kept) <= 2 * SLICE_BYTES:
            _KEPT_POWERS[base] = kept
    return kept[:n]


_KEPT_POWERS: dict[int, np.ndarray] = {}


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words of the rows that ``offsets`` cut from ``data``.

    ``breaks[b]`` tells whether byte b separates words.  With ``lower``, A-Z
    hash as a-z.  Equal words have equal hashes on every machine.
    """
    n = len(data)
    inside = np.empty(n + 1, dtype=bool)
    inside[:n] = ~breaks[data]
    inside[n] = False
    opens = inside[:n].copy()
    opens[1:] &= ~inside[:n - 1] if n else False
    closes = inside[:n] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(opens)
    end = np.flatnonzero(closes) + 1
    values = _BYTE_VALUES[A_TO_Z_LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * _powers(_BASE, n), out=sums[1:])
    return Words(start, end, np.searchsorted(start, offsets), sums)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] numbers), then the same for start[1], and so on."""
    ends = np.cumsum(count)
    return np.repeat(start - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)


def characters_before(data: np.ndarray) -> np.ndarray:
    """Code points before each byte position, one more position than bytes."""
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before


# Odd multipliers of the first, second, ... word of a shingle.
_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the first shingle of each row (one more than rows).

    A row with fewer words, but at least one, has its whole sequence as one shingle.
    """
    count = words.count
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.zeros(len(made) + 1, dtype=np.int64)
    np.cumsum(made, out=first[1:])
    at = np.repeat(words.first[:-1] - first[:-1], made) + np.arange(first[-1])
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total += padded[at + k] * _PLACES[k]
    for row in np.flatnonzero((count > 0) & (count < size)):
        own = words.hash[words.first[row]:words.first[row + 1]]
        total[first[row]] = (own * _PLACES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(total), first
