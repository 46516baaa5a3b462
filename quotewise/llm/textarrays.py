"""Text columns as byte arrays, and hashes over them, for vectorised tasks.

An Arrow text column already is one run of UTF-8 bytes plus offsets. The
helpers here cut such a column into slices of bounded size (whole documents
only) and hash words or spans of bytes without a Python loop per word.

Hashes are 64 bits: a polynomial in an odd base over random byte codes,
kept as prefix sums so that any span costs two lookups, then mixed.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240130).integers(1, 1 << 63, 256, dtype=np.uint64)
_SHINGLE = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

#: Folds A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to words when white space separates them.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes that belong to words of letters, digits and non-ASCII text.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer slice comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                p = np.full(size, base, np.uint64)
                p[0] = 1
                setattr(self, name, np.cumprod(p, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


class SpanHash:
    """Hashes of any byte spans of one slice."""

    def __init__(self, data: np.ndarray, fold: np.ndarray | None = None) -> None:
        codes = _CODES if fold is None else _CODES[fold]
        up, self.down = _POWERS.reach(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per span ``[start, end)``; equal bytes, equal hash."""
        raw = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(_BASE))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its ``n + 1`` offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system. A Python worker lives on after its
    task, and would otherwise hold the most it ever needed."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for runs of whole texts of at
    most ``most`` bytes together; a longer text is a slice of its own."""
    data, offsets = text_buffer(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    give_back_memory()


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, first word of each text)`` of maximal runs of word
    bytes; no word crosses two texts. The last array has ``n + 1`` entries."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    starts[cuts] |= inside[cuts]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[cuts[cuts > 0]] |= inside[cuts[cuts > 0] - 1]
    start, end = np.flatnonzero(starts[: len(data)]), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z folded, and the first word of each text."""
    start, end, first = word_spans(data, offsets, is_word)
    return SpanHash(data, LOWER).of(start, end), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside a text, and the first
    shingle of each text. A text with fewer words, but not none, has one
    shingle of all its words."""
    counts = np.diff(first)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(each)])
    total = int(begin[-1])
    owner = np.repeat(np.arange(len(counts)), each)
    at = first[:-1][owner] + np.arange(total) - begin[:-1][owner]
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for j in range(size):
        runs += words[j : j + len(runs)] * _SHINGLE[j]
    out = np.zeros(total, np.uint64)
    whole = counts[owner] >= size
    out[whole] = runs[at[whole]] + np.uint64(size)
    few = np.flatnonzero(~whole)
    for j in range(size - 1):
        few = few[counts[owner[few]] > j]
        out[few] += words[at[few] + j] * _SHINGLE[j] + np.uint64(1)
    return mix(out), begin
