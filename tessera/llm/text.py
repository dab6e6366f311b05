"""Array helpers for texts inside Spark tasks.

Texts arrive as Arrow batches. The helpers join a batch's texts into one
byte array and work on all of them at once with numpy: byte classes, runs of
word bytes, and 64-bit hashes of any stretch of bytes from one prefix sum.
Batches are cut into pieces of about ``PIECE_BYTES``, so the memory of a task
follows its longest single text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(pattern: bytes | range | list[int]) -> np.ndarray:
    """A 256-entry table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(pattern)] = True
    return table


#: Blank, tab, newline, vertical tab, form feed, carriage return.
WHITE = byte_class([0x20, *range(0x09, 0x0E)])
#: What words are made of once A-Z are lower-cased: digits, letters and all beyond ASCII.
WORD = byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and everything else unchanged."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ODD, np.uint64)
    down = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Hasher:
    """Hashes of stretches of ``data``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        size = 1 << max(16, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Raw hashes of ``data[start:end]`` for arrays of starts and ends."""
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def windows(self, width: int) -> np.ndarray:
        """Raw hashes of every stretch of ``width`` bytes, by its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self._sums[width:] - self._sums[:n]) * self._down[:n]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text, or one longer text."""
    texts = batch.column(batch.schema.get_field_index(column))
    lengths = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


class Joined:
    """Texts joined by newline bytes: ``data``, and where each text starts and ends in it."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.lengths = lengths

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The text that holds each byte position (a newline after a text counts as its own)."""
        return np.searchsorted(self.ends, at)

    def per_text(self, owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Counts, or sums of whole-number weights, for each text."""
        return np.bincount(owners, weights, minlength=len(self.ends)).astype(np.int64)


def word_grams(word: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the places where they start.

    ``word`` holds word hashes in order, ``text`` the text of each.
    """
    if len(word) < n:
        return word[:0], np.zeros(0, np.int64)
    last = len(word) - n + 1
    out = np.full(last, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(_ODD) + word[i : i + last]
    at = np.flatnonzero(text[n - 1 :] == text[:last])
    return mix(out[at]), at
