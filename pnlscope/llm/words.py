"""Words of many texts at once, as NumPy arrays over Arrow's own text buffers.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Nothing here makes a Python object per
word, and callers feed texts in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Lower-cases A to Z and turns ASCII punctuation into spaces.
LETTERS = np.where([b < 128 and not chr(b).isalnum() for b in range(256)], 0x20, LOWER).astype(np.uint8)

_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can pick a bucket."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def separators(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _SEPARATOR[data]


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offset of each text in them; null counts as empty."""
    text = text.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    if len(text) == 0 or text.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of consecutive texts.

    ``first[i]`` is the number of words before text ``i``; ``start`` and
    ``end`` are byte offsets into ``data``; ``code`` is a 64-bit hash.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and the word each starts at."""
        n = len(self.code) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = self.code[:n].copy()
        for k in range(1, size):
            total *= _WINDOW_BASE
            total += self.code[k:k + n]
        last = np.repeat(self.first[1:], self.count)[:n]
        at = np.flatnonzero(np.arange(n) + size <= last)
        return mix(total[at]), at


def split_words(text: pa.Array, table: np.ndarray | None = None) -> Words:
    """Find and hash the words of every text, after replacing each byte by its entry in ``table``."""
    data, offsets = text_bytes(text)
    if table is not None:
        data = table[data]
    inside = ~_SEPARATOR[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    start = np.flatnonzero(inside & (before | opens[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    end = np.flatnonzero(inside & (after | opens[1:])) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, first, start, end, _codes(data[inside], end - start))


def _codes(letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word; ``letters`` holds the words' bytes end to end."""
    if len(length) == 0:
        return np.zeros(0, np.uint64)
    begin = np.cumsum(length) - length
    power = np.full(int(length.max()), _WORD_BASE)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(begin, length)
    total = np.add.reduceat(_BYTE_VALUE[letters] * power[place], begin)
    return mix(total + length.astype(np.uint64))
