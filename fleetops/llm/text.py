"""Word hashes of whole text columns, computed per Arrow batch with numpy.

Operators that compare texts need every word (or word n-gram) as a 64-bit
number.  The functions here work on the UTF-8 bytes of a batch at once, so no
Python object is made per word.  Texts are taken in parts of bounded size;
the memory used is about 50 bytes per byte of such a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer single text is a part of its own.
PART_BYTES = 1 << 20

#: Texts hashed at once, however short they are.
PART_ROWS = 1 << 14

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_LETTERS = np.random.default_rng(20231).integers(1, 1 << 63, 256, dtype=np.uint64)
_CASED_LETTERS = _LETTERS.copy()
for _c in range(ord("A"), ord("Z") + 1):  # words are compared in lower case
    _LETTERS[_c] = _LETTERS[_c + 32]


def _bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for first, last in ranges:
        inside[first:last + 1] = False
    return inside


#: Words are runs without white space.
SPACED = _bytes_outside((0x20, 0x20), (0x09, 0x0D))
#: Pieces between line feeds.
LINES = _bytes_outside((0x0A, 0x0A))
#: Words are runs of digits, letters and anything beyond ASCII.
ALPHANUMERIC = _bytes_outside((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _power_size(n: int) -> int:
    return 1 << max(n.bit_length(), PART_BYTES.bit_length())


@dataclass
class Words:
    """The words of some texts: text ``i`` has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # byte where each word starts, counted from the first text
    end: np.ndarray
    text_start: np.ndarray  # byte where each text starts; one more at the end
    sums: np.ndarray  # running sums of the weighted bytes, for hashes of parts

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of longer words, and whose they are."""
        at = np.flatnonzero(self.end - self.start > size)
        start = self.start[at]
        _, down = _powers(_power_size(len(self.sums) - 1))
        return mix((self.sums[start + size] - self.sums[start]) * down[start] + np.uint64(size)), at

    def ngrams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the word k-grams and, as for words, each text's first one."""
        counts = np.maximum(np.diff(self.first) - (k - 1), 0)
        first = np.concatenate([[0], np.cumsum(counts)])
        if not first[-1]:
            return np.empty(0, np.uint64), first
        rolled = self.hashes[:len(self.hashes) - k + 1].copy()
        for j in range(1, k):
            rolled = rolled * _MULTIPLIER + self.hashes[j:len(self.hashes) - k + 1 + j]
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        return mix(rolled[at] + np.uint64(k)), first


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def parts(offsets: np.ndarray, size: int = PART_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most PART_ROWS whose texts have about ``size`` bytes together."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), rows, start + PART_ROWS)
        yield start, stop
        start = stop


def words(raw: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = SPACED, cased: bool = False) -> Words:
    """Find and hash the words of the texts ``raw[offsets[i]:offsets[i + 1]]``.

    ``cased`` tells words apart that differ in upper and lower case only.
    """
    raw, text_start = raw[offsets[0]:offsets[-1]], offsets - offsets[0]
    n = len(raw)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = alphabet[raw]
    change = inside[1:] != inside[:-1]
    # A word ends with its text even where the next text goes on at once.
    cut = text_start[(text_start > 0) & (text_start < n)]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]]) if n else cut
    start = np.flatnonzero(change & inside[1:])
    end = np.flatnonzero(change & inside[:-1])
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    up, down = _powers(_power_size(n))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_CASED_LETTERS if cased else _LETTERS)[raw] * up[:n], dtype=np.uint64, out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(hashes, np.searchsorted(start, text_start), start, end, text_start, total)
