"""Words of a text column as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than space, tab, LF, VT, FF and CR; A-Z count
as a-z unless asked otherwise. A word's hash is a polynomial over its bytes, taken from one running
sum over the batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\f\r"
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _fold_table() -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _fold_table()
_INSIDE = ~np.isin(np.arange(256), list(SPACES))


class WordHasher:
    """Hashes words; a task keeps one, which holds the powers used so far."""

    def __init__(self, fold: bool = True) -> None:
        self.values = _VALUES.copy()
        if not fold:
            self.values[65:91] = mix64(self.values[97:123])
        self._grow(CHUNK_BYTES)

    def _grow(self, size: int) -> None:
        """Powers of an odd base, and of its inverse modulo 2**64."""
        self.powers, self.inverse = (np.full(size, f, np.uint64)
                                     for f in (_BASE, pow(_BASE, -1, 1 << 64)))
        for run in (self.powers, self.inverse):
            run[0] = 1
            np.multiply.accumulate(run, out=run)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of consecutive texts, and where each text's words begin.

        ``data`` holds the UTF-8 bytes of all texts, text i from ``offsets[i]``
        to ``offsets[i + 1]``. The second result has one entry more than there
        are texts. ``spans`` then holds the first and last byte of every word.
        """
        n = len(data)
        if n == 0:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        if n > len(self.powers):
            self._grow(1 << (n - 1).bit_length())
        word = _INSIDE[data]
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        edges = offsets[offsets < n]
        starts[edges] = word[edges]
        edges = offsets[offsets > 0] - 1
        ends[edges] = word[edges]
        first, last = self.spans = np.flatnonzero(starts), np.flatnonzero(ends)
        total = self.values[data]
        total *= self.powers[:n]
        np.cumsum(total, out=total)
        sums = total[last]
        later = first > 0
        sums[later] -= total[first[later] - 1]
        sums *= self.inverse[first]
        lengths = (last - first + 1).astype(np.uint64)
        return mix64(sums + lengths), np.searchsorted(first, offsets)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes.

    Yields (first row, row after the last, bytes, offsets into the bytes). A
    null counts as an empty text; a text longer than ``size`` is a run by itself.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, where, body = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
        high = min(n, max(high, low + 1))
        yield low, high, data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, and where each text's begin.

    A text of fewer words has one run, all of its words; a text without words
    has none. Repeats are kept.
    """
    n = len(words)
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    rolled = np.zeros(max(n - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(_BASE) + words[k: k + len(rolled)]
    text = np.repeat(np.arange(len(runs)), runs)
    at = bounds[:-1][text] + np.arange(begins[-1]) - begins[:-1][text]
    out = np.zeros(len(at), np.uint64)
    full = (counts >= width)[text]
    out[full] = rolled[at[full]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[i])
        for w in words[bounds[i]: bounds[i + 1]].tolist():
            value = (value * _BASE + w) % (1 << 64)
        out[begins[i]] = value
    return mix64(out), begins
