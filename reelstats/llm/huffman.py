"""Canonical Huffman codes of limited length for arrays of ids."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
STRIDE = 512


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol, 0 where its count is 0; least total size with at most ``most`` bits.

    Package-merge: on each level the symbols and the pairs of the level below
    are sorted by weight. Walking back from the first 2n - 2 items of the last
    level, a symbol gets a bit for each level on which it was taken.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, items = [], np.zeros(0)
    for _ in range(most):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        levels.append(place < len(weights))
        items = both[place]
    take = 2 * len(used) - 2
    for single in reversed(levels):
        symbols = int(single[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Codec:
    """Encodes and decodes ids with the canonical code of the given lengths."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        width = np.int64(1) << (MAX_BITS - self.lengths[order])
        first = np.cumsum(width) - width  # the codes, left-aligned in MAX_BITS bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbol[: width.sum()] = np.repeat(order, width)
        self.step = self.lengths[self.symbol]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, and the bit at which every ``STRIDE``-th id begins."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        size = self.lengths[ids]
        if not size.all():
            raise ValueError("an id has no code")
        ends = np.cumsum(size)
        begins = ends - size
        word, shift = begins >> 6, (begins & 63).astype(np.uint64)
        code = self.codes[ids] << np.uint64(64 - MAX_BITS)
        out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        out[word[starts]] = np.add.reduceat(code >> shift, starts)
        over = np.flatnonzero((ends - 1) >> 6 != word)
        out[word[over] + 1] += code[over] << (np.uint64(64) - shift[over])
        return out.astype(">u8").tobytes(), begins[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids; all stretches between checkpoints are decoded side by side."""
        words = np.frombuffer(bits, ">u8").astype(np.uint64)
        at = checkpoints.astype(np.int64).copy()
        out = np.zeros((STRIDE, len(at)), np.uint32)
        last = count - STRIDE * (len(at) - 1)
        for i in range(min(STRIDE, count)):
            if i == last:
                at = at[:-1]
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            window = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
            key = (window >> np.uint64(64 - MAX_BITS)).astype(np.int64)
            out[i, : len(at)] = self.symbol[key]
            at = at + self.step[key]
        return out.T.ravel()[:count]
