"""Token ids of texts from a tokenizer whose words don't depend on each other.

The vocabulary drops white space and never joins what stands on either side of
it, so a text's ids are those of its words in a row. Each distinct word is
encoded once and remembered, by its hash, for as long as the Python process
lives; all else is array work.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np
from tokenizers import Tokenizer

from reelstats.llm.words import WordHasher

MAX_WORDS = 3_000_000


class WordEncoder:
    """Encodes texts, remembering up to ``MAX_WORDS`` words."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.hasher = WordHasher(fold=False)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes in order, and each one's place in ``first``
        self.place = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    @classmethod
    def shared(cls, path: str) -> "WordEncoder":
        """The process's encoder for a tokenizer file.

        Each task brings its own copy of this module, so what is remembered is
        held by a module that the process's tasks have in common.
        """
        held = sys.modules.setdefault("remembered_words", types.ModuleType("remembered_words"))
        if not hasattr(held, path):
            setattr(held, path, cls(path))
        return getattr(held, path)

    def _learn(self, words: list[str]) -> None:
        """Encode words together, a space between them, and tell them apart by their offsets."""
        ids, counts = [np.zeros(0, np.uint32)], []
        for k in range(0, len(words), 1000):
            some = words[k: k + 1000]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in some])
            starts = np.array([o[0] for o in found.offsets], np.int64)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.diff(np.searchsorted(starts, begins)))
        self.ids = np.concatenate([self.ids, *ids])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(counts))])

    def _entries(self, data: np.ndarray, distinct: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Places of distinct word hashes, the first of each being word ``where`` of the data."""
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct)
        if len(self.known) and len(self.known) + len(new) > MAX_WORDS:
            self._forget()
            return self._entries(data, distinct, where)
        if len(new):
            firsts, lasts = (x[where[new]].tolist() for x in self.hasher.spans)
            raw, place = data.tobytes(), len(self.first) - 1 + np.arange(len(new))
            self._learn([raw[a:b + 1].decode() for a, b in zip(firsts, lasts, strict=True)])
            self.known = np.insert(self.known, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], place)
        return self.place[np.searchsorted(self.known, distinct)]

    def _flat(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at the given places in a row, and where each word's ids begin."""
        size = self.first[entry + 1] - self.first[entry]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.first[entry] - ends[:-1], size)], ends

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and where each text's ids begin."""
        hashes, bounds = self.hasher(data, offsets)
        distinct, where, code = np.unique(hashes, return_index=True, return_inverse=True)
        ids, ends = self._flat(self._entries(data, distinct, where)[code])
        return ids, ends[bounds]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How often each id occurs in the texts."""
        distinct, where, times = np.unique(self.hasher(data, offsets)[0], return_index=True, return_counts=True)
        ids, ends = self._flat(self._entries(data, distinct, where))
        return np.bincount(ids, np.repeat(times, np.diff(ends))).astype(np.int64)
