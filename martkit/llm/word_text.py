"""The words of many texts as one run of bytes, each word followed by one space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martkit.llm.packed import WHITE, Texts


class Words:
    """The words of a string column; white space is what ASCII calls so.  NULL has no words.

    ``owner`` holds the text number of each word and ``first`` the number of the first word
    of each text.  ``data`` holds the bytes: word ``i`` lies at ``at[i]`` and has ``size[i]``.
    """

    def __init__(self, column: pa.Array):
        texts = Texts(column)
        starts, ends = texts.spans(WHITE)
        self.n = texts.n
        self.owner = texts.owner(starts)
        self.first = np.searchsorted(self.owner, np.arange(texts.n + 1))
        self.size = ends - starts
        self.at = np.cumsum(self.size + 1) - self.size - 1
        self.data = np.full(int(self.size.sum()) + len(self.size), 32, np.uint8)
        letters = np.ones(len(self.data), bool)
        letters[self.at + self.size] = False
        self.data[letters] = texts.data[~WHITE[texts.data]]
        offsets = pa.py_buffer(np.array([0, len(self.data)]))
        self._run = Texts(pa.LargeStringArray.from_buffers(1, offsets, pa.py_buffer(self.data)))

    def hashes(self, first: np.ndarray | None = None, last: np.ndarray | None = None) -> np.ndarray:
        """The hash of each word, or of each run from word ``first`` to word ``last``."""
        if first is None:
            first = last = np.arange(len(self.at))
        return self._run.hashes(self.at[first], self.at[last] + self.size[last])

    def joined(self, kept: np.ndarray) -> pa.Array:
        """For each text its kept words, with one space between them."""
        taken = np.repeat(kept, self.size + 1)
        word = np.flatnonzero(kept)
        if len(word):
            last = word[np.r_[self.owner[word][1:] != self.owner[word][:-1], True]]
            taken[self.at[last] + self.size[last]] = False
        edge = np.r_[self.at, len(self.data)][self.first]
        offsets = np.r_[0, np.cumsum(taken)][edge].astype(np.int32)
        return pa.StringArray.from_buffers(self.n, pa.py_buffer(offsets), pa.py_buffer(self.data[taken]))


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])
