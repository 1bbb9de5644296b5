"""Words, lines and their hashes for many texts at once.

An Arrow string column is one run of UTF-8 bytes with offsets.  These helpers work on
those bytes with numpy and never make a Python string for a word.  Hashes have 64 bits
and depend on the bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text handled at a time; a longer text is handled alone.
PIECE_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)


def byte_set(characters: str | bytes) -> np.ndarray:
    """A table that is True for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode() if isinstance(characters, str) else characters)] = True
    return table


WHITE = byte_set(b" \t\n\x0b\x0c\r")
NEWLINE = byte_set("\n")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@cache
def _byte_values() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64)


_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below n."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)
    return h ^ (h >> np.uint64(32))


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each window of ``n`` neighbouring hashes."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = (out * np.uint64(BASE)) + hashes[k : k + len(out)]
    return mix(out)


class Texts:
    """Some rows of a string column; a NULL counts as an empty text."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        if lower:
            self.data = LOWER[self.data]
        self.offsets = offsets - offsets[0]
        self.n = len(column)
        self._sums: np.ndarray | None = None

    def count(self, table: np.ndarray, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """How many bytes in ``table`` each text has, or each span if spans are given."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=total[1:])
        if starts is None:
            starts, ends = self.offsets[:-1], self.offsets[1:]
        return total[ends] - total[starts]

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs without a separator; none crosses texts."""
        inside = ~separator[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.r_[False, inside[:-1]] if len(inside) else inside
        after = np.r_[inside[1:], False] if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the lines between newlines, empty ones included."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.r_[self.offsets[:-1], breaks + 1], kind="stable")
        ends = np.sort(np.r_[self.offsets[1:], breaks], kind="stable")
        owner = np.repeat(np.arange(self.n), self.count(NEWLINE) + 1)
        return starts, ends, owner

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the bytes of each span."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_byte_values()[self.data] * powers(BASE, len(self.data)), out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * powers(INVERSE, len(self.data) + 1)[starts]
                   + (ends - starts).astype(np.uint64))

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The number of the text in which each span of at least one byte starts."""
        return np.searchsorted(self.offsets, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of each run of characters that are not ASCII white space."""
        starts, ends = self.spans(WHITE)
        return self.hashes(starts, ends), self.owner(starts)


def windows(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every window of ``n`` words that lies within one text."""
    joined = chain(hashes, n)
    place = np.flatnonzero(owner[: len(joined)] == owner[n - 1 :]) if len(joined) else np.zeros(0, np.int64)
    return joined[place], place


def pieces(batches: Iterator[pa.Array | pa.RecordBatch], text: str | None = None) -> Iterator[pa.Array | pa.RecordBatch]:
    """Each batch in runs of rows that hold about PIECE_BYTES of text."""
    for batch in batches:
        column = batch if text is None else batch.column(text)
        start = 0
        lengths = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False))
        while start < len(column):
            done = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + PIECE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end
        if not len(column):
            yield batch


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that none ends within a value of ``column``, by which rows are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(column).to_numpy()
        if not len(key):
            continue
        last = int(np.searchsorted(key, key[-1], "left"))
        if last or held and held[-1].column(column)[-1].as_py() != key[-1]:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)
