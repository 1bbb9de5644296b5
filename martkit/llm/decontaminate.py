"""Benchmark passages in documents, also when their numbers, names or units were changed.

Every text becomes a template: numbers, units after numbers and capitalised names inside
a sentence turn into typed placeholders; other words lose outer punctuation and case.
Windows of template words are joined by hash with those of the benchmark; windows with more
slots than plain words must match literally.  Matches near each other are then checked slot
by slot: a value of the item must always meet the same value in the document, and the other
way round.  What consistent windows cover is added up, so inserted, dropped or changed words
only cost the windows they touch.  A document leaks an item if as many words are covered as
half of the item's windows in a row would cover.

The benchmark's windows go to the tasks in blocks of bounded size, and each block is
matched against all documents.  Documents themselves are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import WHITE, Texts, byte_set, chain, pieces

#: Template words in a window.  An item with no more is one window; one with up to twice as many
#: has shorter windows, so that some fit on either side of a changed word.
WINDOW = 8
#: Benchmark words sent to the tasks at a time.
BLOCK_WORDS = 1_000_000
OUTER = byte_set(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
DIGITS = byte_set("0123456789")
NUMERIC = byte_set("0123456789.,:/%+-$")
CAPITALS = byte_set(bytes(range(65, 91)))
STOPS = byte_set(".!?:;\"'()[]")
#: Units of measure that count as a slot when they follow a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
         "pound pounds ton tons ml l liter liters litre litres second seconds minute minutes hour hours day days week "
         "weeks month months year years cent cents dollar dollars euro euros percent degree degrees").split()


def _hashes_of(words: list[str]) -> np.ndarray:
    texts = Texts(pa.array(words))
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


class Template:
    """The template words of some texts: their hashes, slots, slot values and text numbers."""

    def __init__(self, column: pa.Array):
        raw, lower = Texts(column), Texts(column, lower=True)
        starts, ends = raw.spans(WHITE)
        stop = STOPS[raw.data[ends - 1]] if len(ends) else np.zeros(0, bool)
        for _ in range(3):  # outer punctuation; a word of nothing else keeps its last sign
            starts = starts + (OUTER[raw.data[starts]] & (ends - starts > 1))
            ends = ends - (OUTER[raw.data[ends - 1]] & (ends - starts > 1))
        self.owner = raw.owner(starts)
        self.values = lower.hashes(starts, ends)
        first = np.r_[True, self.owner[1:] != self.owner[:-1]] if len(starts) else np.zeros(0, bool)
        opens = first | np.r_[True, stop[:-1]] if len(starts) else first
        number = (raw.count(NUMERIC, starts, ends) == ends - starts) & (raw.count(DIGITS, starts, ends) > 0)
        after_number = np.r_[False, number[:-1]] & ~first if len(starts) else first
        unit = after_number & np.isin(self.values, _hashes_of(UNITS))
        name = CAPITALS[raw.data[starts]] & ~opens & ~number & ~unit if len(starts) else first
        self.slot = number * 1 + unit * 2 + name * 3
        self.first = np.searchsorted(self.owner, np.arange(raw.n + 1))
        #: The slots if each text went on after a word that ends no sentence, as below a heading.
        self.continued = np.where(first & (self.slot == 0) & CAPITALS[raw.data[starts]], 3, self.slot) if len(starts) else self.slot

    def windows(self, width: int, slot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hash and place of all windows; those with more slots than plain words have the hash of their values."""
        slot = self.slot if slot is None else slot
        joined = chain(np.where(slot > 0, slot.astype(np.uint64), self.values), width)
        plain = np.r_[0, np.cumsum(slot == 0)]
        n = len(joined)
        place = np.flatnonzero(self.owner[:n] == self.owner[width - 1 :][:n]) if n else np.zeros(0, np.int64)
        literal = 2 * (plain[place + width] - plain[place]) < width
        if literal.any():
            joined[place[literal]] = chain(self.values, width)[place[literal]]
        return joined[place], place


class BenchmarkBlock:
    """The windows of some benchmark items, ready for lookup."""

    def __init__(self, items: list[int], texts: list[str], least_share: float):
        self.items = items
        self.template = Template(pa.array(texts, pa.string()))
        self.sizes = np.diff(self.template.first)
        widths = np.where(self.sizes > WINDOW, np.minimum((self.sizes - 1) // 2, WINDOW), self.sizes)
        self.total = self.sizes - widths + 1
        self.least_words = least_share * np.maximum(self.sizes - WINDOW + 1, 1) + np.minimum(self.sizes, WINDOW) - 1
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(widths[self.sizes > 0]).tolist():
            hashes, place = self.template.windows(width)
            others, _ = self.template.windows(width, self.template.continued)
            changed = others != hashes
            hashes, place = np.r_[hashes, others[changed]], np.r_[place, place[changed]]
            fits = widths[self.template.owner[place]] == width
            order = np.argsort(hashes[fits], kind="stable")
            self.tables[width] = hashes[fits][order], place[fits][order]

    def _agreeing(self, width: int, document: Template, pairs: list[tuple[int, int]], there: dict, back: dict) -> list[tuple[int, int]]:
        """The matches whose slot values agree one to one with those in ``there`` and ``back``, which grow."""
        kept = []
        for at, own in pairs:
            slots = [(int(self.template.values[own + k]), int(document.values[at + k]), self.template.slot[own + k] > 0)
                     for k in range(width) if document.slot[at + k]]
            if all(there.get(a, b) == b and back.get(b, a) == a and (free or a == b) for a, b, free in slots):
                there |= {a: b for a, b, _ in slots}
                back |= {b: a for a, b, _ in slots}
                kept.append((at, own))
        return kept

    def _consistent(self, width: int, document: Template, pairs: list[tuple[int, int]]) -> tuple[int, int, bool]:
        """Item words and windows found with one-to-one slot values, and whether all values are equal.

        Matches at the same distance are one alignment; the longest decides on the values first.
        """
        lines: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, own in pairs:
            lines[at - own].append((at, own))
        there, back, kept = {}, {}, set()
        for line in sorted((self._agreeing(width, document, x, {}, {}) for x in lines.values()), key=len, reverse=True):
            kept |= {own for _, own in self._agreeing(width, document, line, there, back)}
        return _covered(kept, width), len(kept), all(a == b for a, b in there.items())

    def leaks(self, column: pa.Array) -> list[tuple[int, int, int, int, bool]]:
        """(text number, item, windows found, windows of the item, whether literal) for each leak."""
        document, out = Template(column), []
        for width, (known, places) in self.tables.items():
            hashes, place = document.windows(width)
            low, high = np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right")
            near: dict[tuple[int, int], list[list[tuple[int, int]]]] = defaultdict(list)
            for k in np.flatnonzero(high > low):
                at = int(place[k])
                for own in places[low[k] : high[k]].tolist():
                    item = int(self.template.owner[own])
                    groups = near[int(document.owner[at]), item]
                    if not groups or at - groups[-1][-1][0] > self.sizes[item]:  # too far to be the same copy
                        groups.append([])
                    groups[-1].append((at, own))
            for (text, item), groups in near.items():
                least = self.least_words[item]
                found = [self._consistent(width, document, pairs) for pairs in groups if _covered({own for _, own in pairs}, width) >= least]
                words, n, equal = max(found, default=(0, 0, False))
                if found and words >= least:
                    out.append((text, self.items[item], n, int(self.total[item]), equal))
        return out


def _covered(windows: set[int], width: int) -> int:
    """How many words lie in at least one of the windows."""
    starts = sorted(windows)
    return sum(min(width, b - a) for a, b in zip(starts, starts[1:])) + (width if starts else 0)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Items in blocks of about BLOCK_WORDS words, one block at a time on the driver."""
    items, texts, words = [], [], 0
    rows = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    for row in rows.toLocalIterator():
        items.append(row.item_id)
        texts.append(row.text)
        words += len(row.text) // 5
        if words >= BLOCK_WORDS:
            yield items, texts
            items, texts, words = [], [], 0
    yield items, texts


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item whose passage it holds.

    Columns: doc_id, item_id, n_windows (found), item_windows (in the item), literal (no slot
    differs).  NULL and empty texts hold nothing; an empty benchmark gives no rows.
    """
    found = None
    for items, texts in _blocks(benchmark):
        def leaks(batches: Iterator[pa.RecordBatch], items=items, texts=texts) -> Iterator[pa.RecordBatch]:
            block = BenchmarkBlock(items, texts, least_share)
            for batch in pieces(batches, "text"):
                rows = block.leaks(batch.column("text"))
                ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                rest = [pa.array([r[k] for r in rows], kind) for k, kind in ((1, pa.int64()), (2, pa.int64()), (3, pa.int64()), (4, pa.bool_()))]
                yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), *rest],
                                                 names=["doc_id", "item_id", "n_windows", "item_windows", "literal"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            leaks, "doc_id long, item_id long, n_windows long, item_windows long, literal boolean")
        found = part if found is None else found.unionByName(part)
    return found
