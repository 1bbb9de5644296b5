"""Stretches of a text in which the same words come round again and again.

A run is a stretch of at least LEAST_WORDS words whose words repeat with a period, at least
twice, and which no neighbouring word extends.  All runs of a text are found on a grid: a run
of period p holds some multiple i of p and also i + p, so it is enough to ask, for every period
and grid place, how far the words after (and before) i and i + p agree.

Those questions go to an index of common prefixes.  Only suffixes that start at places of a
difference cover are sorted: for any two places there is a shift below PERIOD that takes both
into the cover.  A few words are compared up to there; the rest is a minimum over the common
prefixes of neighbours in suffix order, read from a sparse table.

Many texts are searched at once, joined by marks that occur once, which no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import pieces
from martkit.llm.word_text import Words

LEAST_WORDS = 12
#: A difference cover: every difference modulo PERIOD lies between two of its members.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
IN_COVER = np.isin(np.arange(PERIOD), COVER)
SHIFT = np.array([[next(d for d in range(PERIOD) if IN_COVER[(a + d) % PERIOD] and IN_COVER[(b + d) % PERIOD])
                   for b in range(PERIOD)] for a in range(PERIOD)])
#: Grid places looked at together.
PLACES_AT_ONCE = 2_000_000


class CommonPrefixes:
    """How far the words agree from any two places on; the last word must occur only there."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.r_[codes, np.zeros(2 * PERIOD, codes.dtype)]
        place = np.flatnonzero(IN_COVER[np.arange(len(codes)) % PERIOD])
        number = np.full(len(codes) + 1, len(place))  # places past the end share the last number
        number[place] = np.arange(len(place))
        ranks = [self._rank_blocks(place)]
        width = PERIOD
        while ranks[-1].max() < len(place) - 1:  # each round doubles the words that are sorted by
            rank = np.r_[ranks[-1], -1]
            key = rank[:-1] * (len(place) + 1) + rank[number[np.minimum(place + width, len(codes))]] + 1
            ranks.append(np.unique(key, return_inverse=True)[1])
            width *= 2
        self.rank = np.zeros(len(codes), np.int64)
        self.rank[place] = ranks[-1]
        order = np.empty(len(place), np.int64)
        order[ranks[-1]] = place
        a, b = order[:-1].copy(), order[1:].copy()
        for rank in [np.r_[r, -1] for r in reversed(ranks)]:  # from the widest blocks to the narrowest
            ra, rb = (rank[number[np.minimum(x, len(codes))]] for x in (a, b))
            step = np.where((ra == rb) & (ra >= 0), width, 0)
            a, b, width = a + step, b + step, width // 2
        common = a - order[:-1] + self._compare(a, b, np.full(len(a), PERIOD))
        self.table = [common]
        while 2 ** len(self.table) <= len(common):
            half, last = 2 ** (len(self.table) - 1), self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _rank_blocks(self, place: np.ndarray) -> np.ndarray:
        """The rank of the PERIOD words from each place on, equal for equal words."""
        bits = max(1, int(self.codes.max()).bit_length())
        together = 63 // bits
        keys = []
        for begin in range(0, PERIOD, together):
            key = np.zeros(len(place), np.int64)
            for k in range(begin, min(PERIOD, begin + together)):
                key = key << bits | self.codes[place + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(place), bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        rank = np.empty(len(place), np.int64)
        rank[order] = np.cumsum(new)
        return rank

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, counting no further than ``most``."""
        same, agree = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(PERIOD):
            agree &= (k < most) & (self.codes[np.minimum(a + k, len(self.codes) - 1)] == self.codes[np.minimum(b + k, len(self.codes) - 1)])
            if not agree.any():
                break
            same += agree
        return same

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that agree from the different places ``a`` and ``b`` on."""
        shift = SHIFT[a % PERIOD, b % PERIOD]
        same = self._compare(a, b, shift)
        far = np.flatnonzero(same == shift)
        low, high = np.sort([self.rank[a[far] + shift[far]], self.rank[b[far] + shift[far]]], axis=0)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            same[far[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - 2**k])
        return same


def _grid(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods p, for texts of ``size`` words that start at ``first``: i and i + p
    lie in one text, and i is a multiple of p within it."""
    most = size // 2
    text = np.repeat(np.arange(len(size)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    count = (size[text] - 1) // period
    total = np.cumsum(count)
    begin = 0
    while begin < len(text):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + PLACES_AT_ONCE, "right")))
        n, p = count[begin:end], period[begin:end]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        every = np.repeat(p, n)
        yield np.repeat(first[text[begin:end]], n) + step * every, every
        begin = end


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period.

    ``words`` holds a value for each word, equal for equal words; text ``k`` has those from
    ``first[k]`` up to ``first[k + 1]``.
    """
    size, texts = np.diff(first), len(first) - 1
    distinct, code = np.unique(words, return_inverse=True)
    codes = np.empty(len(words) + texts + 1, np.int64)
    shifted = first + np.arange(texts + 1)  # one mark before each text and one after the last
    marks = np.zeros(len(codes), bool)
    marks[shifted] = True
    codes[marks], codes[~marks] = len(distinct) + np.arange(texts + 1), code
    near = [(i[same], p[same]) for i, p in _grid(shifted[:-1] + 1, size) for same in [codes[i] == codes[i + p]]]
    at, period = (np.concatenate([x[k] for x in near]) if near else np.zeros(0, np.int64) for k in (0, 1))
    if not len(at):
        return at, at, at
    after = CommonPrefixes(codes).length(at, at + period)
    before = CommonPrefixes(codes[::-1]).length(len(codes) - at, len(codes) - at - period)
    start, end = at - before, at + period + after
    run = np.flatnonzero(end - start >= np.maximum(LEAST_WORDS, 2 * period))
    start, end, period = start[run], end[run], period[run]
    order = np.lexsort((period, end, start))  # a multiple of the period finds the same stretch
    order = order[np.r_[True, (np.diff(start[order]) != 0) | (np.diff(end[order]) != 0)]] if len(order) else order
    order = order[np.lexsort((period[order], start[order]))]
    text = np.searchsorted(shifted, start[order], "right")
    return start[order] - text, end[order] - text, period[order]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = Words(batch.column("text"))
        start, end, period = find_runs(words.hashes(), words.first)
        change = np.zeros(len(words.at) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        owner = words.owner[start]
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[owner], end - start, period)], names=["start", "length", "period"])
        edge = pa.array(np.searchsorted(owner, np.arange(words.n + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(edge, runs),
                                          words.joined(np.cumsum(change[:-1]) == 0)], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs, and its text with one period left of each.

    Columns: doc_id, n_words, runs (start, length and period in words, by start and then
    period) and collapsed, the words outside all runs or in the first period of every run that
    holds them, with one space between them.  A NULL, empty or blank text has no words, no runs
    and an empty collapsed text.  Other columns of ``docs`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and SHA-256 of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best).withColumn("length", -F.col("best.shorter"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "length", "best.period",
                    F.expr("1000 * length div best.period").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
