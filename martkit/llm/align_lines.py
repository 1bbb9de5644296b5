"""Passages that a later document shares with an earlier one, found by aligning their lines.

A passage is a run of lines with enough words.  Each line starts, and ends, a shortest such
run; the hash of a run, chained from those of its lines, points every later document to the
first one that holds it.  So a group of any size is a star around its earliest text and
never all pairs, and any two documents that share a passage meet in a document that holds it.

Patience diff aligns the two documents: lines that occur once in both and keep their order
are anchors, and equal neighbours extend them.  Aligned blocks of enough words are deleted
from the later document; the first copy always stays.  An alignment keeps one order and one
copy of each line, so runs of what is left that the earlier document holds too, such as
swapped or repeated passages, are deleted as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import BASE, INVERSE, WHITE, Texts, mix, pieces, powers

#: Words that an aligned block needs to be deleted.
BLOCK_WORDS = 20
LINES = "doc_id long, hashes array<long>, words array<int>"


def shortest_runs(hashes: np.ndarray, words: np.ndarray, block_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of the shortest runs of enough words that start or end at each line.

    Whatever block of enough words two documents share, such runs cover it.
    """
    total = np.r_[0, np.cumsum(words, dtype=np.int64)]
    line = np.flatnonzero(words)
    ends = np.searchsorted(total, total[line] + block_words)
    starts = np.searchsorted(total, total[line + 1] - block_words, "right") - 1
    from_line, to_line = ends < len(total), total[line + 1] >= block_words
    starts, ends = np.r_[line[from_line], starts[to_line]], np.r_[ends[from_line], line[to_line] + 1]
    sums = np.zeros(len(total), np.uint64)
    np.cumsum(hashes.view(np.uint64) * powers(BASE, len(hashes)), out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * powers(INVERSE, len(total))[starts] + (ends - starts).astype(np.uint64)).view(np.int64)


def _line_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = Texts(batch.column("text"))
        starts, ends, owner = texts.lines()
        words, _ = texts.spans(WHITE)
        count = np.bincount(np.searchsorted(starts, words, "right") - 1, minlength=len(starts)).astype(np.int32)
        first = pa.array(np.searchsorted(owner, np.arange(texts.n + 1)).astype(np.int32))
        hashes = texts.hashes(starts, ends).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(first, pa.array(hashes)),
                                          pa.ListArray.from_arrays(first, pa.array(count))], names=["doc_id", "hashes", "words"])


def align(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Equal lines of two documents as (place in earlier, place in later), both ascending."""
    once = {h for h, n in Counter(earlier).items() if n == 1}
    at = {h: i for i, h in enumerate(earlier) if h in once}
    count = Counter(later)
    common = [(at[h], j) for j, h in enumerate(later) if h in at and count[h] == 1]
    piles: list[int] = []  # patience sorting: the longest run of anchors that ascends in both
    tops: list[int] = []
    back: list[int] = []
    for k, (i, _) in enumerate(common):
        pile = bisect_left(piles, i)
        back.append(tops[pile - 1] if pile else -1)
        piles[pile : pile + 1] = [i]
        tops[pile : pile + 1] = [k]
    anchors, k = [], tops[-1] if tops else -1
    while k >= 0:
        anchors.append(common[k])
        k = back[k]
    out: list[tuple[int, int]] = []
    low_i = low_j = -1
    anchors = anchors[::-1]
    for n, (i, j) in enumerate(anchors):
        if j <= low_j:
            continue
        while i - 1 > low_i and j - 1 > low_j and earlier[i - 1] == later[j - 1]:
            i, j = i - 1, j - 1
        next_i, next_j = anchors[n + 1] if n + 1 < len(anchors) else (len(earlier), len(later))
        top_i, top_j = anchors[n]
        while i < len(earlier) and j < len(later) and (i <= top_i or i < next_i and j < next_j) and earlier[i] == later[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        low_i, low_j = i - 1, j - 1
    return out


def common_blocks(earlier: np.ndarray, earlier_words: np.ndarray, later: np.ndarray, words: np.ndarray, block_words: int) -> np.ndarray:
    """Places of the later document's lines that lie in a block of enough words of the earlier one."""
    gone, block = np.zeros(len(later), bool), []
    for i, j in [*align(earlier.tolist(), later.tolist()), (-9, -9)]:
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            places = [b for _, b in block]
            if words[places].sum() >= block_words:
                gone[places] = True
            block = []
        block.append((i, j))
    if words[~gone].any():
        starts, ends, runs = shortest_runs(later, words, block_words)
        held = np.isin(runs, shortest_runs(earlier, earlier_words, block_words)[2])
        depth = np.bincount(starts[held], minlength=len(later) + 1) - np.bincount(ends[held], minlength=len(later) + 1)
        gone |= np.cumsum(depth)[:-1] > 0
    return np.flatnonzero(gone)


def repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each later document the numbers, from 0, of the lines to delete: (doc_id, lines)."""
    table = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_line_table, LINES)

    def run_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _line_table(batches):
            hashes, words = batch.column("hashes"), batch.column("words")
            found = [np.unique(shortest_runs(h.values.to_numpy(), w.values.to_numpy(), block_words)[2]) for h, w in zip(hashes, words)]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))],
                                             names=["doc_id", "hash"])

    runs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run_hashes, "doc_id long, hash long")
    first = (runs.groupBy("hash").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest"))
             .where("earlier < latest").drop("latest"))
    pairs = runs.join(first, "hash").where("earlier < doc_id").select("earlier", "doc_id").distinct()
    sides = (pairs.join(table, "doc_id")
             .join(table.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("earlier_hashes"), F.col("words").alias("earlier_words")), "earlier"))
    names = ["earlier_hashes", "earlier_words", "hashes", "words"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in names]
            found = [common_blocks(*(x.values.to_numpy() for x in row), block_words) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "lines"])

    return (sides.select("doc_id", *names).mapInArrow(blocks, "doc_id long, lines array<int>")
            .where(F.size("lines") > 0).select("doc_id", F.explode("lines").alias("line"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines")))


def drop_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and their line numbers in ``removed_lines``.

    Rows with a NULL or empty text, or without a doc_id, stay as they are, as does the first
    copy of every passage.  Rows that share a doc_id count as one document.  A text of which nothing is left
    becomes empty.  An existing column ``removed_lines`` is replaced.
    """
    removed = repeated_lines(docs, block_words)
    kept_columns = [c for c in docs.columns if c.lower() not in ("text", "removed_lines")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept_columns)).alias("row"), "text", F.col("doc_id").cast("long").alias("later"))
    split = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(split, lambda line, k: ~F.array_contains("lines", k)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept).alias("text")
    columns = [text if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "removed_lines"]
    return (rows.join(removed.withColumnRenamed("doc_id", "later"), "later", "left")
            .select(*columns, F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines")))
