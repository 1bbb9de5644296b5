"""Bytes covered by a long string that the corpus holds earlier, found through its suffix order.

The corpus is parsed into phrases at triggers: in every string of WIDTH bytes the piece of
GRAM bytes with the smallest rolling hash is a trigger, and a phrase is the run of starting
points whose strings share one.  Equal strings have equal triggers, so only phrases with the
same trigger can hold the same string.  The work then has two levels.

* Parse: a phrase that occurs whole before is a repeat altogether.  This settles the inside
  of copied texts, whatever their number, and leaves a dictionary of distinct phrases.
* Dictionary: distinct phrases that share a trigger are brought together, and the suffixes
  that start in them are sorted by their first WIDTH bytes.  Neighbours in that order that
  are equal are repeats; the occurrence earliest in the corpus stays.

Tables of phrases hold hashes and places; only phrases of the second level carry their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import Texts, mix, pieces, whole_groups
from martkit.session import run_folder

WIDTH, GRAM = 100, 32
#: Suffixes sorted at a time, unless one trigger has more.
SORTED_AT_ONCE = 150_000


def phrases(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigger, first starting point, number of starting points and text number of each phrase."""
    sizes = np.diff(texts.offsets)
    if len(texts.data) < WIDTH:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    at = np.arange(len(texts.data) - GRAM + 1)
    # the low bits hold the place, so that the leftmost of equal triggers is taken
    least = texts.hashes(at, at + GRAM) & ~np.uint64(0xFFFFFF) | at.astype(np.uint64) & np.uint64(0xFFFFFF)
    span, width = 1, WIDTH - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    starts = np.zeros(len(texts.data) + 1, np.int64)
    long = sizes >= WIDTH
    np.add.at(starts, texts.offsets[:-1][long], 1)
    np.add.at(starts, texts.offsets[1:][long] - WIDTH + 1, -1)
    valid = np.flatnonzero(np.cumsum(starts[:-1])[: len(least)])
    if not len(valid):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    owner = np.searchsorted(texts.offsets, valid, "right") - 1
    new = np.flatnonzero(np.r_[True, (least[valid][1:] != least[valid][:-1]) | (owner[1:] != owner[:-1])])
    return least[valid[new]] >> np.uint64(24), valid[new], np.diff(np.r_[new, len(valid)]), owner[new]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(trigger, phrase, doc_id, place): place packs the start, the count and whether settled."""
    for batch in pieces(batches, "text"):
        texts = Texts(batch.column("text"))
        trigger, start, count, owner = phrases(texts)
        phrase = texts.hashes(start, start + count - 1 + WIDTH)
        order = np.lexsort((start, phrase, trigger))  # rows come in order of doc_id within a batch only
        ids = batch.column("doc_id").to_numpy()
        if len(ids) > 1 and (np.diff(ids) < 0).any():
            order = np.lexsort((start, ids[owner], phrase, trigger))
        same = np.r_[False, (phrase[order][1:] == phrase[order][:-1]) & (trigger[order][1:] == trigger[order][:-1])] if len(order) else np.zeros(0, bool)
        settled = np.zeros(len(order), bool)
        settled[order[same]] = True
        place = ((start - texts.offsets[owner]) << 8 | count) << 1 | settled
        spread = np.where(settled, mix(start.astype(np.uint64)), trigger)  # settled rows go anywhere
        yield pa.RecordBatch.from_arrays([pa.array(spread.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(ids[owner]), pa.array(place)],
                                         names=["trigger", "phrase", "doc_id", "place"])


def _match_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep settled and repeated phrases, and those whose trigger has several phrases (open)."""
    for batch in whole_groups(batches, "trigger"):
        trigger, phrase, ids, place = (batch.column(k).to_numpy() for k in range(4))
        settled = (place & 1) == 1
        new_trigger = np.r_[True, trigger[1:] != trigger[:-1]]
        new = new_trigger | np.r_[True, phrase[1:] != phrase[:-1]]
        group = np.cumsum(new_trigger) - 1
        several = np.bincount(group[new & ~settled], minlength=group[-1] + 1 if len(group) else 0)[group] > 1
        repeat = settled | ~new
        kept = repeat | several
        yield pa.RecordBatch.from_arrays([pa.array(trigger[kept]), pa.array(ids[kept]), pa.array(place[kept] >> 9),
                                          pa.array((place[kept] >> 1) & 255), pa.array(~repeat[kept])],
                                         names=["trigger", "doc_id", "start", "n", "open"])


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the suffixes that start in open phrases, as (doc_id, start, n)."""
    def repeats(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, start, n = (batch.column(k).to_numpy() for k in ("doc_id", "start", "n"))
        texts = Texts(batch.column("bytes").cast(pa.large_binary()).view(pa.large_string()) if batch.num_rows else pa.array([], pa.string()))
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        first = texts.offsets[:-1][row] + offset
        suffix = np.lib.stride_tricks.sliding_window_view(texts.data, WIDTH)[first]
        order = suffix.view(f"V{WIDTH}").ravel().argsort(kind="stable")  # equal ones stay in corpus order
        same = np.zeros(len(order), bool)
        same[order[1:]] = (suffix[order[1:]] == suffix[order[:-1]]).all(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ids[row[same]]), pa.array((start[row] + offset)[same]), pa.array(np.ones(same.sum(), np.int64))],
                                          names=["doc_id", "start", "n"])

    for batch in whole_groups(batches, "trigger"):
        key, total = batch.column("trigger").to_numpy(), np.cumsum(batch.column("n").to_numpy())
        begin = 0
        while begin < len(key):
            done = total[begin - 1] if begin else 0
            end = min(len(key) - 1, int(np.searchsorted(total, done + SORTED_AT_ONCE)))
            end = int(np.searchsorted(key, key[end], "right"))
            yield repeats(batch.slice(begin, end - begin))
            begin = end


def _pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    squeeze = zstandard.ZstdCompressor(level=1)
    for column in pieces(batches):
        yield pa.array([squeeze.compress((x or "").encode()) for x in column.to_pylist()], pa.binary())


def _open_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        for k in range(batch.num_rows):
            raw, found = expand.decompress(batch.column("packed")[k].as_py()), batch.column("open")[k].values
            trigger, start, n = (found.field(name).to_numpy() for name in ("trigger", "start", "n"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger), pa.array(np.full(len(n), batch.column("doc_id")[k].as_py(), np.int64)), pa.array(start), pa.array(n),
                 pa.array([raw[s : s + m - 1 + WIDTH] for s, m in zip(start.tolist(), n.tolist())], pa.binary())],
                names=["trigger", "doc_id", "start", "n", "bytes"])


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n): starting points, in runs, of the WIDTH-byte strings that occur earlier."""
    folder = run_folder(docs.sparkSession, "repeated-bytes")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    matched = (texts.mapInArrow(_parse, "trigger long, phrase long, doc_id long, place long").repartition("trigger")
               .sortWithinPartitions("trigger", "phrase", "doc_id", "place")
               .mapInArrow(_match_phrases, "trigger long, doc_id long, start long, n long, open boolean"))
    matched.write.parquet(f"{folder}/phrases")
    matched = docs.sparkSession.read.parquet(f"{folder}/phrases")
    opened = matched.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "start", "n")).alias("open"))
    suffixes = (packed_texts(texts).join(opened, "doc_id").select("doc_id", "packed", "open")
                .mapInArrow(_open_phrases, "trigger long, doc_id long, start long, n long, bytes binary").repartition("trigger")
                .sortWithinPartitions("trigger", "doc_id", "start").mapInArrow(_sort_suffixes, "doc_id long, start long, n long"))
    return matched.where("not open").select("doc_id", "start", "n").union(suffixes)


def packed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, packed): texts as compressed UTF-8, which halves what a shuffle carries."""
    return docs.select(F.col("doc_id").cast("long"), F.arrow_udf(_pack, "binary")("text").alias("packed"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for k in range(batch.num_rows):
            raw = np.frombuffer(expand.decompress(batch.column("packed")[k].as_py()), np.uint8)
            change = np.zeros(len(raw) + 1, np.int64)
            found = batch.column("repeats")[k]
            if found.is_valid:
                start, n = (found.values.field(name).to_numpy() for name in ("start", "n"))
                np.add.at(change, start, 1)
                np.add.at(change, start + n - 1 + WIDTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows.append((len(raw), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), raw[~gone].tobytes()))
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()),
                                          pa.array([hashlib.sha256(x).hexdigest() for x in columns[3]], pa.string())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that an earlier WIDTH-byte string covers.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs removed), kept (the bytes left, which
    may start or end within a character) and kept_sha256.  Earlier means a smaller doc_id, or
    an earlier start in the same document; strings are judged on the input.  NULL is empty.
    """
    runs = repeated_starts(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    return packed_texts(docs).join(runs, "doc_id", "left").select("doc_id", "packed", "repeats").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
