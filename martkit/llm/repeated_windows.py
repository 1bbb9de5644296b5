"""Words covered by a long run of words that an earlier document holds too.

A window is WIDTH neighbouring words of one document.  Its minimiser is the smallest hash
among its pieces of GRAM words, so equal windows have equal minimisers wherever they occur.
Neighbouring windows mostly share theirs; such a stretch travels as one packed string to the
bucket of its minimiser, where all windows are sorted and counted by their words.

* Before the shuffle, a task leaves out the words of stretches that it has met in an earlier
  document: those are repeats already.  A text copied any number of times therefore reaches
  its buckets about once a task.
* A bucket is read in parts of bounded size.  Where one minimiser fills a whole part, the
  first holders of its windows go on to a second count, grouped by the windows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import chain, mix, pieces
from martkit.llm.word_text import Words, least_of
from martkit.session import run_folder

WIDTH, GRAM = 13, 2
#: Pieces shorter than this are common word pairs; they become minimisers only where no other is.
FREQUENT_BYTES = 10
#: Windows that travel together at most; more only occur in texts that repeat themselves.
LONGEST_STRETCH = 100
#: Stretches sorted at a time.
ROWS_AT_ONCE = 40_000
#: Stretches that a task remembers, to compare later ones with.
REMEMBERED = 1 << 20


def stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first word and number of windows of each stretch; none crosses texts."""
    window = np.flatnonzero(words.owner[: 1 - WIDTH] == words.owner[WIDTH - 1 :]) if len(words.owner) >= WIDTH else []
    if not len(window):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    piece = chain(words.hashes(), GRAM) >> np.uint64(1)
    size = words.at[GRAM - 1 :] + words.size[GRAM - 1 :] - words.at[: len(piece)]
    piece[size < FREQUENT_BYTES] += np.uint64(1 << 63)
    value = least_of(piece, WIDTH - GRAM + 1)[window]
    number = np.arange(len(window))
    new = np.r_[True, (value[1:] != value[:-1]) | (np.diff(window) > 1)]
    new |= (number - np.maximum.accumulate(np.where(new, number, 0))) % LONGEST_STRETCH == 0
    return value[new], window[new], np.diff(np.r_[number[new], len(window)])


def _heads(minimiser: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[bytes, list[int]]:
    """What stands before the words of each row, all in one run, and where each begins.

    Four bytes of the minimiser, one byte with the sizes of the two numbers, and the numbers
    themselves, least byte first and without their empty last bytes.
    """
    numbers = np.stack([ids, place], 1).astype("<i8").view(np.uint8).reshape(-1, 2, 8)
    size = (np.arange(1, 9) * (numbers != 0)).max(2)
    head = np.concatenate([minimiser.astype(">u4").view(np.uint8).reshape(-1, 4), (size @ [16, 1]).astype(np.uint8)[:, None], numbers.reshape(-1, 16)], 1)
    used = np.concatenate([np.ones((len(ids), 5), bool), (np.arange(8) < size[..., None]).reshape(-1, 16)], 1)
    return head[used].tobytes(), np.r_[0, np.cumsum(used.sum(1))].tolist()


def _number(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of ``size`` bytes that begin at ``at``."""
    out = np.zeros(len(at), np.uint64)
    for k in range(8):
        longer = np.flatnonzero(size > k)
        out[longer] |= data[at[longer] + k].astype(np.uint64) << np.uint64(8 * k)
    return out.view(np.int64)


def _unpack(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(minimiser, words, doc_id, place) of rows written by ``_pack``."""
    column = batch.column("stretch").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    at, end = ends[:-1] - ends[0], ends[1:] - ends[0]
    minimiser = np.ascontiguousarray(data[at[:, None] + np.arange(4)]).view(">u4").ravel().astype(np.uint32)
    id_size, place_size = data[at + 4].astype(np.int64) >> 4, data[at + 4].astype(np.int64) & 15
    begin = at + 5 + id_size + place_size
    words = data[np.repeat(np.tile([False, True], len(at)), np.c_[begin - at, end - begin].ravel())]
    offsets = np.r_[0, np.cumsum(end - begin)].astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(minimiser), pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(words)]),
                                       pa.array(_number(data, at + 5, id_size)), pa.array(_number(data, at + 5 + id_size, place_size))],
                                      names=["minimiser", "words", "doc_id", "place"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One binary value for each stretch, without words where all windows are repeats.

    Four bytes of the minimiser are enough to find the bucket, and ``place`` holds the first
    word and the number of windows.  As one value a row takes less than as columns of eight
    bytes each, so that little besides the words is shuffled.
    """
    known, holder = np.zeros(REMEMBERED, np.uint64), np.zeros(REMEMBERED, np.int64)
    for batch in pieces(batches, "text"):
        words = Words(batch.column("text"))
        minimiser, first, n = stretches(words)
        last = first + n + WIDTH - 2
        ids = batch.column("doc_id").to_numpy()[words.owner[first]]
        key = words.hashes(first, last)
        _, group = np.unique(key, return_inverse=True)
        earliest = np.full(len(key), np.iinfo(np.int64).max)
        np.minimum.at(earliest, group, ids)
        slot = (key % np.uint64(REMEMBERED)).astype(np.int64)
        earliest = np.where(known[slot] == key, np.minimum(holder[slot], earliest[group]), earliest[group])
        known[slot], holder[slot] = key, earliest
        repeat = ids > earliest
        new = np.flatnonzero(~repeat | ~np.r_[False, repeat[:-1]] | np.r_[True, first[1:] != (first + n)[:-1]])
        if len(new):  # neighbouring repeats make one row
            minimiser, first, last, ids, repeat, n = minimiser[new], first[new], last[np.r_[new[1:], len(n)] - 1], ids[new], repeat[new], np.add.reduceat(n, new)
        data, begin, end = words.data.tobytes(), words.at[first], words.at[last] + words.size[last]
        spread = np.where(repeat, mix(first.astype(np.uint64)), minimiser)  # repeats may go anywhere
        place = (first - words.first[words.owner[first]]) << 24 | n
        heads, at = _heads(spread.astype(np.uint32), ids, place)
        packed = [heads[a:z] if gone else heads[a:z] + data[b:e]
                  for a, z, gone, b, e in zip(at, at[1:], repeat.tolist(), begin.tolist(), end.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["stretch"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by minimiser in parts of bounded size, and which rows have others elsewhere."""
    held: list[pa.RecordBatch] = []
    crowded = None

    def part(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return rows, rows.column("minimiser").to_numpy() == crowded if crowded is not None else np.zeros(len(rows), bool)

    for batch in map(_unpack, batches):
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            rows = pa.concat_batches(held)
            key = rows.column("minimiser").to_numpy()
            cut = int(np.searchsorted(key, key[-1], "left"))
            if not cut:
                crowded, cut = key[0], len(rows)
            yield part(rows.slice(0, cut))
            held = [rows.slice(cut)]
    if held:
        yield part(pa.concat_batches(held))


def _runs(mask: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of True within one row."""
    at = np.flatnonzero(mask)
    new = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(row[at]) != 0)]) if len(at) else at
    return at[new], np.diff(np.r_[new, len(at)])


def _same_windows(words: pa.Array, first: np.ndarray) -> np.ndarray:
    """A number for each window that starts at word ``first``; equal windows share it."""
    code = words.dictionary_encode().indices.to_numpy()
    window = np.lib.stride_tricks.sliding_window_view(code, WIDTH)
    key = chain(mix(code.astype(np.uint64)), WIDTH)[first]
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    inside = np.flatnonzero(~new)
    if (window[first[order[inside]]] != window[first[order[inside - 1]]]).any():  # a hash for two windows
        return np.unique(window[first], axis=0, return_inverse=True)[1].ravel()
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, n, window): repeated windows in runs, and with their words those still open."""
    for batch, crowded in _parts(batches):
        ids, packed_place = (batch.column(k).to_numpy() for k in ("doc_id", "place"))
        start, n = packed_place >> 24, packed_place & 0xFFFFFF
        gone = pc.binary_length(batch.column("words")).to_numpy() == 0
        key = batch.column("minimiser").to_numpy()
        alone = np.r_[True, key[1:] != key[:-1]] & np.r_[key[1:] != key[:-1], True] if len(key) else gone
        yield _found(ids[gone], start[gone], n[gone])
        look = np.flatnonzero(~gone & (crowded | ~alone))
        if not len(look):
            continue
        ids, start, n, crowded = ids[look], start[look], n[look], crowded[look]
        packed = batch.column("words").take(pa.array(look))
        words = pc.split_pattern(packed.cast(pa.string()), " ").flatten()
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        place = (np.cumsum(n + WIDTH - 1) - (n + WIDTH - 1))[row] + offset
        group = _same_windows(words, place)
        earliest = np.full(len(row), np.iinfo(np.int64).max)
        np.minimum.at(earliest, group, ids[row])
        repeat = ids[row] > earliest[group]
        at, length = _runs(repeat, row)
        yield _found(ids[row[at]], (start[row] + offset)[at], length)
        still = np.flatnonzero(~repeat & crowded[row])
        if len(still):
            text = words.to_pylist()
            yield _found(ids[row[still]], (start[row] + offset)[still], np.ones(len(still), np.int64),
                         [" ".join(text[p : p + WIDTH]) for p in place[still].tolist()])


def _found(ids: np.ndarray, start: np.ndarray, n: np.ndarray, window: list[str] | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start), pa.array(n),
                                       pa.nulls(len(ids), pa.string()) if window is None else pa.array(window, pa.string())],
                                      names=["doc_id", "start", "n", "window"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n): first words, in runs, of the windows that an earlier document holds."""
    folder = run_folder(docs.sparkSession, "repeated-windows")
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_pack, "stretch binary").repartition(F.substring("stretch", 1, 4))  # the minimiser
     .sortWithinPartitions("stretch")
     .mapInArrow(_count, "doc_id long, start long, n long, window string").write.option("compression", "zstd").parquet(folder))
    found = docs.sparkSession.read.parquet(folder)
    still = found.where("window IS NOT NULL")
    earliest = still.groupBy("window").agg(F.min("doc_id").alias("holder"))
    return found.where("window IS NULL").drop("window").union(
        still.join(earliest, "window").where("doc_id > holder").select("doc_id", "start", "n"))


def _pack_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    squeeze = zstandard.ZstdCompressor(level=6)
    for column in pieces(batches):
        words = Words(column)
        yield pa.array([squeeze.compress(text.encode()) for text in words.joined(np.ones(len(words.at), bool)).to_pylist()], pa.binary())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        for part in pieces(iter([batch]), "packed"):
            words = Words(pa.array([expand.decompress(x) for x in part.column("packed").to_pylist()], pa.binary()).cast(pa.string()))
            change = np.zeros(len(words.at) + 1, np.int64)
            found = part.column("repeats")
            text = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(found), 0).to_numpy())
            start, n = (found.flatten().field(name).to_numpy() for name in ("start", "n"))
            np.add.at(change, words.first[text] + start, 1)
            np.add.at(change, words.first[text] + start + n - 1 + WIDTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.bincount(words.owner[gone], minlength=words.n)),
                 words.joined(~gone)], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """Every document without the words that a window of an earlier document covers.

    Columns: doc_id, n_words, n_removed and kept, the words left with one space between them.
    Earlier means a smaller doc_id; windows are judged on the input, so a passage within one
    document only is left alone.  A NULL, empty or blank text has no words and keeps an empty
    text.  Other columns of ``docs`` are ignored; an empty table gives an empty one.
    """
    runs = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    texts = docs.select(F.col("doc_id").cast("long"), F.arrow_udf(_pack_texts, "binary")("text").alias("packed"))
    return texts.join(runs, "doc_id", "left").select("doc_id", "packed", "repeats").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept string")


def kept_digests(cleaned: DataFrame) -> DataFrame:
    """The result of ``remove_repeated_windows`` with a SHA-256 in place of the text."""
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
