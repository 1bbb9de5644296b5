"""Byte-level BPE encoding and decoding of a text column.

Encoding speculates and verifies.  A word is first cut greedily into the longest
vocabulary entries.  That proposal equals the true BPE result exactly when every
entry is its own encoding and no merge can happen across any boundary between two
neighbours, so all distinct neighbouring pairs of a batch are tested at once with
numpy.  Only words with a failing pair are merged step by step.

The vocabulary file is read once where the query is built and sent to the tasks as
a broadcast variable; its size is that of the file (a few MB), whatever the data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A text falls at white space into these runs first, which no word crosses.  Runs repeat
#: often, so most are looked up whole.  The class lists what the pattern above calls space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NEVER = np.int64(2**62)
#: A worker remembers the encoding of this many runs, and of those used among as many before.
REMEMBERED_RUNS = 350_000


def _byte_of_char() -> dict[str, int]:
    """The printable stand-in characters in which vocabulary files write bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary read from the text of a ``tokenizer.json`` file.

    Inside, a token is numbered by when it comes into being: the 256 bytes, then one
    token for each merge in order of priority.  ``public`` maps those numbers to ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = _byte_of_char()
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        char_of = {b: c for c, b in byte_of.items()}
        names = [char_of[b] for b in range(256)] + [left + right for left, right in merges]
        number = {name: i for i, name in reversed(list(enumerate(names)))}
        self.public = np.array([ids[name] for name in names], np.int32)
        self.bytes = [bytes(byte_of[c] for c in name) for name in names]
        self.left = np.array([-1] * 256 + [number[a] for a, _ in merges], np.int64)
        self.right = np.array([-1] * 256 + [number[b] for _, b in merges], np.int64)
        self.pair_keys, first = np.unique(self.left[256:] * len(names) + self.right[256:], return_index=True)
        self.pair_tokens = first + 256
        self.first_edge, self.last_edge = self._edge(self.left), self._edge(self.right)
        self.special = {t["content"]: np.array([t["id"]], np.int32).tobytes() for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.stable = self._stable()
        self.longest = ahocorasick.Automaton()
        for i, raw in reversed(list(enumerate(self.bytes))):
            self.longest.add_word(raw.decode("latin-1"), i)
        self.longest.make_automaton()
        self.known: dict[str, bytes] = dict(self.special)
        self.older: dict[str, bytes] = {}

    def _edge(self, child: np.ndarray) -> np.ndarray:
        """For each token the pieces that ever form its outer edge, oldest first, then NEVER."""
        rows = []
        for t in range(len(child)):
            rows.append([t])
            while child[rows[-1][-1]] >= 0:
                rows[-1].append(int(child[rows[-1][-1]]))
        out = np.full((len(rows), max(map(len, rows)) + 1), NEVER)
        for t, row in enumerate(rows):
            out[t, : len(row)] = row[::-1]
        return out

    def first_merge_across(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first merge that joins the end of token ``a`` to the start of ``b``, or NEVER.

        The pieces at either side of the boundary grow as merges happen in order of
        priority.  Two pieces that exist together are merged if their merge comes before
        the next growth at either side; among equal merges the leftmost happens first.
        """
        found = np.full(len(a), NEVER)
        i, j = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        while len(live):
            ea, eb, ia, ib = a[live], b[live], i[live], j[live]
            x, y = self.last_edge[ea, ia], self.first_edge[eb, ib]
            grow_a, grow_b = self.last_edge[ea, ia + 1], self.first_edge[eb, ib + 1]
            merge = self.merge_of(x, y)
            hit = (merge < grow_a) & (merge <= grow_b) & (merge < NEVER)
            found[live[hit]] = merge[hit]
            left_grows = grow_a <= grow_b
            i[live] += left_grows
            j[live] += ~left_grows
            live = live[~hit & (np.minimum(grow_a, grow_b) < NEVER)]
        return found

    def _stable(self) -> np.ndarray:
        """Which tokens BPE yields when given just their own bytes."""
        t = np.arange(256, len(self.bytes))
        own = np.ones(len(self.bytes), bool)
        own[t] = self.first_merge_across(self.left[t], self.right[t]) == t
        for k in t:  # a token needs stable parts; parts have smaller numbers
            own[k] &= own[self.left[k]] and own[self.right[k]]
        return own

    def merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that merging each pair yields, or NEVER."""
        key = a * len(self.bytes) + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_tokens[at], NEVER)

    def merge_exactly(self, words: list[bytes]) -> list[np.ndarray]:
        """Plain BPE for non-empty words, all at once: each round merges the best-ranked
        pair of every word, leftmost first, until no word has a pair left to merge."""
        done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        tokens = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        merge = np.full(len(tokens), NEVER)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        merge[inside] = self.merge_of(tokens[inside], tokens[inside + 1])
        while len(tokens):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(tokens)])
            best = np.minimum.reduceat(merge, starts)
            ended = best == NEVER
            for k in np.flatnonzero(ended).tolist():
                done[owner[starts[k]]] = tokens[starts[k] : starts[k] + lengths[k]]
            hit = (merge == np.repeat(best, lengths)) & (merge < NEVER)
            place = np.arange(len(tokens))
            since = place - np.maximum.accumulate(np.where(hit, -1, place))
            hit &= since % 2 == 1  # of overlapping pairs, as in "aaa", every other one
            tokens = np.where(hit, merge, tokens)
            stale = hit.copy()  # pairs that start or end in a new token
            stale[:-1] |= hit[1:]
            keep = ~np.repeat(ended, lengths)
            keep[1:] &= ~hit[:-1]
            tokens, owner, merge, stale = tokens[keep], owner[keep], merge[keep], stale[keep]
            last = np.r_[owner[1:] != owner[:-1], True] if len(owner) else np.zeros(0, bool)
            merge[stale & last] = NEVER
            again = np.flatnonzero(stale & ~last)
            merge[again] = self.merge_of(tokens[again], tokens[again + 1])
        return done

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each distinct word, as int32 bytes."""
        raws = [w.encode() for w in words]
        proposals = [[t for _, t in self.longest.iter_long(raw.decode("latin-1"))] for raw in raws]
        lengths = np.fromiter(map(len, proposals), np.int64, len(proposals))
        flat = np.fromiter(chain.from_iterable(proposals), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        good = np.ones(len(words), bool)
        good[owner[~self.stable[flat]]] = False
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * len(self.bytes) + flat[inside + 1], return_inverse=True)
        clash = self.first_merge_across(pairs // len(self.bytes), pairs % len(self.bytes)) < NEVER
        good[owner[inside[clash[which]]]] = False
        ends, ids = np.cumsum(lengths) * 4, self.public[flat].tobytes()
        out = {word: ids[end - 4 * n : end] for word, end, n in zip(words, ends.tolist(), lengths.tolist())}
        failed = np.flatnonzero(~good).tolist()
        return out | {words[k]: self.public[tokens].tobytes()
                      for k, tokens in zip(failed, self.merge_exactly([raws[k] for k in failed]))}

    def _runs(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return RUNS.findall(text)
        return [run for piece in self.special_split.split(text)
                for run in ([piece] if piece in self.special else RUNS.findall(piece))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """For each text its ids as int32 bytes; a missing text has none."""
        cut = [self._runs(text or "") for text in texts]
        if len(self.known) > REMEMBERED_RUNS:
            self.older, self.known = self.known, dict(self.special)
        unseen = [run for run in set().union(*cut) if run not in self.known]
        self.known |= {run: self.older[run] for run in unseen if run in self.older}
        fresh = {run: [run] if run.isalpha() or run[:1] == " " and run[1:].isalpha() else WORDS.findall(run)
                 for run in unseen if run not in self.older}
        if fresh:
            ids = self.encode_words(list(set(chain.from_iterable(fresh.values()))))
            self.known |= {run: b"".join(map(ids.__getitem__, words)) for run, words in fresh.items()}
        return [b"".join(map(self.known.__getitem__, runs)) for runs in cut]


def token_texts(definition: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    spec, byte_of = json.loads(definition), _byte_of_char()
    return ({i: bytes(byte_of[c] for c in name) for name, i in spec["model"]["vocab"].items()}
            | {t["id"]: t["content"].encode() for t in spec["added_tokens"]})


@cache
def _encoder(definition) -> Vocabulary:
    """One vocabulary for each Python worker and broadcast variable."""
    return Vocabulary(definition.value)


@cache
def _decoder(definition) -> dict[int, bytes]:
    return token_texts(definition.value)


def _slices(batches: Iterator[pa.Array], rows: int = 512) -> Iterator[pa.Array]:
    """The batches in short runs of rows, so that few rows are held as Python objects."""
    for column in batches:
        for start in range(0, len(column), rows):
            yield column.slice(start, rows)


class BytePairCodec:
    """Encodes and decodes columns with the vocabulary in the file ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            definition = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in _slices(batches):
                done = _encoder(definition).encode(column.to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in done)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(done), np.int32)))

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            text_of = _decoder(definition).__getitem__
            for column in _slices(batches):
                ids, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
                yield pa.array([b"".join(map(text_of, ids[start:end].tolist())).decode("utf-8", "replace") if there else None
                                for start, end, there in zip(ends, ends[1:], column.is_valid().to_pylist())], pa.string())

        @F.arrow_udf("struct<ids:array<int>,decoded:string>")
        def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in _slices(batches):
                ids = next(encode.func(iter([column])))
                yield pa.StructArray.from_arrays([ids, next(decode.func(iter([ids])))], names=["ids", "decoded"])

        self._encode, self._decode, self.there_and_back = encode, decode, there_and_back

    def ids(self, text: Column) -> Column:
        """Token ids of each text; a missing or empty text has an empty array."""
        return self._encode(text)

    def text(self, ids: Column) -> Column:
        """The text that an array of ids stands for; NULL for a missing array."""
        return self._decode(ids)


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of every whole ``text`` in column ``ids``.

    A column already called ``ids`` is replaced; all others, and every row, stay.
    """
    return docs.withColumn(ids, BytePairCodec(docs.sparkSession, path).ids(F.col(text)))


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Digests that prove an encoding: per document the number of ids, SHA-256 of the
    comma-joined ids, and SHA-256 of the text decoded from them."""
    both = BytePairCodec(docs.sparkSession, path).there_and_back(F.col("text"))
    return docs.select("doc_id", both.alias("both")).select(
        "doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("both.decoded"), 256).alias("decoded_sha256"))
