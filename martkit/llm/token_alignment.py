"""Which tokens of one tokenizer stand for which tokens of another.

Every text is encoded with a byte-level BPE (A) and a sentencepiece model (B).  Where a token
of each ends at the same byte, both token lists are cut; what lies between two cuts is a group
that covers the same bytes.  The last tokens of a group end together and are linked.

Of two tokens that end together, the shorter one is a suffix of the longer one.  An entry has
no more suffixes than bytes, so the number of different linked pairs is bounded by the total
length of both vocabularies (below a million for entries of usual size), whatever the size of
the corpus.  That is why the table of their counts may be sent to every task.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.bpe import SPACE, WORDS, token_texts
from martkit.llm.packed import pieces
from martkit.session import run_folder

#: White space of this length goes to the slower library; it overflows the stack of the faster one.
LONG_SPACE = re.compile(r"\s{20000}")
#: White space and the word after it; only a space or line break after a word starts a new part.
PARTS = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:(?![ \n])[{SPACE}]+[^{SPACE}]*)*|[{SPACE}]+")
WHITE_SPACE = {chr(i) for i in range(0x3001) if re.match(f"[{SPACE}]", chr(i))}
#: A worker remembers the alignment of about this many parts.
REMEMBERED_PARTS = 200_000


class Pair:
    """Both tokenizers, from the text of a ``tokenizer.json`` and the bytes of a model file.

    No token of either crosses from a word to a space or line break after it.  A text is therefore
    aligned in parts of white space and the word that follows, and frequent parts are looked up.
    """

    def __init__(self, definition: str, model: bytes):
        spec = json.loads(definition)
        special = {t["id"] for t in spec["added_tokens"]}
        a_texts = token_texts(definition)
        ranks = {raw: i for i, raw in a_texts.items() if i not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][left + right] for left, right in merges]
        if order != sorted(order):
            raise ValueError("the ids of the byte-level vocabulary must rise in the order of its merges")
        self.definition = definition
        self.fast = tiktoken.Encoding("byte level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^▁{SPACE}][▁\n]", name) for name in names):
            raise ValueError("pieces must not hold a space or line break after other characters")
        self.b_texts = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.lead = len(self.model.encode("a"))
        self.a_size = np.zeros(max(a_texts) + 1, np.int64)
        self.a_size[list(a_texts)] = [len(raw) for raw in a_texts.values()]
        self.b_size = np.array([len(raw) for raw in self.b_texts])
        self.forget()

    @cached_property
    def slow(self) -> Tokenizer:
        slow = Tokenizer.from_str(self.definition)
        slow.encode_special_tokens = True
        return slow

    def _learn(self, parts: list[str]) -> None:
        """Align the parts as one text, and apart from the rest those of which B changes the bytes."""
        text = "".join(parts)
        raw = text.encode()
        # B puts a space before the first word; short texts keep its working memory small
        short = ["a" + "".join(parts[i : i + 2000]) for i in range(0, len(parts), 2000)]
        b = [i for ids in self.model.encode(short, num_threads=1) for i in ids[self.lead :]]
        if b"".join(map(self.b_texts.__getitem__, b)) != raw:
            if len(parts) == 1:
                self._keep(parts, [[]] * 4, [[0]] * 4, changed=True)
            else:
                self._learn(parts[: len(parts) // 2])
                self._learn(parts[len(parts) // 2 :])
            return
        a = (self.slow.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text) else self.fast.encode_ordinary(text))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_cut, b_cut = common_cuts(a_ends.tolist(), b_ends.tolist())
        end = np.cumsum([len(part.encode()) for part in parts])
        groups = np.searchsorted(a_ends[np.array(a_cut) - 1], end) + 1  # every part ends with a group
        self._keep(parts, (a, b, np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)),
                   (np.searchsorted(a_ends, end) + 1, np.searchsorted(b_ends, end) + 1, groups, groups))

    def _keep(self, parts: list[str], values: Sequence[Sequence[int]], ends: Sequence[Sequence[int]], changed: bool = False) -> None:
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.changed = np.r_[self.changed, np.full(len(parts), changed)]
        for k in range(4):
            self.ends[k] = np.r_[self.ends[k], len(self.values[k]) + np.asarray(ends[k], np.int64)]
            self.values[k] = np.r_[self.values[k], np.asarray(values[k], np.int32)]

    def forget(self) -> None:
        """Start with no known parts: where each stands in the arrays, and whether B changes it."""
        self.known: dict[str, int] = {}
        self.changed = np.zeros(0, bool)
        self.values = [np.zeros(0, np.int32) for _ in range(4)]
        self.ends = [np.zeros(1, np.int64) for _ in range(4)]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Ids of A and of B, and how many of each every group takes, for each text after one space."""
        if len(self.known) > REMEMBERED_PARTS or len(self.values[0]) > 8 * REMEMBERED_PARTS:
            self.forget()
        cut = [PARTS.findall(" " + text) if text else [] for text in texts]
        parts = list(chain.from_iterable(cut))
        new = list(set(parts) - self.known.keys())
        closed = [part for part in new if part[-1] not in WHITE_SPACE]
        for some in [closed] * bool(closed) + [[part] for part in new if part[-1] in WHITE_SPACE]:
            self._learn(some)  # white space at the end of a text must not meet the next part
        row = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        text = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        changed = np.bincount(text[self.changed[row]], minlength=len(texts)) > 0
        row, text = row[~changed[text]], text[~changed[text]]
        first, out = np.searchsorted(text, np.arange(len(texts) + 1)), []
        for values, ends in zip(self.values, self.ends):
            size = ends[row + 1] - ends[row]
            done = np.r_[0, np.cumsum(size)]
            at = np.repeat(ends[row] - done[:-1], size) + np.arange(done[-1])
            out.append(pa.ListArray.from_arrays(pa.array(done[first].astype(np.int32)), pa.array(values[at])))
        return out


def common_cuts(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """For each byte at which tokens of both lists end, how many tokens of each end by then."""
    a_at = dict(zip(a_ends, range(1, len(a_ends) + 1)))
    b_at = dict(zip(b_ends, range(1, len(b_ends) + 1)))
    common = sorted(a_at.keys() & b_at.keys())
    return list(map(a_at.__getitem__, common)), list(map(b_at.__getitem__, common))


@cache
def _tokenizers(definition, model) -> Pair:
    """One pair for each Python worker and pair of broadcast variables."""
    return Pair(definition.value, model.value)


def _aligner(spark: SparkSession, byte_file: str, piece_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    with open(byte_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        files = spark.sparkContext.broadcast(definition.read()), spark.sparkContext.broadcast(model.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files)
        for batch in pieces(batches, "text"):
            columns = both.align([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "a_ids", "b_ids", "a_counts", "b_counts"])
        both.forget()  # the worker goes on to other tasks

    return run


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The tokens of every text under both tokenizers, and how many each group takes of them.

    Columns: doc_id, a_ids, b_ids, and a_counts and b_counts, which have one number a group.  A
    space is put before the text, as B does.  Strings of special tokens are plain text.  A NULL or
    empty text, or one that B changes (it knows no character for itself, or drops it), has four
    empty arrays.  Other columns of ``docs`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _aligner(docs.sparkSession, byte_file, piece_file),
        "doc_id long, a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>")


def rows_at_a_time(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in short runs of rows, so that the links of few documents are held at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy()


def _written(batch: pa.RecordBatch, names: list[bytes]) -> list[bytes]:
    """``a1,a2|b1;a3|b2,b3`` for each document.  ``names`` holds every id before ',', '|' and ';'."""
    sizes = {side: _flat(batch, f"{side}_counts").astype(np.int64) for side in "ab"}
    ends = {side: np.cumsum(sizes[side]) for side in "ab"}
    which = np.empty(sum(int(size.sum()) for size in sizes.values()), np.int64)
    others = {"a": ends["b"] - sizes["b"], "b": ends["a"]}  # tokens of the other side that come before
    for side, mark in (("a", 1), ("b", 2)):
        token = _flat(batch, f"{side}_ids") * 3
        token[ends[side] - 1] += mark
        which[np.arange(len(token)) + np.repeat(others[side], sizes[side])] = token
    which, edge = which.tolist(), (batch.column("a_ids").offsets.to_numpy().astype(np.int64) + batch.column("b_ids").offsets.to_numpy())
    edge = (edge - edge[0]).tolist()
    return [b"".join(map(names.__getitem__, which[start:end]))[:-1] for start, end in zip(edge, edge[1:])]


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its numbers of tokens, the packed pairs that it links, and the digest of its groups."""
    names, squeeze = [b"%d%c" % (i, mark) for i in range(1 << 17) for mark in b",|;"], zstandard.ZstdCompressor(level=1)
    for batch in batches:
        # the groups of a document take all its tokens, and the last ones of a group are linked
        a, b = (_flat(batch, f"{side}_ids")[np.cumsum(_flat(batch, f"{side}_counts")) - 1].astype(np.int64) for side in "ab")
        pairs, edge = (b << 32 | a).tobytes(), (8 * batch.column("a_counts").offsets.to_numpy().astype(np.int64)).tolist()
        links = [squeeze.compress(pairs[start:end]) for start, end in zip(edge, edge[1:])]
        sizes = [pa.array(np.diff(batch.column(f"{side}_ids").offsets.to_numpy()).astype(np.int64)) for side in "ab"]
        digests = [hashlib.sha256(x).hexdigest() if x else "" for x in _written(batch, names)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sizes, pa.array(links, pa.binary()), pa.array(digests, pa.string())],
                                         names=["doc_id", "n_a", "n_b", "links", "groups_sha256"])


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of all documents, and where those of each start."""
    expand = zstandard.ZstdDecompressor()
    packed = [expand.decompress(x) for x in batch.column("links").to_pylist()]
    return np.frombuffer(b"".join(packed), np.int64), np.cumsum([0, *(len(x) // 8 for x in packed)])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_at_a_time(batches):
        pair, times = np.unique(_pairs(batch)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], names=["pair", "times"])


def alignment_digests(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document how its groups look and how usual its links are in the corpus.

    Columns: doc_id, n_a, n_b, n_groups, n_links; n_best, the links to the A token that the B token
    is linked with most often (ties included); count_sum, the corpus-wide counts of its links added
    up; groups_sha256 of the ids written as ``a1,a2|b1;a3|b2,b3``, '' for a text without tokens.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "token-alignment")
    align = _aligner(spark, byte_file, piece_file)
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(lambda batches: _summary(align(batches)), "doc_id long, n_a long, n_b long, links binary, groups_sha256 string")
     .write.parquet(folder))
    aligned = spark.read.parquet(folder)
    counted = (aligned.select("links").mapInArrow(_count_links, "pair long, times long")
               .groupBy("pair").agg(F.sum("times").alias("links")).toArrow().sort_by("pair"))
    pair, links = (counted.column(k).to_numpy() for k in range(2))
    first = np.flatnonzero(np.r_[True, np.diff(pair >> 32) != 0]) if len(pair) else np.zeros(0, np.int64)
    most = np.repeat(np.maximum.reduceat(links, first), np.diff(np.r_[first, len(pair)])) if len(pair) else links
    table = spark.sparkContext.broadcast((pair, links, (links == most).astype(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = table.value
        for batch in rows_at_a_time(batches):
            pairs, edge = _pairs(batch)
            at = np.searchsorted(known, pairs)
            n_groups, n_best, count_sum = (pa.array(np.diff(np.r_[0, np.cumsum(x)][edge])) for x in (np.ones(len(at), np.int64), best[at], links[at]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("doc_id", "n_a", "n_b")), n_groups, n_groups, n_best, count_sum, batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
