"""Document scores from masked pseudo-likelihood.

A small network predicts every token from two tokens on either side of it; a document's
score is the sum of the log-probabilities of all its tokens.  Texts fall into runs of
letters, digits and signs.  Frequent runs are tokens of their own; others are cut into pieces
of three bytes, and pieces that are rare too into bytes.  So every text is encoded whole, and
a made-up word costs as much as its spelling is unusual.  Probabilities are normalised over all tokens in two steps, as in an
adaptive softmax: first over the most frequent runs and the classes of the others, then
within the class.

The network is trained where the documents are.  Every task learns from all its texts, in
each of which it masks one token in eight, as is usual for masked
language models.  Spark averages what the tasks learned, row by row; so the work is spread however large
the corpus is, and only the averaged network, whose size is fixed, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import WHITE, Texts, byte_set, pieces

#: Runs predicted at once, members of a class, and classes of further runs.
FREQUENT, MEMBERS, RUN_CLASSES = 64, 128, 64
#: Runs come first, by frequency; then the single bytes after white space and those after another byte.
RUNS = FREQUENT + MEMBERS * RUN_CLASSES
PIECE = 3
SLOTS = 1 << 18
TOKENS = RUNS + 2 * 256
EDGE = TOKENS  # stands beyond either end of a text
HEAD = FREQUENT + (TOKENS - FREQUENT) // MEMBERS
PLACES = (-2, -1, 1, 2)
#: Rows of the network: a vector for each token in each place, then those of the predictions.
HEAD_ROW = len(PLACES) * (TOKENS + 1)
MEMBER_ROW = HEAD_ROW + HEAD
ROWS = MEMBER_ROW + TOKENS - FREQUENT
#: Each row has a vector, a constant and the sum of its squared gradients.
DEPTH = 15
BATCH, RATE = 4096, 0.3
#: Of so many tokens one is masked in training; scores mask each in turn.
MASKED = 8
#: The corpus is learned in parts of so many sixteenths; the tasks' networks are averaged after each.
PARTS = (1, 5, 10)


#: White space, letters with all bytes above ASCII, digits, and signs.
KIND = np.full(256, 3, np.int8)
KIND[byte_set(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))] = 1
KIND[byte_set("0123456789")] = 2
KIND[WHITE] = 0


def runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of one kind, and whether each opens a word."""
    kind = np.r_[KIND[texts.data], np.int8(-1)]
    edge = np.r_[True, kind[1:] != kind[:-1]]
    edge[texts.offsets] = True
    bounds = np.flatnonzero(edge)
    inside = kind[bounds[:-1]] > 0
    starts, ends = bounds[:-1][inside], bounds[1:][inside]
    first = np.zeros(len(kind), bool)
    first[texts.offsets] = True
    return starts, ends, first[starts] | (kind[starts - 1] == 0)


def cut(starts: np.ndarray, ends: np.ndarray, opens: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans in pieces, each span in pieces of its own width."""
    n = -(-(ends - starts) // width)
    span = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(span)) - (np.cumsum(n) - n)[span]
    starts = starts[span] + inner * width[span]
    return starts, np.minimum(starts + width[span], ends[span]), opens[span] & (inner == 0)


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, opens: np.ndarray) -> np.ndarray:
    return texts.hashes(starts, ends) ^ opens.astype(np.uint64)


class Vocabulary:
    """The runs and pieces that are tokens, given by their hashes, most frequent first.

    A hash is looked up by its last bits; of two with the same ones the more frequent is a token.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.r_[hashes, np.uint64(0)]
        self.slots = np.full(SLOTS, len(hashes), np.int32)
        self.slots[(hashes % np.uint64(SLOTS))[::-1]] = np.arange(len(hashes))[::-1]

    def find(self, texts: Texts, *spans: np.ndarray) -> np.ndarray:
        """The token of each span, or -1."""
        hashes = span_hashes(texts, *spans)
        token = self.slots[hashes & np.uint64(SLOTS - 1)]
        return np.where(self.hashes[token] == hashes, token, -1)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, the text number of each, and how many words each text has."""
        texts = Texts(column)
        spans = runs(texts)
        for width in (PIECE, 1):
            spans = cut(*spans, np.where(self.find(texts, *spans) >= 0, spans[1] - spans[0], width))
        starts, _, opens = spans
        token, owner = self.find(texts, *spans), texts.owner(starts)
        return (np.where(token >= 0, token, RUNS + 256 * ~opens + texts.data[starts]), owner,
                np.bincount(owner[opens], minlength=texts.n))


def common_runs(docs: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The most frequent runs and pieces of runs over all documents, and how often each occurs."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, n = count_runs(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["run", "n"])

    top = (docs.select("text").mapInArrow(counts, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
           .where("n > 1").orderBy(F.desc("n"), "run").limit(RUNS).toArrow())
    return Vocabulary(top["run"].to_numpy().view(np.uint64)), top["n"].to_numpy()


def count_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs, and of the pieces of longer ones, with their counts."""
    texts = Texts(column)
    whole = runs(texts)
    longer = [x[whole[1] - whole[0] > PIECE] for x in whole]
    parts = cut(*longer, np.full(len(longer[0]), PIECE))
    return np.unique(np.r_[span_hashes(texts, *whole), span_hashes(texts, *parts)], return_counts=True)


def neighbours(token: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each token the rows of those around it in the same text."""
    out = np.full((len(token), len(PLACES)), EDGE)
    for k, step in enumerate(PLACES):
        here, there = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        out[here, k] = np.where(owner[here] == owner[there], token[there], EDGE)
    return out + np.arange(len(PLACES)) * (TOKENS + 1)


def untrained(counts: np.ndarray, seed: int = 5) -> np.ndarray:
    """A network that predicts every run by its frequency alone."""
    net = np.zeros((ROWS, DEPTH + 2), np.float32)
    net[:HEAD_ROW, :DEPTH] = np.random.default_rng(seed).normal(0, 0.3, (HEAD_ROW, DEPTH))
    often = np.full(TOKENS, 1e-9)  # places without a run
    often[: len(counts)] = counts
    often[RUNS:] = (0.1 * counts.sum() + 1) / 512
    net[HEAD_ROW:MEMBER_ROW, DEPTH] = np.log(np.r_[often[:FREQUENT], often[FREQUENT:].reshape(-1, MEMBERS).sum(axis=1)])
    net[MEMBER_ROW:, DEPTH] = np.log(often[FREQUENT:])
    return net


def predict(net: np.ndarray, around: np.ndarray, token: np.ndarray, learn: bool = False) -> np.ndarray:
    """Log-probability of each token between its neighbours; ``learn`` then improves ``net`` in place."""
    inner = np.tanh(sum(net.take(around[:, k], axis=0) for k in range(len(PLACES)))[:, :-1])
    inner[:, -1] = 1  # meets the constants
    out, back, changes = np.zeros(len(token), np.float32), np.zeros_like(inner), []

    def choose(among: slice, rows: np.ndarray | slice, right: np.ndarray) -> None:
        x, w = inner[rows], net[among, :-1]
        p = w @ x.T
        p -= p.max(axis=0)
        at = right, np.arange(len(x))
        own = p[at]
        np.exp(p, out=p)
        total = p.sum(axis=0)
        out[rows] += own - np.log(total)
        if learn:
            p /= total
            p[at] -= 1
            back[rows] += p.T @ w
            changes.append((among, p @ x))

    group, member = np.divmod(token - FREQUENT, MEMBERS)
    choose(slice(HEAD_ROW, MEMBER_ROW), slice(None), np.where(token < FREQUENT, token, FREQUENT + group))
    order = np.argsort(group.astype(np.int16), kind="stable")
    bounds = np.searchsorted(group[order], np.arange(HEAD - FREQUENT + 1))
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        rows = order[bounds[k] : bounds[k + 1]]
        choose(slice(MEMBER_ROW + k * MEMBERS, MEMBER_ROW + (k + 1) * MEMBERS), rows, member[rows])
    if learn:
        back *= 1 - inner**2
        flat = around.ravel()
        order = np.argsort(flat, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(flat[order]) > 0])
        changes.append((flat[order[starts]], np.add.reduceat(back[order // len(PLACES)], starts, axis=0)))
        for rows, change in changes:
            energy = net[rows, -1] + np.einsum("ij,ij->i", change, change) / DEPTH
            net[rows, :-1] -= change * (RATE / np.sqrt(energy + 1e-6))[:, None]
            net[rows, -1] = energy
    return out


def train(docs: DataFrame, vocabulary: Vocabulary, net: np.ndarray) -> np.ndarray:
    """The network after learning from every document once."""
    names = [f"w{k}" for k in range(DEPTH + 2)]
    part, done = F.pmod(F.xxhash64("doc_id"), F.lit(sum(PARTS))), 0
    for size in PARTS:
        start = docs.sparkSession.sparkContext.broadcast(net)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, rng = start.value.copy(), np.random.default_rng(7)
            for batch in pieces(batches, "text"):
                token, owner, _ = vocabulary.encode(batch.column("text"))
                around, order = neighbours(token, owner), rng.permutation(len(token))[: -(-len(token) // MASKED)]
                for k in range(0, len(order), BATCH):
                    predict(own, around[order[k : k + BATCH]], token[order[k : k + BATCH]], learn=True)
            rows = np.flatnonzero(own[:, -1] != start.value[:, -1])
            for k in range(0, len(rows), 10_000):
                some = rows[k : k + 10_000]
                yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *map(pa.array, own[some].T.copy())], names=["row", *names])

        learned = (docs.where((part >= done) & (part < done + size)).select("text")
                   .mapInArrow(learn, "row int, " + ", ".join(f"{name} float" for name in names))
                   .groupBy("row").agg(*(F.avg(name).cast("float").alias(name) for name in names)).toArrow())
        net = net.copy()
        net[learned["row"].to_numpy()] = np.stack([learned[name].to_numpy() for name in names], axis=1)
        done += size
    return net


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Train on all of ``docs`` and score each: (doc_id, n_words, log_likelihood, mean_log_likelihood).

    The mean is over words.  Texts without words have log_likelihood 0 and no mean.
    """
    vocabulary, counts = common_runs(docs)
    net = docs.sparkSession.sparkContext.broadcast(train(docs, vocabulary, untrained(counts)))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            token, owner, words = vocabulary.encode(batch.column("text"))
            around = neighbours(token, owner)
            each = [predict(net.value, around[k : k + 4 * BATCH], token[k : k + 4 * BATCH]) for k in range(0, len(token), 4 * BATCH)]
            total = np.bincount(owner, np.concatenate(each) if each else None, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(total.astype(float))],
                                             names=["doc_id", "n_words", "log_likelihood"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scores, "doc_id long, n_words long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
