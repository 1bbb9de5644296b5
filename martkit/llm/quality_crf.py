"""Document quality from a linear-chain conditional random field over its lines.

Every line is good or bad.  Its log-odds come from features of the line and of its two
neighbours, and a transition weight ties each line to the next.  Forward-backward gives
each line's probability of being good; their mean, weighted by line length, becomes the
document's score through a logistic curve fitted on the same labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import WHITE, Texts, byte_set, pieces
from martkit.llm.training import in_held_out_fold, labelled_sample

CLASSES = [byte_set("#*$%&<>"), byte_set("|"), byte_set("!?"), byte_set(bytes(range(65, 91))),
           byte_set("0123456789"), byte_set(".,;:"), byte_set(bytes(range(128, 256)))]


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, line lengths, and text numbers.

    An empty text has one empty line.
    """
    starts, ends, owner = texts.lines()
    length = ends - starts
    word_starts, word_ends = texts.spans(WHITE)
    words = texts.hashes(word_starts, word_ends)
    line = np.searchsorted(starts, word_starts, "right") - 1
    n_words = np.bincount(line, minlength=len(starts))
    doubled = np.bincount(line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])], minlength=len(starts))
    order = np.argsort(words + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), kind="stable")
    again = (words[order][1:] == words[order][:-1]) & (line[order][1:] == line[order][:-1])
    repeated = np.bincount(line[order][1:][again], minlength=len(starts))
    per_word = np.maximum(n_words, 1)
    own = np.stack([*(np.minimum(texts.count(c, starts, ends) / per_word, 8.0) for c in CLASSES),
                    np.log1p(n_words), doubled / per_word, repeated / per_word * (n_words > 4),
                    np.minimum(length / per_word, 40.0) / 10, n_words == 0], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = owner[1:] == owner[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), length, owner


def chain_marginals(odds: np.ndarray, first: np.ndarray, transition: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward for many chains at once.

    ``odds``: log-odds of good for each line, chains end to end; ``first``: where each chain
    starts, and the end.  Equal neighbours gain ``transition``.  Returns each line's
    probability of good, the expected number of equal neighbours and the log of the
    partition sum, both per chain.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, size = first[:-1][order], sizes[order]
    good = np.stack([np.zeros(len(odds)), odds], axis=1)
    tie = transition * np.eye(2)
    forward, backward = np.zeros_like(good), np.zeros_like(good)
    longest = int(size[0]) if len(size) else 0
    active = [int(n) for n in np.searchsorted(-size, -np.arange(longest), "left")]
    step = lambda m: np.logaddexp(m[:, :1] + tie[0], m[:, 1:] + tie[1])
    for t in range(longest):
        at = start[: active[t]] + t
        forward[at] = good[at] + (step(forward[at - 1]) if t else 0)
    for t in range(longest - 2, -1, -1):
        at = start[: active[t + 1]] + t
        backward[at] = step(backward[at + 1] + good[at + 1])
    total = np.logaddexp(*(forward + backward).T)
    partition = total[first[:-1]]
    marginal = np.exp(forward[:, 1] + backward[:, 1] - total)
    inner = np.ones(len(odds), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    equal = np.exp(np.logaddexp(*(forward[at - 1] + good[at] + backward[at] + transition).T) - total[at])
    chain = np.repeat(np.arange(len(sizes)), sizes)
    return marginal, np.bincount(chain[at], equal, minlength=len(sizes)), partition


@dataclass(frozen=True)
class LineField:
    """Fitted weights: features, transition, and the curve from mean line to document score."""

    weights: np.ndarray
    transition: float
    slope: float
    offset: float

    def line_probabilities(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return chain_marginals(features @ self.weights, first, self.transition)[0]

    def document_scores(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each text, each line's probability of being good, and where texts start."""
        features, length, owner = line_features(texts)
        first = np.searchsorted(owner, np.arange(texts.n + 1))
        lines = self.line_probabilities(features, first)
        return _curve(_mean_line(lines, length, owner, texts.n), self.slope, self.offset), lines, first


def _mean_line(lines: np.ndarray, length: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    weight = length + 1.0
    return np.bincount(owner, lines * weight, minlength=n) / np.maximum(np.bincount(owner, weight, minlength=n), 1)


def _curve(mean: np.ndarray, slope: float, offset: float) -> np.ndarray:
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return 1 / (1 + np.exp(-(slope * np.log(mean / (1 - mean)) + offset)))


def fit_field(features: np.ndarray, length: np.ndarray, owner: np.ndarray, label: np.ndarray,
              steps: int = 200, penalty: float = 1e-3) -> LineField:
    """Maximum likelihood with Adam; every line of a document carries the document's label."""
    n = len(label)
    first = np.searchsorted(owner, np.arange(n + 1))
    target, chain_length = label[owner].astype(float), np.diff(first)
    weights = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    scale = features.std(axis=0) + 1e-3
    scaled = features / scale
    for step in range(1, steps + 1):
        lines, equal, _ = chain_marginals(scaled @ weights[:-1], first, weights[-1])
        gradient = np.r_[scaled.T @ (target - lines), (chain_length - 1 - equal).sum()] / len(lines) - penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    lines = chain_marginals(scaled @ weights[:-1], first, weights[-1])[0]
    x = np.clip(_mean_line(lines, length, owner, n), 1e-4, 1 - 1e-4)
    x = np.stack([np.log(x / (1 - x)), np.ones(n)], axis=1)
    curve = np.zeros(2)
    for _ in range(25):  # Newton's method, with a little shrinkage so that it always converges
        p = 1 / (1 + np.exp(-x @ curve))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-1
        curve = curve + np.linalg.solve(hessian, x.T @ (label - p) - 1e-1 * curve)
    return LineField((weights[:-1] / scale), float(weights[-1]), float(curve[0]), float(curve[1]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 3_000) -> LineField:
    """Fit on at most ``rows`` labelled documents outside the held-out fold.

    Without any labelled document every score is one half.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            x, length, owner = line_features(Texts(batch.column("text")))
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                 pa.array([length[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                names=["doc_id", "label", "features", "length"])

    sample = (labelled_sample(docs, labels, "quality", rows)
              .mapInArrow(features, "doc_id long, label int, features binary, length binary")
              .toPandas().sort_values("doc_id", kind="stable"))
    if sample.empty:
        return LineField(np.zeros(3 * (len(CLASSES) + 5) + 1), 0.0, 0.0, 0.0)
    length = [np.frombuffer(x, np.int64) for x in sample["length"]]
    x = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(sum(map(len, length)), -1)
    return fit_field(x, np.concatenate(length), np.repeat(np.arange(len(length)), [len(n) for n in length]),
                     sample["label"].to_numpy())


def score_documents(docs: DataFrame, field: LineField, text: str = "text", score: str = "quality_score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 for every row, computed over its whole text.

    NULL and empty texts count as one empty line.  A column called ``score`` is replaced.
    """
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in pieces(batches):
            yield pa.array(field.document_scores(Texts(column))[0], pa.float64())

    return docs.withColumn(score, F.arrow_udf(scores, "double")(F.col(text)))


def label_lines(docs: DataFrame, field: LineField, text: str = "text", lines: str = "line_quality") -> DataFrame:
    """``docs`` with the probability of being good of each line, in order."""
    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in pieces(batches):
            _, lines, first = field.document_scores(Texts(column))
            yield pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(lines))

    return docs.withColumn(lines, F.arrow_udf(probabilities, "array<double>")(F.col(text)))


def quality_table(docs: DataFrame, labels: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Score and verdict of every document, and whether its label was kept from the fit."""
    return score_documents(docs.select("doc_id", "text"), fit(docs, labels), score="score").select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= least_score, 1).otherwise(0).alias("predicted"))
