"""Quality rules: a decision list learned from labelled document statistics.

Sequential covering adds one rule at a time.  A rule is a conjunction of thresholds on
per-word rates; it is grown on two thirds of the examples still uncovered, pruned on the
other third, and kept while it finds more bad documents than good ones there.  The list
becomes one ordered ``CASE WHEN`` expression, so applying it needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.packed import Texts, byte_set, pieces, windows
from martkit.llm.training import labelled_sample

SYMBOLS = byte_set("#*$%&|<>")
SHOUTS = byte_set("!?")
CAPITALS = byte_set(bytes(range(65, 91)))
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80
WHITE_OR_INNER = ~CHARACTER_STARTS | byte_set(b" \t\n\x0b\x0c\r")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled_words",
          "n_capitals", "n_shouts", "n_lines")
STATISTICS = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
#: Rates on which rules put thresholds, each a count divided by the number of words.
RATES = {"symbols_per_word": "n_symbols", "chars_per_word": "word_chars", "repeated_share": "n_repeat_words",
         "doubled_share": "n_doubled_words", "capitals_per_word": "n_capitals", "shouts_per_word": "n_shouts",
         "dup_lines_per_word": "n_dup_lines", "lines_per_word": "n_lines"}


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, n_texts: int, width: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of ``width`` words found twice or more there."""
    window, place = windows(hashes, owner, width)
    window = window + owner[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    again = np.zeros(len(window), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, place[again], 1)
    np.add.at(cover, place[again] + width, -1)
    return np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n_texts)


def text_statistics(column: pa.Array) -> pa.Array:
    """The counts named in COUNTS for each text."""
    texts = Texts(column)
    words, owner = texts.words()
    starts, ends, line_owner = texts.lines()
    spoken = texts.count(~WHITE_OR_INNER, starts, ends) > 0
    lines = texts.hashes(starts[spoken], ends[spoken]) + line_owner[spoken].astype(np.uint64)
    _, first = np.unique(np.stack([lines, line_owner[spoken].astype(np.uint64)]), axis=1, return_index=True) \
        if len(lines) else (None, np.zeros(0, np.int64))
    fresh = np.zeros(len(lines), bool)
    fresh[first] = True
    doubled = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    per_text = lambda where: np.bincount(where, minlength=texts.n)
    found = (per_text(owner), texts.count(~WHITE_OR_INNER), texts.count(SYMBOLS), per_text(line_owner[spoken][~fresh]),
             _repeated_words(words, owner, texts.n), per_text(owner[1:][doubled]),
             texts.count(CAPITALS), texts.count(SHOUTS), per_text(line_owner[spoken]))
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=list(COUNTS))


def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in pieces(batches):
        yield text_statistics(column)


def document_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``statistics``, computed over whole texts.

    NULL and empty texts have zero counts.
    """
    return docs.withColumn("statistics", F.arrow_udf(_statistics, STATISTICS)(F.col(text)))


@dataclass(frozen=True)
class Condition:
    """A rate at or above (``high``) or below a threshold."""

    rate: str
    high: bool
    threshold: float

    def holds(self, rates: dict[str, np.ndarray]) -> np.ndarray:
        return (rates[self.rate] >= self.threshold) == self.high

    def column(self, statistics: Column) -> Column:
        value = statistics[RATES[self.rate]] / F.greatest(statistics["n_words"], F.lit(1))
        return value >= self.threshold if self.high else value < self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document that meets any of them is bad, all others are good."""

    rules: tuple[tuple[Condition, ...], ...]

    def verdict(self, statistics: Column) -> Column:
        """True for good documents, as one ordered conditional expression."""
        out: Column | None = None
        for rule in self.rules:
            met = F.lit(True)
            for condition in rule:
                met = met & condition.column(statistics)
            out = F.when(met, False) if out is None else out.when(met, False)
        return F.lit(True) if out is None else out.otherwise(True)


def _rates(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {rate: counts[count] / np.maximum(counts["n_words"], 1) for rate, count in RATES.items()}


def _met(rule: list[Condition], rates: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    out = rows.copy()
    for condition in rule:
        out &= condition.holds(rates)
    return out


def _grow(rates: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, cuts: int = 64) -> list[Condition]:
    """Add the condition with the most information gained until no good document is met."""
    rule: list[Condition] = []
    while (rows & ~bad).any() and len(rule) < 4:
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, gain = None, 1e-9
        for rate, values in rates.items():
            inside = values[rows]
            for threshold in np.unique(np.quantile(inside, np.linspace(0, 1, cuts))):
                for high in (True, False):
                    met = (inside >= threshold) == high
                    q, m = (met & bad[rows]).sum(), (met & ~bad[rows]).sum()
                    now = q * (np.log2(max(q, 1e-9) / max(q + m, 1)) - np.log2(p / (p + n)))
                    if q and now > gain:
                        best, gain = Condition(rate, high, float(threshold)), now
        if best is None:
            break
        rule.append(best)
        rows = rows & best.holds(rates)
    return rule


def learn_rules(counts: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12) -> DecisionList:
    """A decision list for ``bad`` from the statistics of labelled documents."""
    rates, left = _rates(counts), np.ones(len(bad), bool)
    check = np.arange(len(bad)) % 3 == 2
    rules: list[tuple[Condition, ...]] = []
    worth = lambda rule, rows: ((m := _met(rule, rates, rows)) & bad).sum() - (m & ~bad).sum()
    while len(rules) < most_rules and (left & bad & ~check).any():
        rule = _grow(rates, bad, left & ~check)
        while len(rule) > 1 and worth(rule[:-1], left & check) >= worth(rule, left & check):
            rule = rule[:-1]
        if not rule or worth(rule, left & check) <= 0:
            break
        rules.append(tuple(rule))
        left &= ~_met(rule, rates, left)
    return DecisionList(tuple(rules))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DecisionList:
    """Learn from at most ``rows`` labelled documents; without labels the list is empty."""
    table = (document_statistics(labelled_sample(docs, labels, "quality", rows))
             .select("doc_id", "label", "statistics.*").toPandas().sort_values("doc_id", kind="stable"))
    return learn_rules({name: table[name].to_numpy() for name in COUNTS}, table["label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: DecisionList, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Statistics of every document with two verdicts.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of
    them in repeated five-word windows.  ``kept``: not so, and good by the learned rules.
    """
    s = F.col("statistics")
    failed = (s.n_words < least_words) | (100 * s.n_repeat_words > most_repeated * s.n_words)
    return (document_statistics(docs.select("doc_id", "text"))
            .select("doc_id", *(s[name].alias(name) for name in COUNTS[:5]), failed.alias("base_failed"),
                    (~failed & rules.verdict(s)).alias("kept")))
