"""Periodic runs agree with a search over every start, end and period."""

import hashlib
import random
import re

import numpy as np
import pytest

from martkit.llm.periodic_runs import LEAST_WORDS, find_runs, periodic_runs, run_digests


def brute_force(words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(LEAST_WORDS, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i) + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def sample_texts():
    rng = random.Random(11)
    texts = {0: None, 1: "", 2: "\n \t", 3: "one", 4: "x " * 11, 5: "x " * 12, 6: "x y " * 40, 7: "a b c a b c d " * 9}
    for i in range(8, 150):
        size = rng.randint(0, 120)
        letters = "ab" if i % 3 else "abcdefgh"
        words = [rng.choice(letters) for _ in range(size)]
        for _ in range(rng.randint(0, 3)):
            part, at = [rng.choice(letters) for _ in range(rng.randint(1, 9))], rng.randint(0, len(words))
            words[at:at] = (part * 12)[: rng.randint(5, 60)]
        texts[i] = rng.choice([" ", "\n", "  "]).join(words)
    texts[150] = texts[149]
    return texts


@pytest.mark.parametrize("letters", ["ab", "abcdef"])
def test_finds_every_run_of_random_words(letters):
    rng = random.Random(len(letters))
    texts = [[rng.choice(letters) for _ in range(rng.randint(0, 70))] for _ in range(200)]
    first = np.cumsum([0, *map(len, texts)])
    start, end, period = find_runs(np.array([ord(w) for t in texts for w in t]), first)
    expected = [(int(first[k]) + s, int(first[k]) + s + n, p) for k, t in enumerate(texts) for s, n, p in brute_force(t)]
    assert list(zip(start.tolist(), end.tolist(), period.tolist())) == expected


def test_table_of_runs(spark):
    texts = sample_texts()
    rows = [(i, t, 0, "other") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, start string").repartition(3)
    found = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, row = brute_force(words), found[i]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0


def test_long_text(spark):
    words = [str(k * k % 9973) for k in range(60_000)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 60_000, 9973)] and row.collapsed == " ".join(words[:9973])
