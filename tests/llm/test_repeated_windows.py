"""Repeated word windows agree with a search for every run of 13 words."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import repeated_windows
from martkit.llm.repeated_windows import WIDTH, kept_digests, remove_repeated_windows


def brute_force(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - WIDTH + 1):
            first.setdefault(tuple(words[i][k : k + WIDTH]), i)
    out = {}
    for i, found in words.items():
        gone = set()
        for k in range(len(found) - WIDTH + 1):
            if first[tuple(found[k : k + WIDTH])] < i:
                gone.update(range(k, k + WIDTH))
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        out[i] = (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def sample_texts():
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcé\x85") for _ in range(rng.randint(1, 3)))
    text = lambda n: "".join(word() + rng.choice([" ", "  ", "\n", "\t ", "\x0b"]) for _ in range(n))
    passages = [text(n) for n in (12, 13, 14, 20, 60, 300)]
    texts = {0: None, 1: "", 2: " \n ", 3: "short", 4: "x " * 500, 5: "x\n" * 12, 6: "x " * 14, 7: "a b " * 200, 8: text(4000)}
    for i in range(9, 90):
        texts[i] = " ".join(text(rng.randint(0, 50)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randint(1, 6)))
    for i in range(90, 120):
        texts[i] = texts[rng.randint(9, 89)]
    texts[-5] = texts[8][:5000]
    return texts


@pytest.mark.parametrize("rows_at_once", [repeated_windows.ROWS_AT_ONCE, 3])
def test_matches_a_search_for_every_window(spark, monkeypatch, rows_at_once):
    texts = sample_texts()
    rows = list(texts.items())
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, packed string, start int").repartition(5)
    if rows_at_once == 3:  # every minimiser with several stretches then fills a part
        monkeypatch.setattr(repeated_windows, "_count", small_parts)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in kept_digests(remove_repeated_windows(docs)).collect()}
    assert found == brute_force(texts)


def small_parts(batches):
    """Count in a worker whose parts hold three stretches."""
    from martkit.llm import repeated_windows as module
    module.ROWS_AT_ONCE = 3
    try:
        yield from module._count(piece.slice(k, 1) for piece in batches for k in range(len(piece)))
    finally:
        module.ROWS_AT_ONCE = 40_000


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_stretch_is_shuffled_as_few_bytes_besides_its_words():
    ids = np.array([7, -3, 2**40, 0])
    texts = [" ".join(f"word{i}x{k}" for i in range(40)) for k in range(3)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(texts)], names=["doc_id", "text"])
    packed = pa.concat_batches(list(repeated_windows._pack(iter([batch]))))
    rows = repeated_windows._unpack(packed)
    first, n = (f(np.array(rows["place"])) for f in (lambda p: p >> 24, lambda p: p & 0xFFFFFF))
    of = dict(zip(ids.tolist(), texts))
    assert set(rows["doc_id"].to_pylist()) == {7, -3, 2**40}
    assert rows["words"].to_pylist() == [" ".join(of[i].split(" ")[a : a + m + 12]).encode() for i, a, m in zip(rows["doc_id"].to_pylist(), first, n)]
    assert packed.num_columns == 1 and packed.nbytes - rows["words"].nbytes <= 17 * len(rows)
    assert repeated_windows._unpack(packed.slice(2, 3)).equals(rows.slice(2, 3)) and len(repeated_windows._unpack(packed.slice(0, 0))) == 0
