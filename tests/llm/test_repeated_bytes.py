"""Repeated bytes agree with a search for every 100-byte string."""

import hashlib
import random

from martkit.llm.repeated_bytes import WIDTH, remove_repeated_bytes


def brute_force(texts):
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - WIDTH + 1):
            if raw[i : i + WIDTH] in seen:
                gone[i : i + WIDTH] = b"\1" * WIDTH
            seen.add(raw[i : i + WIDTH])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_a_search_for_every_string(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (16, 20, 25, 30, 60, 200)]
    texts = {0: None, 1: "", 2: "short", 3: "x" * 500, 4: "ab" * 300, 5: "x" * 99, 6: "x" * 100, 7: text(3000)}
    for i in range(8, 90):
        parts = [text(rng.randint(0, 60)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randint(1, 6))]
        texts[i] = "".join(parts)
    for i in range(90, 110):
        texts[i] = texts[rng.randint(8, 89)]
    texts[110] = texts[7][:4000] + "!" + texts[7][4000:]
    rows = list(texts.items())
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, packed string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()}
    assert found == brute_force(texts)
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
