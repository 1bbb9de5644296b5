"""Aligned tokens agree with a plain comparison of both token lists."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from martkit.llm.bpe import token_texts
from martkit.llm.token_alignment import align_documents, alignment_digests, common_cuts

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = {0: None, 1: "", 2: " ", 3: "a  b", 4: "Straße naïve 😀 � x", 5: "one\n\ntwo\tthree ", 6: "a ▁ b", 7: "<s>x</s><|endoftext|>",
         8: "unbelievable tokenization of internationalisation, 12345 times", 9: "unbelievable tokenization", 10: "\n" * 60_000, 11: "z" * 40_000,
         12: "a\x00b", 13: "unbelievable tokenization", 14: "é̂ 한국어 עברית"}

SIGNS = ["a", "The", "tokenis", "ation", "1", "23", ".", "'s", "é", "한", "😀", "\u00a0", "\u3000", "\x85", "\x1c", "\r", " ", "  ", "\n", "\t", "<s>", "▁"]
TEXTS |= {i: "".join(random.Random(i).choices(SIGNS[: -1 if i % 9 else None], k=i % 37)) for i in range(20, 400)}


def plain(texts):
    a_model, b_model = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a_model.encode_special_tokens = True
    with open(BYTE_FILE, encoding="utf-8") as f:
        a_text = token_texts(f.read())
    out, links = {}, {}
    for i, text in texts.items():
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        b_text = [bytes([int(p[3:5], 16)]) if b_model.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [b_model.id_to_piece(t)]]
        if not text or b"".join(b_text) != (" " + text).encode():
            a, b, b_text = [], [], []
        groups, left, right, x, y = [], [], [], 0, 0
        a_rest, b_rest = list(a), list(zip(b, b_text))
        while a_rest or b_rest:
            if x <= y and a_rest:
                left.append(a_rest.pop(0))
                x += len(a_text[left[-1]])
            else:
                token, raw = b_rest.pop(0)
                right.append(token)
                y += len(raw)
            if x == y:
                groups.append((left, right))
                left, right = [], []
        out[i], links[i] = (len(a), len(b), groups), [(g[0][-1], g[1][-1]) for g in groups]
    total = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    rows = {}
    for i, (n_a, n_b, groups) in out.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows[i] = (n_a, n_b, len(groups), len(links[i]), sum(total[p] == most[p[1]] for p in links[i]), sum(total[p] for p in links[i]),
                   hashlib.sha256(written.encode()).hexdigest() if groups else "")
    return rows


def test_digests_agree_with_a_plain_comparison(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in TEXTS.items()], "doc_id long, text string, a_ids int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment_digests(docs, BYTE_FILE, PIECE_FILE).collect()}
    expected = plain(TEXTS)
    assert found == expected
    assert expected[6] == (0, 0, 0, 0, 0, 0, "") and expected[8][2] > 5


def test_cuts():
    assert common_cuts([2, 5, 6, 9], [5, 7, 8, 9]) == ([2, 4], [1, 4])
    assert common_cuts([], []) == ([], [])


@pytest.mark.parametrize("query", [align_documents, alignment_digests])
def test_empty_table(spark, query):
    assert query(spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE, PIECE_FILE).count() == 0
