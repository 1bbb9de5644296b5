"""The codec gives the ids and texts that the tokenizers library gives."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as f:
        return bpe.Vocabulary(f.read())


def _ids(vocabulary, text):
    import numpy as np
    return np.frombuffer(vocabulary.encode([text])[0], np.int32).tolist()


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aehlnorst ' \n", max_size=80),
                 st.text("abc01 .,!=-_", max_size=80)))
def test_any_text_encodes_as_the_library_does(text):
    vocabulary, tokenizer = _shared()
    assert _ids(vocabulary, text) == tokenizer.encode(text, add_special_tokens=False).ids


_cache = []


def _shared():
    if not _cache:
        with open(PATH, encoding="utf-8") as f:
            _cache.append((bpe.Vocabulary(f.read()), Tokenizer.from_file(PATH)))
    return _cache[0]


def test_every_token_text_encodes_as_the_library_does(vocabulary, tokenizer):
    words = [raw.decode() for raw in vocabulary.bytes if raw.isascii()]
    assert [_ids(vocabulary, w) for w in words] == [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]


def test_documents_round_trip(spark, tokenizer):
    texts = [None, "", " ", "plain words, and more", "a<|endoftext|>b", "\n\n  tabs\t\tend  ", "żółć 漢字 🎉 é",
             "word " * 50_000, "x" * 5_000, "plain words, and more"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = {r.doc_id: r for r in bpe.round_trip_digests(docs, PATH).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_documents(docs, PATH).columns == ["doc_id", "text", "token_ids"]
    assert bpe.encode_documents(docs.limit(0), PATH).count() == 0
