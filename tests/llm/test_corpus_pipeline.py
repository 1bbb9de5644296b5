"""The corpus stages on a few documents made up for the test, odd rows included."""

import os

import corpus_pipeline
import pytest

GOOD = ["The old mill by the river was mended last autumn, and its wheel turns again every morning.",
        "Children from the village school came to see how grain becomes flour between the stones.",
        "In winter the miller reads old letters and writes down what each harvest brought to the town."]
LEAK = "A train leaves the harbour with ninety sacks of grain and loses a third of them before it reaches the snowy pass."


def test_stages_keep_clean_documents(spark, tmp_path):
    own = "\n".join(f"Every visitor number {word} wrote a different line about the garden behind the mill." for word in ("one", "two", "three", "four"))
    texts = ["\n".join(GOOD), "\n".join(GOOD), own + "\n" + GOOD[0] + "\n" + GOOD[1], LEAK, None, ""]
    docs = [(i, t, "en", None, None if t is None else len(t)) for i, t in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    out = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert out[0] == texts[0] and out[2] == own
    assert 1 not in out and 3 not in out
