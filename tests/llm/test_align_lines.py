"""Repeated passages against a search of all pairs, on small texts made up for the tests."""

import random

from martkit.llm import align_lines


def shared_lines(texts, block_words):
    """Lines with words that lie in a run of enough words that one earlier text holds too."""
    gone = set()
    for later, text in enumerate(texts):
        lines = text.split("\n")
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                if sum(len(x.split()) for x in run) >= block_words and any(
                        run == other[k : k + len(run)] for other in (t.split("\n") for t in texts[:later]) for k in range(len(other))):
                    gone |= {(later, k) for k in range(start, end) if lines[k].split()}
    return gone


def test_removes_what_all_pairs_share(spark):
    dice = random.Random(3)
    lines = ["", "one", "two words", "three more words", "here are four words", "one more line of six words", "a line that has twelve words and so is never a short one"]
    texts = ["\n".join(dice.choice(lines) for _ in range(dice.randrange(1, 14))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {(r.doc_id, k) for r in align_lines.repeated_lines(docs, block_words=10).collect() for k in r.lines}
    want = shared_lines(texts, 10)
    assert want and {(d, k) for d, k in found if texts[d].split("\n")[k].split()} == want


def test_passage_whose_lines_have_other_first_holders(spark):
    a, b = "the first line of the passage has exactly eleven words here", "and its second line has ten words as you see"
    texts = [f"{a}\nfirst", f"second\n{b}", f"start\n{a}\n{b}\nend", f"{b}\nother\n{a}\n{b}\nlast\n{a}\n{b}"]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, later int, _removed string")
    out = {r.doc_id: r for r in align_lines.drop_repeated_lines(docs).collect()}
    assert [out[i].text for i in range(4)] == [*texts[:3], f"{b}\nother\nlast"]
    assert out[3].later == 3 and out[3]._removed == "x" and out[3].removed_lines == [2, 3, 5, 6]
