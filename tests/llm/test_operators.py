"""Text operators on small rows made up for the tests, odd rows included."""

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import align_lines, decontaminate, jaccard_join, main_text, pseudo_likelihood, quality_crf, quality_rules

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean".split()


def prose(seed, n):
    return " ".join(WORDS[(seed * 7 + i * i + i // 5 * seed) % 15] + str((seed + i) % 9) for i in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None), (2, ""), (3, " \n\n "), (4, prose(1, 80)), (5, prose(1, 80)), (6, prose(2, 80) + "\n" + prose(3, 40)),
            (7, "intro words here\n" + prose(3, 40)), (8, "word " * 30_000)]
    return spark.createDataFrame([(i, t, "kept", 0.5) for i, t in rows], "doc_id long, text string, removed_lines string, score double")


def test_later_copies_lose_shared_passages(odd):
    out = {r.doc_id: r for r in align_lines.drop_repeated_lines(odd).collect()}
    assert len(out) == 8 and out[1].text is None and out[4].text == prose(1, 80)
    assert out[5].text == "" and out[7].text == "intro words here" and out[7].removed_lines == [1]
    assert align_lines.drop_repeated_lines(odd.limit(0)).count() == 0


def test_copies_share_a_component(odd):
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(odd).collect()}
    assert out[1] == (0, 1) and out[3] == (0, 3) and out[5][1] == 4 and out[7][1] == 7 and out[8] == (1, 8)


def test_changed_numbers_and_names_still_leak(spark):
    item = "In spring the farmer Anna sold 12 baskets of apples to the baker and kept 7 baskets for her own family at home."
    docs = [(1, "Some text first. " + item), (2, item.replace("Anna", "Olga").replace("12", "31").replace("7", "9")), (3, prose(4, 60)), (4, None)]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame([(5, item), (6, None)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.literal) for r in found) == [(1, 5, True), (2, 5, False)]


def test_edited_short_and_slot_heavy_items_leak(spark):
    long = " ".join(f"{a}{b}" for b in ("en", "ow", "ish") for a in WORDS)[:240].rsplit(" ", 1)[0].split()
    short, units, question = [word[::-1] for word in long[:20]], "Convert 12 km 300 m to mm", "What is the largest lake of northern Finland"
    docs = [(1, " ".join([*long[:19], "inserted", *long[19:]])), (2, " ".join([*short[:10], "changed", *short[11:]])),
            (3, f"Exercise. {units}"), (4, f"A heading\n{question}"), (5, "A heading\nWhere is the largest lake of northern Finland"),
            (6, " ".join(long[:8])), (7, "Convert 15 km 200 m to mm")]
    items = [(1, " ".join(long)), (2, " ".join(short)), (3, units), (4, question)]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (4, 4)}


def test_main_text_of_a_page():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two<p>"
            "<b>Three</b> four</article><div class='comments'>Nice!</div><footer>F</footer>")
    assert [text for _, _, text in main_text.page_blocks(page)] == ["A & B", "One two", "Three four"]


def test_label_around_the_only_article_keeps_it():
    wrapped = "<body><div class='layout has-sidebar'><p>Tags</p><article><p>Story</article></div>"
    assert [text for _, _, text in main_text.page_blocks(wrapped)] == ["Story"]
    assert [text for _, _, text in main_text.page_blocks(wrapped + "<article>Other</article>")] == ["Other"]
    assert main_text.page_blocks("<aside><article>Teaser</article></aside>") == []


def test_copies_of_a_page_are_no_template(spark):
    rows = [(i, "http://a.example/x", f"<body><div><p>{'Copy' if i < 8 else f'Text {i}'}</p></div>") for i in range(10)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {i: "Copy" if i < 8 else f"Text {i}" for i in range(10)}


def test_quality_statistics_and_scores_take_odd_rows(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judge(odd, quality_rules.fit(odd, none)).collect()}
    assert (rows[1].n_words, rows[1].base_failed) == (0, True) and rows[4].kept and rows[8].n_repeat_words == 30_000
    assert {r.score for r in quality_crf.quality_table(odd, none).collect()} == {0.5}


def test_pseudo_likelihood_scores_every_row(odd):
    rows = {r.doc_id: r for r in pseudo_likelihood.pseudo_likelihood(odd).collect()}
    assert len(rows) == 8 and rows[1].log_likelihood == 0 and rows[1].mean_log_likelihood is None and rows[4].log_likelihood < 0


def test_made_up_words_with_usual_endings_score_low(spark):
    stems = [a + b for a in ("bak", "cal", "dar", "far", "hol", "mar", "pac", "tur", "wal", "win") for b in ("", "d", "k", "l", "m", "n", "p", "r", "s", "t")]
    real = [(i, " ".join(stems[(i * 31 + k * k * 7 + k) % 100] + "ing" for k in range(200))) for i in range(150)]
    nonsense = " ".join("".join(chr(97 + (k * 7 + j * j * 5 + k // 26) % 26) for j in range(5)) + "ing" for k in range(200))  # made up for the test
    docs = spark.createDataFrame([*real, (999, nonsense)], "doc_id long, text string")
    mean = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.pseudo_likelihood(docs).collect()}
    assert mean[999] < min(mean[i] for i, _ in real) - 3


def test_tokens_hold_the_whole_text():
    texts = pa.array(["The cat-flap cost 12.50 euros", None, "", "  Straße\n"])
    token, owner, words = pseudo_likelihood.Vocabulary(np.zeros(0, np.uint64)).encode(texts)
    spelled = bytes(((token - pseudo_likelihood.RUNS) % 256).tolist())
    assert spelled == "Thecat-flapcost12.50eurosStraße".encode() and words.tolist() == [5, 0, 0, 1] and owner[-1] == 3
    assert np.flatnonzero(token < pseudo_likelihood.RUNS + 256).tolist() == [0, 3, 11, 15, 20, 25]
    net = pseudo_likelihood.untrained(np.array([5, 3]))
    every = np.arange(pseudo_likelihood.TOKENS)
    around = pseudo_likelihood.neighbours(every[:1], every[:1]).repeat(len(every), axis=0)
    assert np.exp(pseudo_likelihood.predict(net, around, every).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_labels_and_headers_of_an_article_keep_it():
    page = ("<body><header>Site</header><article class='post comments-open'><header class='entry-header'><h1>Headline</h1></header><p>Story"
            "<div class='comments'>Nice!</div></article>")
    assert [text for _, _, text in main_text.page_blocks(page)] == ["Headline", "Story"]


def test_template_inside_articles_goes(spark):
    page = "<body><article><h1>Title {0}</h1><p>Story {0} of the old town</p><p>Same end</p><div class='box'>Tell your friends</div></article>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(20)] + [(i, f"http://b{i % 5}.example/", page.format(1)) for i in range(20, 40)]
    rows += [(40, None, None), (41, "", ""), (42, "x", "<p>" + "long text " * 100_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, part int")
    out = {r.page_id: r.text for r in main_text.extract_main_text(docs).collect()}
    assert all(out[i] == f"Title {i}\nStory {i} of the old town\nSame end" for i in range(20))
    assert all(out[i] == "Title 1\nStory 1 of the old town\nSame end\nTell your friends" for i in range(20, 40))
    assert out[40] == out[41] == "" and len(out[42]) == 999_999
    assert main_text.extract_main_text(docs.limit(0)).count() == 0
