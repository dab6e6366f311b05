"""Counts, groups, scores and mixes of documents."""

import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import near_duplicates, queries
from tessera.llm.html_text import extract_main_text, main_text
from tessera.llm.language_id import identify_languages, learn_languages
from tessera.llm.mixing import mix_sources, repetition_rates
from tessera.llm.near_duplicates import join_near_duplicates
from tessera.llm.quality_classifier import learn_quality, score_quality
from tessera.llm.quality_rules import COUNTS, count_words, judge_quality
from tessera.llm.token_counts import count_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def similar(docs, least=0.8):
    sets = []
    for _, t in docs:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = [0] * len(docs), list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= least * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return sorted((d[0], docs[group[i]][0], links[i]) for i, d in enumerate(docs))


@pytest.mark.parametrize("block", [256, 7])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rnd = random.Random(2)
    docs = []
    for _ in range(20):
        words = [f"{rnd.choice('abcdefgh')}{rnd.randint(0, 99)}" for _ in range(rnd.choice([3, 8, 60, 200]))]
        for _ in range(rnd.choice([1, 2, 5, 30])):
            changed = list(words)
            for _ in range(rnd.choice([0, 1, 3, 6])):
                changed[rnd.randrange(len(changed))] = f"x{rnd.randint(0, 999)}"
            docs.append((len(docs), " ".join(changed)))
    docs += [(9000, None), (9001, ""), (9002, "..")]
    got = join_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.id, r.class_id, r.n_links) for r in got) == similar(docs)


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, "one two three four five six")] * 3 + [(None, "a b c d e f g")] * 3 + [(2, "else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted({*rows}, key=repr)


def test_token_counts_equal_the_library(spark, small):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    texts = ["a" * 3000, "x<|endoftext|>y", "\x1c \x1f a", "  \n\n x", "", "don't we'll", "aaaa aaa " * 50, "ŉ ǅ ٣ 𝒳🙂"]
    texts += [r.text for r in queries.read(spark, small, "documents").collect()]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.row.doc_id: r.n_tokens for r in count_tokens(docs, TOKENIZER, ["doc_id"]).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} | {-1: 0}


def test_word_counts():
    texts = ["a b c a b c d", "", "x y\nx y\n \n \nx y", "é# <b>", " ".join("aaaa")]
    got = count_words([t.encode() for t in texts])
    assert [tuple(int(got[c][i]) for c in COUNTS[:5]) for i in range(5)] == [
        (7, 7, 0, 0, 6), (0, 0, 0, 0, 0), (6, 6, 0, 2, 6), (2, 5, 3, 0, 0), (4, 4, 0, 0, 4)]


def test_quality_limits_follow_the_group(spark):
    """One source writes lists full of bars; bars are usual there and odd elsewhere."""
    rnd = random.Random(5)
    words = lambda sep: sep.join("".join(rnd.choices("abcdefg", k=5)) for _ in range(80))
    rows = [(i, words(" | " if i % 2 else " "), None if i % 2 else "en", "s") for i in range(500)]
    rows += [(1000, words(" | "), "en", "s"), (1001, None, None, None), (1002, "short", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.row.doc_id for r in judge_quality(docs, ["doc_id"]).filter("kept").collect()}
    assert kept == set(range(500))


def test_quality_limits_of_a_small_group_count_its_own_texts(spark):
    rnd = random.Random(5)
    words = lambda sep: sep.join("".join(rnd.choices("abcdefg", k=5)) for _ in range(80))
    rows = [(i, words(" | " if i < 150 else " "), "en", "tables" if i < 150 else "prose") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert judge_quality(docs, ["doc_id"]).filter("kept").count() == 1000


@pytest.mark.parametrize("texts", [[], ["too short", None, ""]])
def test_quality_rules_without_usual_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [(r.kept, r.base_failed) for r in judge_quality(docs, ["doc_id"]).collect()] == [(False, True)] * len(texts)


def test_dictionaries_hold_what_comes_late(spark):
    """Two labels differ only in the last quarter of long texts."""
    rnd = random.Random(7)
    pool = {x: ["".join(rnd.choices(x, k=6)) for _ in range(200)] for x in ("abcdefg", "hijklmn", "opqrstu")}
    words = lambda letters, n: " ".join(rnd.choices(pool[letters], k=n))
    rows = [(i, words("abcdefg", 3000) + words("hijklmn" if i % 2 else "opqrstu", 1000), i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(docs.filter("doc_id >= 80"), learn_quality(docs.filter("doc_id < 80")), ["quality"]).collect()
    assert sum((r.score > 0.5) == r.row.quality for r in scored) >= 36
    found = learn_languages(docs.withColumn("lang", F.when(F.col("quality") == 1, "h").otherwise("o")))
    late = spark.createDataFrame([(1, words("hijklmn", 40)), (2, words("opqrstu", 40))], "doc_id long, text string")
    assert {r.row.doc_id: r.lang for r in identify_languages(late, found, ["doc_id"]).collect()} == {1: "h", 2: "o"}


def test_mix_meets_its_weights(spark):
    rows = [(i, "word " * 20, None if i % 4 == 0 else "ab"[i % 2]) for i in range(8000)] + [(None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy_no", F.lit(0))
    mix = mix_sources(docs, repetition_rates(docs, weights={"a": 1, "b": 8, "gone": 5}), seed=3)
    assert mix.columns == [*docs.columns, "copy_no_"]
    count = Counter(r.source for r in mix.collect())
    assert set(count) == {"a", "b"} and abs(count["b"] / count["a"] - 8) < 1 and abs(sum(count.values()) - 8000) < 400
    high = mix_sources(docs.limit(50), repetition_rates(docs.limit(50), size=100.0)).count()
    assert abs(high - 5000) < 400


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header>Site</header>
<div id=nav><a href=x>Home</a> <a>News</a></div><div class="post"><h1>Title</h1>Loose &amp; text,<br>here.
<p>One &eacute;, <b>two<p>three</b><ul><li>a<li>b</ul><script>"</p>"</script>
<div class=comments><p>Nice, nice, very nice, so nice</p></div></div><div class=sidebar>Buy, buy</div><footer>(c)</footer>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Title\n\nLoose & text, here.\n\nOne é, two\n\nthree\n\na\n\nb"
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "plain"), (5, "<p>cut <b")], "id long, html string")
    got = {r.row.id: r.text for r in extract_main_text(pages, ["id"]).collect()}
    assert got == {1: main_text(PAGE), 2: "", 3: "", 4: "plain", 5: "cut"}


LONG = "".join(f"<p>{'Some words, and more of them. ' * 12}</p>" for _ in range(20))
LINKS = "<ul>" + "<li><a href=x>Another page</a></li>" * 9 + "</ul>"


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class=body>{long}</div><section><p>End</p></section></article>",
    "<main><h1>Title</h1><p>Lead</p><article>{long}<p>End</p></article>{links}</main>",
    "<body>{links}<div><h1><a href=x>Title</a></h1><p>Lead</p><div>{long}</div><div><p>End</p></div></div>{links}",
    "<article><h1>Title</h1><p>Lead</p><div>{long}</div><p>End</p><article class=comment><p>Nice</p></article></article>",
])
def test_main_text_keeps_all_of_an_article(page):
    text = main_text(page.format(long=LONG, links=LINKS)).split("\n\n")
    assert text[:2] == ["Title", "Lead"] and text[-1] == "End" and len(text) == 23


def test_main_text_keeps_paragraphs_around_a_long_list():
    items = "".join(f"<li>Item {i}, with words, and more</li>" for i in range(60))
    assert len(main_text(f"<div><p>Before</p><ul>{items}</ul><p>After</p></div>").split("\n\n")) == 62


@pytest.mark.parametrize("name", [
    "post-comments", "commentlist", "article-sidebar", "entry-share", "cookie-content notice", "main-navigation", "ad"])
def test_main_text_leaves_out_what_is_named_beside_the_article(name):
    page = f"<div class='post has-sidebar no-comments'><p>First, and more</p><div class='{name}'><p>Nice, nice</p></div><p>Last</p></div>"
    assert main_text(page) == "First, and more\n\nLast"


def test_main_text_reads_loose_apostrophes():
    assert main_text("<p title=it's>One</p><p>isn't</p><p title = 'a>b'>two</p>") == "One\n\nisn't\n\ntwo"


def test_main_text_of_deep_pages_takes_time_in_proportion():
    start = time.process_time()
    assert main_text("<div>x</p>" * 100_000).startswith("x")
    assert time.process_time() - start < 20


def test_held_out_languages_and_quality(spark, data_dir):
    location = str(data_dir / "sf0.01")
    truth = queries.read(spark, location, "documents").select("doc_id", "lang")
    found = queries.languages(spark, location).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    labels = queries.read(spark, location, "labels")
    scored = queries.quality_scores(spark, location).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.9 * len(scored)


def test_language_of_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 --"), (3, "abc")], "doc_id long, text string")
    got = {r.row.doc_id: r.lang for r in identify_languages(docs, {"xx": b"abc abc abc"}, ["doc_id"]).collect()}
    assert got == {1: "und", 2: "und", 3: "xx"}
    assert {r.lang for r in identify_languages(docs, {}, ["doc_id"]).collect()} == {"und"}
