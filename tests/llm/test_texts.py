"""Encoding, counting, language, quality, main text, leaks, URL rules and tool calls.

Texts, pages and conversations are made up for the tests.
"""

import hashlib
import json
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vellum.llm import bpe, decontamination, language, main_text, quality, token_counts, tool_calls, url_rules

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \n ", "It's I'LL <|endoftext|>x <|startoftext|>", "ΑΣ ΣΑΣ. İ é ½²", "a\x1cb \x85 c\xa0d", "ab" * 900, "  two  spaces \n\n x",
       "word " * 3000, "中文 字 😀!!!"]


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def random_texts(n):
    draw = random.Random(2)
    return ["".join(draw.choice("aA'sΣσ \n\t\x1d.,!0²é́ß中😀") for _ in range(draw.randint(1, 60))) for _ in range(n)]


def test_ids_and_decoded_text_equal_the_library(spark):
    values, own = ODD + random_texts(500), Tokenizer.from_file(WORDS)
    docs = texts(spark, values).withColumn("n_tokens", F.lit("clash"))
    found = {r["doc_id"]: r for r in bpe.decode_tokens(bpe.encode_texts(docs, WORDS), WORDS).collect()}
    for i, text in enumerate(values):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == ids and found[i]["n_tokens"] == len(ids)
        assert found[i]["decoded"] == own.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library_and_are_cached(spark, tmp_path):
    values, own, cache = ODD + random_texts(300), Tokenizer.from_file(BYTES), str(tmp_path / "cache")
    docs = texts(spark, values + values)
    expected = {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False))) for i, t in enumerate(values + values)}
    for _ in range(2):
        found = token_counts.count_tokens(docs, BYTES, cache).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == expected
    assert spark.read.parquet(cache).count() == len({t or "" for t in values})
    assert hashlib.sha256(b"").digest() in {r["content"] for r in spark.read.parquet(cache).collect()}


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang IS NOT NULL AND length(text) > 20")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    samples = language.learn_languages(docs.where(~held))
    found = language.identify_languages(docs.where(held), samples)
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right >= 0.97 * total


def test_language_of_odd_texts(spark):
    samples = {"aa": "lorem ipsum dolor sit amet " * 20, "bb": "zwölf boxkämpfer jagen viktor " * 20}
    found = language.identify_languages(texts(spark, [None, "", "12 %", "DOLOR sit", "Boxkämpfer", "дом", "dolor " * 9000]), samples).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "aa", "bb", "aa", "aa"]
    assert [r["score"] for r in found][:3] == [0, 0, 0] and 0.3 < found[5]["score"] < 0.7 and found[3]["score"] > 0.9
    assert language.identify_languages(texts(spark, ["x"]), {}).first()["lang_pred"] == "und"


def test_phrases_equal_longest_matches():
    samples = {"x": "the cat sat on the mat and the hat", "y": "ein hut und eine katze"}
    parser, draw = language.Parser(samples), random.Random(4)
    for _ in range(50):
        text = "".join(draw.choice("the catuni") for _ in range(draw.randint(1, 60)))
        read = parser.read(text).tolist()
        for k, name in enumerate(parser.languages):
            known = ",".join(map(str, ["", *parser.read(samples[name]).tolist(), ""]))
            count = i = 0
            while i < len(read):
                j = i + 1
                while j < len(read) and "," + ",".join(map(str, read[i:j + 1])) + "," in known:
                    j += 1
                count, i = count + 1, j
            assert parser.phrases([np.array(read)])[0][k] == count


def test_quality_agrees_with_given_labels(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    judged = quality.judge_quality(docs, quality.learn_quality(docs))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    counts = {tuple(r)[:2]: r["count"] for r in judged.join(labels, "doc_id").groupBy("quality", "accepted").count().collect()}
    assert counts[1, True] >= 0.97 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.8 * (counts[0, False] + counts.get((0, True), 0))


def test_quality_of_odd_tables(spark):
    docs = texts(spark, [None, "", " ", "Some plain words make a sentence that reads well enough."])
    judged = quality.judge_quality(docs, quality.learn_quality(docs)).orderBy("doc_id").collect()
    assert [r["accepted"] for r in judged][:3] == [False] * 3
    assert quality.learn_quality(docs.limit(0)) is None and quality.judge_quality(docs.limit(0), None).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="with-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>%s
<form><label>Mail</label><input></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("body, expected", [
    ("<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Four<br>five<div class=ad>Buy</div><ul><li>six<li>seven</ul></article>",
     "A & B\nOne two three\nFour five\nsix\nseven"),
    ("<main><header><h2>Head</h2></header><p>Body&nbsp;text</p><section id=comments><p>First!</p></section></main><aside>Side</aside>",
     "Head\nBody text"),
    ("<div><p>No article <i>mark</i></p></div><div class='related posts'><p>More</p></div>", "No article mark"),
    ("<div class='has-sidebar'><p>Path</p><article><p>In a wrapper</p></article></div>", "In a wrapper"),
    ("<div class='has-sidebar'><main><p>Main in a wrapper</p></main></div><p>A longer text that is not marked</p>", "Main in a wrapper"),
    ("<article class='post category-social'><p>Named by its topic</p></article>", "Named by its topic"),
    ("\n<form id='page'>\n<header>Site</header><div><h1>Head</h1><p>In a form</p></div></form>", "Head\nIn a form"),
    ("<div><p>Short text</p></div><div id='comments'><article><p>A comment that is longer than the text</p></article></div>", "Short text"),
    ("<article><p>Text</p><div class='promo'><article><p>Another article, only advertised</p></article></div></article>", "Text"),
    ("", ""),
])
def test_main_text_of_a_page(spark, body, expected):
    pages = spark.createDataFrame([(1, "http://a.b/c", PAGE % body)], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).first()["text"] == expected


def test_text_on_all_pages_of_a_host_is_template(spark):
    page = "<body><div><p>Welcome to the site</p></div><div>%s</div><div><p>All rights kept</p></div></body>"
    rows = [(i, "http://a.b/", page % f"<p>Story {i}</p><p>Same line</p>") for i in range(6)]
    rows += [(6, "http://c.d/", page % "<p>Alone</p>"), (7, None, None), (8, "http://a.b/", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    found = {r["page_id"]: r["text"] for r in found.collect()}
    assert found == {i: f"Story {i}\nSame line" for i in range(6)} | {
        6: "Welcome to the site\nAlone\nAll rights kept", 7: "", 8: ""}


def test_text_that_few_pages_have_is_content(spark):
    rows = [(i, "http://a.b/", f"<body><p>Story {i}</p></body>") for i in range(6)]
    rows.append((6, "http://a.b/", '<body><p>A</p><div class="gallery"><p>Q</p></div><p>B</p></body>'))
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 6")
    assert found.first()["text"] == "A\nQ\nB"


ITEM = "A train leaves at 9 with Anna and travels 120 km while Anna reads 3 books about old green trains"


def test_leaks_with_other_values(spark):
    other = ITEM.replace("Anna", "Boris").replace("120 km", "75 miles").replace("9", "11")
    mixed = ITEM.replace("Anna", "Boris", 1)
    docs = texts(spark, [f"Before this. {ITEM}. After that.", other, None, "", "Nothing of the kind is written in this short text at all",
                         mixed, "too short item"])
    items = spark.createDataFrame([(1, ITEM), (2, "Too short item"), (3, None), (4, "1 2 3 4 5 6 7 8 9 10")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["altered"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1): False, (1, 1): True, (5, 1): False, (6, 2): False}


def test_windows_with_mixed_values_are_left_out_alone(spark):
    mixed = ITEM.replace("Anna", "Boris", 1)
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    found = decontamination.find_leaks(texts(spark, [mixed]), items).first()
    assert (found["n_windows"], found["altered"]) == (6, False)


def test_short_items_and_figures_are_found_inside_documents(spark):
    items = ["What is the capital of France?", "12 + 30 = 42, 42 - 5 = 37, 37 * 2 = 74", "Add 3 and 5"]
    docs = [f"Some words before. {i} And some words after it." for i in items] + [
        "Then 12 + 30 = 42, 42 - 5 = 38, 38 * 3 = 114 is another sum", "Add 7 and 9", "One can add 7 and 9 here as well"]
    found = decontamination.find_leaks(texts(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), least=0.5)
    assert {(r["doc_id"], r["item_id"], r["altered"]) for r in found.collect()} == {
        (0, 0, False), (1, 1, False), (2, 2, False), (4, 2, True)}


def test_passages_of_long_items_are_found(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(7)) for _ in range(300)]
    docs = [" ".join(words[100:160]), " ".join(words[100:120]), " ".join(words[100:119]), " ".join(words[:15] + ["gap"] + words[15:30])]
    found = decontamination.find_leaks(texts(spark, docs), spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"))
    assert {r["doc_id"]: r["n_windows"] for r in found.collect()} == {0: 53, 1: 13}


def test_all_benchmark_passages_are_found(spark, sf001):
    docs, items = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "benchmark"))
    inside = docs.crossJoin(items.select("item_id", F.col("text").alias("item"))).where(F.contains("text", "item"))
    expected = {tuple(r) for r in inside.select("doc_id", "item_id").collect()}
    found = {tuple(r)[:2] for r in decontamination.find_leaks(docs, items).collect()}
    assert expected and expected <= found and len(found) <= len(expected) + 2


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/es/", "block"), ("net", "/es/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    cases = [("http://a.EXAMPLE.com/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
             ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
             ("x://b.net/es/?q=http://c.com/", "b.net", "/es/", "net/es/", "block"),
             ("http://b.net/es", "b.net", "/es", None, "allow"), ("http://example.com", "example.com", "", None, "allow"),
             ("no scheme/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://b.net?u=/es/", "b.net", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases * 2)], "page_id long, url string, verdict string")
    found = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == cases * 2


def test_tool_calls_in_order_with_their_results(spark):
    schema = json.dumps({"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}}})
    used = '{"q": {"$result": "%s"}}'
    calls = [(1, "c", 3, "find", used % "b"), (1, "b", 5, "find", used % "a"), (1, "a", 7, "find", '{"n": 2, "q": "é"}'),
             (1, "x", 8, "find", used % "y"), (1, "y", 9, "find", used % "x"), (1, "n", 10, "find", '{"q": "s", "n": 9}'),
             (1, "j", 11, "find", "{"), (1, "u", 12, "fly", "{}"), (2, "a", 1, "find", '{"q": "s"}'), (1, "a", 99, "find", "{}"),
             (1, "a", 99, "find", "{}"), (1, "a", 99, "fly", "{}"), (None, "a", 1, "find", "{}"), (2, None, 4, "find", "{}")]
    results = [(1, i, 20, f"r{i}") for i in "abcxyn"] + [(3, "a", 1, "lost"), (1, "a", 21, "late"), (1, None, 22, "whose")]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("find", schema)], "name string, schema string")).collect()
    unlinked = [r for r in found if r["status"] in ("no_id", "repeated_id")]
    assert sorted((str(r["conv_id"]), str(r["call_id"]), r["status"], r["detail"], r["position"]) for r in unlinked) == [
        ("1", "None", "no_id", "result in turn 22", None), ("1", "a", "repeated_id", "call of find in turn 99", None),
        ("1", "a", "repeated_id", "call of fly in turn 99", None), ("1", "a", "repeated_id", "result in turn 21", None),
        ("2", "None", "no_id", "call of find in turn 4", None), ("None", "a", "no_id", "call of find in turn 1", None)]
    found = [r for r in found if r not in unlinked]
    status = {(r["conv_id"], r["call_id"]): (r["step"], r["status"]) for r in found}
    assert status == {(1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (2, "ok"), (1, "x"): (None, "circular"), (1, "y"): (None, "circular"),
                      (1, "n"): (0, "invalid_arguments"), (1, "j"): (0, "invalid_json"), (1, "u"): (0, "unknown_tool"),
                      (2, "a"): (0, "no_result"), (3, "a"): (None, "no_call")}
    place = {r["call_id"]: r["position"] for r in found if r["conv_id"] == 1}
    assert place["a"] < place["b"] < place["c"] and sorted(place.values()) == list(range(1, 9))
    record = next(r["record"] for r in found if (r["conv_id"], r["call_id"]) == (1, "a"))
    assert record == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"ra"}'


def test_quality_is_learned_in_place():
    counts = np.random.default_rng(1).random((2_000, quality.FEATURES), np.float32)
    tracemalloc.start()
    try:
        scorer = quality.train(counts, np.arange(2_000) % 2, rounds=2)
        assert tracemalloc.get_traced_memory()[1] < counts.nbytes / 4
    finally:
        tracemalloc.stop()
    assert np.isfinite(scorer.weights).all()
