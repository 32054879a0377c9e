"""Empty tables, missing and repeated keys, clashing columns and very long texts. All rows are made up."""

import os

import pytest

import corpus_pipeline
from vellum.llm import bpe, decontamination, quality, token_counts, url_rules

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "The harbour was quiet in the morning and the boats lay still while people walked along the old wall. "


def test_quality_of_repeated_long_and_clashing_rows(spark):
    rows = [(1, PROSE * 4, "x"), (1, PROSE * 4, "x"), (None, PROSE * 30_000, "y"), (2, "$$$ " * 50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, accepted string")
    judged = quality.judge_quality(docs, quality.learn_quality(docs)).collect()
    assert len(judged) == 4 and {type(r["accepted"]) for r in judged} == {bool}
    assert len({r["accepted"] for r in judged if r["doc_id"] == 1}) == 1


def test_leaks_in_tables_with_missing_and_repeated_keys(spark):
    question = "Which river flows past the old harbour before it reaches the northern sea"
    docs = spark.createDataFrame([(1, "Well. " + question), (1, "nothing here"), (None, question), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (7, question), (None, "What else is there to be asked of a quiet town"), (8, None)],
                                  "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 7), (None, 7)}
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_tokens_of_no_texts(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    assert bpe.decode_tokens(bpe.encode_texts(docs, WORDS), WORDS).count() == 0
    assert token_counts.count_tokens(docs, BYTES, str(tmp_path / "cache")).count() == 0


def test_urls_without_rules_and_rules_without_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.example/"), (2, None)], "page_id long, url string")
    rules = spark.createDataFrame([("example", "/", "block")], "host string, path string, verdict string")
    assert {r["rule"] for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {None}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, PROSE * 3 + "One more.", "en", "s", 1), (1, "Quite another story about a " + PROSE * 2, "en", "s", 1),
                                       (None, PROSE * 3 + "One more.", "en", "s", 1), (None, None, None, None, None)]])
def test_pipeline_with_missing_and_repeated_ids(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a question that no document holds at all today")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(found) <= 2 and all(r["n_tokens"] > 0 for r in found)


def test_one_of_several_copies_stays_whatever_their_ids(spark, tmp_path):
    other = "Quite another story that shares no words with that one, told by somebody else entirely."
    rows = [(1, PROSE * 3, "en", "s", 1), (1, other, "en", "s", 1), (None, PROSE * 3, "en", "s", 1), (2, PROSE * 3, "en", "s", 1)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, DOCS), str(tmp_path)).collect()
    assert sorted(r["text"] for r in kept) == sorted([PROSE * 3, other])
