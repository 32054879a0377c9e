"""The operators applied to the tables of a crawl.

Each query takes a Spark session and the folder of the tables documents, pages, benchmark
and embeddings, and returns one row for each row or finding of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm import bpe, cover_tree, decontamination, jaccard, language, main_text, mixture, quality, token_counts, url_rules
from vellum.session import job_folder
from vellum.sources.tables import read_table

#: Documents with more tokens than this do not fit the context they are meant for.
TOKEN_LIMIT = 1024

#: Rules for page URLs: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Weights of the sources of a mix in the order of their names, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge_quality(docs, quality.learn_quality(docs)).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.jaccard_components(read_table(spark, folder, "documents"), width=3, similarity=(90, 100)).select(
        "doc_id", "n_shingles", "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in bytes and tokens.

    Counts are kept in the folder that the session setting ``spark.vellum.tokenCache`` names, so later
    runs encode only new texts. Without it they are kept for this run.
    """
    cache = spark.conf.get("spark.vellum.tokenCache", None) or job_folder(spark, "token-counts")
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of nearly equal embeddings with the same label."""
    return cover_tree.near_vectors(read_table(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    samples = language.learn_languages(docs.where(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), samples).drop("text", "bits")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, path).drop("text")
    return bpe.decode_tokens(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = mixture.measured(read_table(spark, folder, "documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn % len(SOURCE_WEIGHTS) + 1))
    return mixture.place_documents(docs, sources).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
