"""From crawled documents to token ids, in stages that each write a table.

Low-quality documents and documents without a language are left out, one document of each
group of near duplicates stays, documents that hold benchmark items are left out, and the
rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import bpe, decontamination, jaccard, language, quality
from vellum.llm.batches import lookup
from vellum.llm.queries import tokenizer_file
from vellum.session import materialize
from vellum.sources.tables import read_table


#: Words of a benchmark item that a document must hold to be left out. Shorter answers, such as a
#: name, are in many texts that do not hold the question.
LEAKED_WORDS = 5


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows named by id and text: ids may be missing or repeated with another text."""
    return docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("string"), "text"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return _numbered(docs).join(lookup(materialize(rows, "left-out")), "_row", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.judge_quality(docs, quality.learn_quality(docs)).where("accepted").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents name; ``lang`` keeps what the source said.

    Texts without letters go, and those that are far stranger to every language than its own texts are.
    """
    samples = language.learn_languages(docs)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("bits") <= language.usual_bits(samples))
    return language.identify_languages(docs, samples).where(known).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, drawn by hash, of each group that shares four fifths of its five-word shingles.

    Rows with equal id and text count as one document.
    """
    similar = jaccard.jaccard_components(_numbered(docs), key="_row").where("_row <> component_id").select("_row").distinct()
    return _without(docs, similar)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items of which they hold ``LEAKED_WORDS`` words or more."""
    leaks = decontamination.find_leaks(_numbered(docs), read_table(spark, sf_dir, "benchmark"), key="_row")
    return _without(docs, leaks.where(F.col("n_words") >= LEAKED_WORDS).select("_row").distinct())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text, packed as little-endian 32-bit integers."""
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark", keep_unleaked),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
