"""Token counts of texts, kept in a cache so that no text is ever encoded twice.

The cache is a Parquet table keyed by the digest of the content and the digest of the
tokenizer. A run joins its texts to the cache by digest, encodes one copy of each text that
is missing, appends the new counts, and reads all counts from the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
#: A single space between other characters. Byte-level tokens begin at it and never cross it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Words whose number of tokens is remembered in a task, and texts that are looked at together.
MOST_WORDS, TOGETHER = 400_000, 200


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer: its file's content and the version of the library that reads it."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + version("tokenizers").encode()).hexdigest()


class Counter:
    """Counts the tokens of texts; each new word is encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each whole text."""
        words = []
        for text in texts:
            first, *others = CUT.split(text)
            words.append([first, *map(" ".__add__, others)])
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = list({w for own in words for w in own} - self.known.keys())
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, own)) for own in words]


def _cached(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """Counts of one tokenizer, one row for each content; none if there is no cache yet."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at the same time may both have added a text.
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, path: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    ``path`` is a byte-level tokenizer file, readable on every machine; ``cache`` the folder
    of the cache in shared storage, made if it is missing. No tokens are added around a
    text, and special strings inside it count as the library handles them by default. A null
    text counts as an empty one. Rows with the same key are counted each by its own text.
    """
    spark, tokenizer = docs.sparkSession, tokenizer_digest(path)
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), content.alias("text"), F.unhex(F.sha2(content, 256)).alias("content"))

    # One row stands for each missing text; only digests are shuffled to find it.
    missing = (texts.groupBy("content").agg(F.min("key").alias("first"))
               .join(_cached(spark, cache, tokenizer), "content", "left_anti")
               .withColumnRenamed("content", "missing"))
    misses = texts.join(missing, (F.col("content") == F.col("missing")) & F.col("key").eqNullSafe(F.col("first")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Counter(path)
        for batch in batches:
            counts = []
            for start in range(0, batch.num_rows, TOGETHER):
                counts += own.count(batch.column("text").slice(start, TOGETHER).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([tokenizer] * len(counts)), pa.array(counts, pa.int64())],
                names=["content", "tokenizer", "n_tokens"])

    misses.select("content", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counted = texts.select("key", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return (counted.join(_cached(spark, cache, tokenizer), "content")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens"))
