"""Inputs kept as plain files rather than landed tables.

Each reader gives a DataFrame shaped like the matching landed table, so every job runs
on it unchanged:

* :func:`read_documents`: catalogue JSON-LD documents, one per file, as the landed
  document table;
* :func:`landed_files`: a folder tree of data files, as the landed file table;
* :func:`read_metadata`: metadata-mode submissions, one JSON array of entries per file,
  as the submission table.

Files are listed and read by Spark's file sources in parallel; nothing passes through
Spark's driver. Row ids are 64-bit hashes of the file path, unique for any realistic number
of files (the path itself stays available for an exact key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions import jsonld
from vellum.sources.folders import read_folder


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
                 .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_modification_time").alias("modified_at")))


def document_uri(body) -> Column:
    """The URI a document describes: its top-level ``@id``, else the longest ``@id``
    without a ``#`` fragment among its graph nodes (the version of a version document,
    whose graph also names its artifact and its parts)."""
    doc = jsonld.parse(body)
    top = jsonld.string_field(doc, "@id")
    ids = F.transform(F.coalesce(jsonld.graph_items(doc), F.expr("cast(array() as array<variant>)")),
                      lambda n: jsonld.string_field(n, "@id"))
    plain = F.filter(ids, lambda i: i.isNotNull() & ~i.contains("#"))
    longest = F.array_max(F.transform(plain, lambda i: F.struct(F.length(i).alias("n"), i.alias("id"))))
    return F.coalesce(top, longest["id"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue documents stored one per file under ``path`` (searched recursively), as
    the landed document table: doc_id, doc_uri, fetched_at and loaded_at (the file's
    modification time), http_status 200, body."""
    files = _whole_files(spark, path)
    return files.select(F.xxhash64("file_path").alias("doc_id"), document_uri("body").alias("doc_uri"),
                        F.col("modified_at").alias("fetched_at"), F.col("modified_at").alias("loaded_at"),
                        F.lit(200).alias("http_status"), "body")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as the landed file table: blob_id, download_url (NULL:
    local files have none), local_path (relative to ``root``), content, modified_at."""
    return read_folder(spark, root, content=True).select(
        F.xxhash64("path").alias("blob_id"), F.lit(None).cast("string").alias("download_url"),
        F.col("path").alias("local_path"), "content", "modified_at")


def read_metadata(spark: SparkSession, path: str, version_id: str | None = None) -> DataFrame:
    """Metadata files (each a JSON array of ``{checksum, size, url, ...}`` entries) as
    metadata-mode submissions: release_id, version_id, mode, metadata_json, submitted_at.
    The entries stay JSON text, so sizes like ``12``, ``"12"`` and ``12.0`` remain
    distinguishable for validation."""
    files = _whole_files(spark, path)
    return files.select(F.xxhash64("file_path").alias("release_id"),
                        F.lit(version_id).cast("string").alias("version_id"), F.lit("metadata").alias("mode"),
                        F.col("body").alias("metadata_json"), F.col("modified_at").alias("submitted_at"))
