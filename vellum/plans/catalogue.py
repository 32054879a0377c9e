"""Catalogue jobs: the flattened tables of the landed JSON-LD documents.

Each job reads the landed ``jsonld_docs`` table from a folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import catalogue as cat
from vellum.sources.tables import read_table


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return cat.current_documents(read_table(spark, folder, "jsonld_docs"))


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The current landed text of every catalogue document URI."""
    return _current(spark, folder)


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every current document exploded into its graph nodes."""
    return cat.graph_nodes(_current(spark, folder))


def document_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents that cannot be read as catalogue graphs, with a reason."""
    return cat.document_rejects(_current(spark, folder))


def catalogue_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every file (Part node) of every current document with its declared checksum."""
    return cat.catalogue_parts(_current(spark, folder))


def artifact_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The artifacts each current group document names."""
    return cat.artifact_edges(_current(spark, folder))


def version_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The versions each current artifact document names."""
    return cat.version_edges(_current(spark, folder))


def checksum_map(spark: SparkSession, folder: str) -> DataFrame:
    """Expected-checksum lookup per version, keyed by file URI and by node id."""
    return cat.checksum_map(cat.catalogue_parts(_current(spark, folder)))


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each artifact by whole-string order."""
    return cat.latest_versions(cat.version_edges(_current(spark, folder)))


def ranked_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each artifact's version references ranked newest first by string order."""
    return cat.ranked_versions(cat.version_edges(_current(spark, folder)))


# Current document per URI, stated in SQL over the landed table (DuckDB dialect).
CURRENT_DOCUMENTS_SQL = """
SELECT doc_uri, doc_id, fetched_at, body FROM (
  SELECT regexp_replace(doc_uri, '/+$', '') AS doc_uri, doc_id, fetched_at, body,
         row_number() OVER (PARTITION BY regexp_replace(doc_uri, '/+$', '')
                            ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM jsonld_docs WHERE http_status = 200 AND body IS NOT NULL) t
WHERE rn = 1
"""
