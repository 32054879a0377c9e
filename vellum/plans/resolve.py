"""Download-resolution jobs over the landed targets, documents and collection answers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import catalogue as cat
from vellum.operators import resolve as res
from vellum.operators.strict import refuse
from vellum.session import materialize
from vellum.sources.tables import read_table


@dataclass
class Catalogue:
    """The flattened catalogue tables derived from one read of the landed documents."""
    current: DataFrame
    parts: DataFrame
    artifact_edges: DataFrame
    version_edges: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str, kinds: tuple[str, ...] = cat.KINDS) -> "Catalogue":
        """Flatten the landed documents once and cut the lineage there.

        Only the tables of ``kinds`` have rows; jobs on edges leave parts out.

        Jobs that join several catalogue tables read them from one flattening written
        to the shared checkpoint folder, instead of parsing every document again for
        each table.
        """
        current = cat.current_documents(read_table(spark, folder, "jsonld_docs"))
        flat = materialize(cat.flatten_catalogue(current, kinds), "catalogue", partition_by=("kind",))
        return cls(current=current, parts=cat.parts_of(flat),
                   artifact_edges=cat.artifact_edges_of(flat), version_edges=cat.version_edges_of(flat))

    @property
    def latest(self) -> DataFrame:
        return cat.latest_versions(self.version_edges)

    @property
    def checksum_map(self) -> DataFrame:
        return cat.checksum_map(self.parts)


def _targets(spark, folder):
    return read_table(spark, folder, "targets")


def _members(spark, folder):
    return res.collection_members(read_table(spark, folder, "query_results"))


def resolved_with_order(spark: SparkSession, folder: str) -> DataFrame:
    c = Catalogue.load(spark, folder)
    return res.resolve_with_order(_targets(spark, folder), c.artifact_edges, c.version_edges, c.latest,
                                  c.parts, _members(spark, folder))


def identifier_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested identifier split into host, account, group, artifact, version, file."""
    return res.identifier_parts_table(_targets(spark, folder))


def target_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested identifier classified for download and for delete."""
    return res.target_kinds(_targets(spark, folder))


def derive_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Version, artifact, group and query-endpoint URIs of every requested identifier."""
    return res.derive_uris(_targets(spark, folder), read_table(spark, folder, "hosts"))


def collection_members(spark: SparkSession, folder: str) -> DataFrame:
    """Collection query answers flattened into ordered member file URLs."""
    return _members(spark, folder)


def collection_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed collection query answers with the reason."""
    return res.collection_rejects(read_table(spark, folder, "query_results"))


def expand_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group download targets expanded into their artifacts."""
    c = Catalogue.load(spark, folder, ("artifact",))
    return res.expand_groups(res.download_targets(_targets(spark, folder)), c.artifact_edges)


def expand_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Artifact download targets expanded into their latest or all versions."""
    c = Catalogue.load(spark, folder, ("version",))
    return res.expand_artifacts(res.download_targets(_targets(spark, folder)), c.version_edges, c.latest)


def expand_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version targets and expanded artifact targets expanded into their files."""
    c = Catalogue.load(spark, folder)
    k = res.download_targets(_targets(spark, folder))
    versions = res.version_targets(k).unionByName(
        res.expand_artifacts(k, c.version_edges, c.latest).select("target_id", "version_uri"))
    return res.expand_versions(versions, c.parts)


def expand_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Collection download targets expanded into their member file URLs."""
    return res.expand_collections(res.download_targets(_targets(spark, folder)), _members(spark, folder))


def resolve_download_targets(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every download request resolved into the exact bag of file URLs it denotes.

    With ``strict``, a target that cannot be resolved or a malformed collection answer fails the job.
    """
    if strict:
        refuse(unsupported_targets(spark, folder), "targets that cannot be resolved")
        refuse(collection_rejects(spark, folder), "malformed collection answers")
    return resolved_with_order(spark, folder).select(*res.RESOLVED_COLUMNS)


def unsupported_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Download targets that cannot be resolved, with their kind."""
    return res.unsupported_targets(_targets(spark, folder))


def versions_to_read(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct version documents needed for the checksums of resolved files."""
    return res.versions_to_read(resolve_download_targets(spark, folder))


def attach_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved files with the checksum their own version document declares."""
    c = Catalogue.load(spark, folder)
    resolved = res.resolve_download_targets(_targets(spark, folder), c.artifact_edges, c.version_edges,
                                            c.latest, c.parts, _members(spark, folder))
    return res.attach_checksums(resolved, c.checksum_map)


def attach_checksum_single(spark: SparkSession, folder: str) -> DataFrame:
    """Single-file targets with the expected checksum, falling back to the https form."""
    c = Catalogue.load(spark, folder)
    return res.attach_checksum_single(_targets(spark, folder), c.checksum_map)


def target_paths(spark: SparkSession, folder: str, local_dir: str | None = None) -> DataFrame:
    """Where each resolved file is written: catalogue tree, or flat under ``local_dir``."""
    return res.target_paths(resolved_with_order(spark, folder), local_dir).drop("_order")


def target_collisions(spark: SparkSession, folder: str, local_dir: str | None = None) -> DataFrame:
    """Local paths several resolved files of one request would overwrite, and the survivor."""
    return res.target_collisions(res.target_paths(resolved_with_order(spark, folder), local_dir))


def select_files(spark: SparkSession, folder: str, prefix: str = "",
                 max_bytes: int = res.DEFAULT_MAX_BYTES, n: int = res.DEFAULT_LIMIT) -> DataFrame:
    """The first ``n`` catalogue files (by URI) under ``prefix`` and below ``max_bytes``."""
    return res.select_files(cat.catalogue_parts(cat.current_documents(read_table(spark, folder, "jsonld_docs"))), prefix, max_bytes, n)


# Identifier pieces in SQL (DuckDB dialect), for comparing with the job.
IDENTIFIER_PARTS_SQL = r"""
WITH s AS (
  SELECT target_id,
         string_split(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
             target, '^https://', ''), '^http://', ''), '^/+', ''), '/+$', ''), '/') AS p
  FROM targets)
SELECT target_id, p[1] AS host, p[2] AS account, p[3] AS grp, p[4] AS artifact,
       p[5] AS version, p[6] AS file
FROM s
"""

# Download and delete kinds in SQL (DuckDB dialect).
TARGET_KINDS_SQL = r"""
WITH s AS (
  SELECT target_id, target,
         string_split(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
             target, '^https://', ''), '^http://', ''), '^/+', ''), '/+$', ''), '/') AS p
  FROM targets)
SELECT target_id,
  CASE WHEN NOT (starts_with(target, 'http://') OR starts_with(target, 'https://'))
            THEN CASE WHEN starts_with(target, 'file://') THEN 'file_query_unsupported' ELSE 'query' END
       WHEN p[3] = 'collections' AND p[4] IS NOT NULL THEN 'collection'
       WHEN p[6] IS NOT NULL THEN 'file'
       WHEN p[5] IS NOT NULL THEN 'version'
       WHEN p[4] IS NOT NULL THEN 'artifact'
       WHEN p[3] IS NOT NULL AND p[3] <> 'collections' THEN 'group'
       WHEN p[2] IS NOT NULL THEN 'account_unsupported'
       ELSE 'unsupported' END AS download_kind,
  CASE WHEN p[3] = 'collections' AND p[4] IS NOT NULL THEN 'collection'
       WHEN p[6] IS NOT NULL THEN 'file_unsupported'
       WHEN p[5] IS NOT NULL THEN 'version'
       WHEN p[4] IS NOT NULL THEN 'artifact'
       WHEN p[3] IS NOT NULL AND p[3] <> 'collections' THEN 'group'
       ELSE 'unsupported' END AS delete_kind
FROM s
"""

# Derived URIs and query endpoint in SQL (DuckDB dialect).
DERIVE_URIS_SQL = r"""
WITH s AS (
  SELECT target_id,
         string_split(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
             target, '^https://', ''), '^http://', ''), '^/+', ''), '/+$', ''), '/') AS p
  FROM targets)
SELECT target_id,
  CASE WHEN p[5] IS NOT NULL THEN 'https://' || array_to_string(p[1:5], '/') END AS version_uri,
  CASE WHEN p[4] IS NOT NULL THEN 'https://' || array_to_string(p[1:4], '/') END AS artifact_uri,
  CASE WHEN p[3] IS NOT NULL THEN 'https://' || array_to_string(p[1:3], '/') END AS group_uri,
  CASE WHEN p[1] IS NULL OR p[1] = '' THEN NULL
       ELSE coalesce(h.sparql_endpoint, 'https://' || p[1] || '/sparql') END AS endpoint
FROM s LEFT JOIN hosts h ON h.host = p[1]
"""
