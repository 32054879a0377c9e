"""Jobs over landed file bytes: hashes, validation, codecs, placement, public URLs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import catalogue as cat
from vellum.operators import files as fl
from vellum.session import job_folder
from vellum.sources.tables import read_table

# Parameters the registered jobs run with when none are given.
DEFAULT_CONVERT_TO = "gz"
DEFAULT_BASE_URL = "https://storage.example.org/webdav"
DEFAULT_REMOTE_PATH = "datasets"


def _blobs(spark, folder):
    return read_table(spark, folder, "file_blobs")


def _parts(spark, folder):
    return cat.catalogue_parts(cat.current_documents(read_table(spark, folder, "jsonld_docs")))


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 and byte length of every landed file."""
    return fl.file_stats(_blobs(spark, folder))


def validate_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file validated against its declared checksum."""
    return fl.validate_checksums(_blobs(spark, folder), _parts(spark, folder))


def detect_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's codec from its name suffix."""
    return fl.detect_compression(_blobs(spark, folder))


def conversion_plan(spark: SparkSession, folder: str, convert_to: str | None = DEFAULT_CONVERT_TO,
                    convert_from: str | None = None) -> DataFrame:
    """Which landed files must be recompressed to the target codec."""
    return fl.conversion_plan(_blobs(spark, folder), convert_to, convert_from).drop("name")


def converted_names(spark: SparkSession, folder: str, convert_to: str = DEFAULT_CONVERT_TO,
                    convert_from: str | None = None) -> DataFrame:
    """Each file's name after conversion to the target codec."""
    return fl.converted_names(_blobs(spark, folder), convert_to, convert_from)


def recompress_files(spark: SparkSession, folder: str, convert_to: str | None = DEFAULT_CONVERT_TO,
                     convert_from: str | None = None, work_root: str | None = None) -> DataFrame:
    """Landed files recompressed to the target codec in a new folder tree."""
    blobs = _blobs(spark, folder)
    validation = fl.validate_checksums(blobs, _parts(spark, folder))
    root = work_root or os.path.join(job_folder(spark, "recompress"), "files")
    return fl.recompress_files(blobs, validation, convert_to, convert_from, root)


def place_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every landed file written to its path in a new folder tree, atomically."""
    root = root or os.path.join(job_folder(spark, "place"), "files")
    return fl.place_files(_blobs(spark, folder), root)


def public_urls(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL,
                remote_path: str = DEFAULT_REMOTE_PATH) -> DataFrame:
    """Public URL of each local file when published from a remote folder."""
    return fl.public_urls(_blobs(spark, folder), base_url, remote_path)


def duplicate_file_content(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with identical bytes from different URLs."""
    return fl.duplicate_file_content(_blobs(spark, folder))


# Hash and length of every landed file (DuckDB dialect).
FILE_STATS_SQL = """
SELECT blob_id, sha256(content) AS sha256, octet_length(content)::BIGINT AS byte_length FROM file_blobs
"""

# Codec by name suffix (DuckDB dialect).
DETECT_COMPRESSION_SQL = r"""
SELECT blob_id, regexp_extract(local_path, '[^/]*$') AS name,
  CASE WHEN lower(local_path) LIKE '%.bz2' THEN 'bz2' WHEN lower(local_path) LIKE '%.gz' THEN 'gz'
       WHEN lower(local_path) LIKE '%.xz' THEN 'xz' END AS codec
FROM file_blobs
"""

# Identical contents under different URLs (DuckDB dialect).
DUPLICATE_FILE_CONTENT_SQL = """
SELECT sha256(content) AS sha256, count(DISTINCT download_url)::BIGINT AS urls,
       count(blob_id)::BIGINT AS blobs, max(octet_length(content))::BIGINT AS bytes
FROM file_blobs GROUP BY 1 HAVING count(DISTINCT download_url) >= 2
"""

# Public URLs for the default base URL and remote folder (DuckDB dialect).
PUBLIC_URLS_SQL = r"""
SELECT blob_id, 'https://storage.example.org/webdav/' ||
       replace(url_encode(regexp_replace('datasets/' || local_path, '^/+', '')), '%2F', '/') AS public_url
FROM file_blobs
"""

# Conversion decision for the default target codec gz, no source restriction (DuckDB dialect).
CONVERSION_PLAN_SQL = r"""
WITH c AS (
  SELECT blob_id,
    CASE WHEN lower(local_path) LIKE '%.bz2' THEN 'bz2' WHEN lower(local_path) LIKE '%.gz' THEN 'gz'
         WHEN lower(local_path) LIKE '%.xz' THEN 'xz' END AS codec
  FROM file_blobs)
SELECT blob_id, coalesce(codec IS NOT NULL AND codec <> 'gz', false) AS "convert",
       CASE WHEN codec IS NOT NULL AND codec <> 'gz' THEN codec END AS source
FROM c
"""

# Names after conversion to gz of the files that convert (DuckDB dialect).
CONVERTED_NAMES_SQL = r"""
WITH c AS (
  SELECT blob_id, regexp_extract(local_path, '[^/]*$') AS name,
    CASE WHEN lower(local_path) LIKE '%.bz2' THEN 'bz2' WHEN lower(local_path) LIKE '%.xz' THEN 'xz' END AS source
  FROM file_blobs)
SELECT blob_id, name, substr(name, 1, length(name) - length(source) - 1) || '.gz' AS new_name
FROM c WHERE source IS NOT NULL
"""
