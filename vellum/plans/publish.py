"""Publishing jobs over landed release submissions, distribution strings and file bytes."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions import distributions as dist
from vellum.operators import files as fl
from vellum.operators import publish as pb
from vellum.operators.history import VersionCatalogue, deletion_events
from vellum.operators.ranking import row_numbers
from vellum.operators.strict import refuse
from vellum.plans import deletion
from vellum.plans.catalogue import catalogue_parts
from vellum.session import job_folder, materialize
from vellum.sources.stores import Store
from vellum.sources.tables import read_table

DEFAULT_BASE_URL = "https://storage.example.org/webdav"  # public base of published files
DEFAULT_REMOTE_PATH = "datasets"                          # remote folder files are placed in


def _dists(spark, folder):
    return read_table(spark, folder, "distributions")


def _releases(spark, folder):
    return read_table(spark, folder, "releases")


def _blobs(spark, folder):
    return read_table(spark, folder, "file_blobs")


def content_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The content-variant field of each distribution string as a map."""
    return pb.content_variants(_dists(spark, folder))


def declared_filetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Declared format and compression of each distribution string."""
    return pb.declared_filetypes(_dists(spark, folder))


def file_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Suffix, format and compression of each distribution."""
    return pb.file_extensions(_dists(spark, folder))


def declared_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Declared SHA-256 and byte length of each distribution string."""
    return pb.declared_stats(_dists(spark, folder))


def parse_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distribution string parsed into typed fields, rejects with a reason."""
    return pb.parse_distributions(_dists(spark, folder))


def format_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted distributions written back as canonical strings."""
    return pb.format_distributions(pb.parse_distributions(_dists(spark, folder)))


def fill_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution hash and length, completed from landed bytes where undeclared."""
    d = _dists(spark, folder)
    st = dist.declared_stats("dist")
    rows = d.select("dist_id", dist.url("dist").alias("url"), st["sha256"].alias("sha256"),
                    st["length"].alias("length"))
    return pb.fill_file_stats(rows, _blobs(spark, folder)).select("dist_id", "sha256", "length", "source")


def part_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted distribution rendered as the Part node of a dataset."""
    parsed = pb.accepted(pb.parse_distributions(_dists(spark, folder)))
    return pb.part_json(pb.fill_file_stats(parsed, _blobs(spark, folder)))


def validate_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of metadata-mode submissions validated, with the failing rule."""
    return pb.validate_metadata(_releases(spark, folder)).select(*pb.VALIDATED_COLUMNS)


def number_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Valid metadata entries numbered in submission order."""
    return pb.number_entries(pb.validate_metadata(_releases(spark, folder))) \
        .select("release_id", "entry_pos", "n", "variant")


def publish_from_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata-mode submissions as typed distribution records."""
    return pb.publish_from_metadata(pb.validate_metadata(_releases(spark, folder)))


def validate_version_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each submitted version id names account, group, artifact and version."""
    return pb.validate_version_ids(_releases(spark, folder)) \
        .select("release_id", "valid", "version", "artifact_id", "group_id")


def require_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Releases rejected for several files without content variants."""
    return pb.require_variants(pb.parse_distributions(_dists(spark, folder)))


def publish_preflight(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Whether each submitted release can be published as a whole, and its first fault if not.

    With ``strict``, any fault fails the job, so that nothing after it is published.
    """
    releases = _releases(spark, folder)
    found = pb.first_faults(releases, pb.parse_distributions(_dists(spark, folder)), pb.validate_metadata(releases))
    if strict:
        refuse(found.where("reason IS NOT NULL"), "releases that cannot be published")
    return found


def duplicate_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Releases where two files carry the same content variants."""
    return pb.duplicate_variants(pb.parse_distributions(_dists(spark, folder)))


def _refuse_bad_ids(releases: DataFrame) -> None:
    refuse(pb.validate_version_ids(releases).where("NOT coalesce(valid, false)").select("release_id", "normalised_id"),
           "releases without a valid version id")


def upsert_catalogue(spark: SparkSession, folder: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Submitted releases merged into the version catalogue stored under ``root``.

    The latest submission of each version wins. A later run with the same ``root`` continues the
    catalogue; running it again, or with the releases in several parts, gives the same table. With
    ``strict``, a release without a valid version id fails the job and leaves the catalogue as it is.
    """
    if strict:
        _refuse_bad_ids(_releases(spark, folder))
    stored = VersionCatalogue(spark, root or job_folder(spark, "catalogue"), buckets=16)
    stored.merge(_releases(spark, folder))
    return stored.live()


def catalogue_history(spark: SparkSession, folder: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """The stored version catalogue after all releases and delete requests.

    One row for each release with the time in which it was live. ``root`` and ``strict`` as for
    ``upsert_catalogue``; targets that cannot be deleted are refused, too.
    """
    if strict:
        _refuse_bad_ids(_releases(spark, folder))
        refuse(deletion.deletion_rejects(spark, folder), "targets that cannot be deleted")
    stored = VersionCatalogue(spark, root or job_folder(spark, "catalogue"), buckets=16)
    plan = deletion.exclude_kept(spark, folder)
    stored.merge(_releases(spark, folder), deletion_events(plan, read_table(spark, folder, "targets")))
    return stored.history()


def publish_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files published per kept version."""
    releases = _releases(spark, folder)
    return pb.publish_summary(releases, pb.parse_distributions(_dists(spark, folder)),
                              pb.validate_metadata(releases))


def build_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """One publishable JSON-LD dataset document per submitted release."""
    return pb.build_datasets(_releases(spark, folder), _dists(spark, folder), _blobs(spark, folder))


def write_datasets(spark: SparkSession, folder: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """The dataset document of each version's latest release written as one file per
    version under ``out/account=<account>/group/artifact/version.jsonld``.

    Documents are streamed into files by Arrow-batched tasks (header, parts in order,
    footer) and renamed into place when complete; the returned table of written files is
    read back from a table written next to them. With ``strict``, a release that could not be
    published as a whole fails the job before anything is written.
    """
    if strict:
        refuse(publish_preflight(spark, folder).where("reason IS NOT NULL"), "releases that cannot be published")
    out = (out or os.path.join(job_folder(spark, "datasets"), "datasets")).rstrip("/")
    Store(out)  # an unknown kind of storage fails before any work
    releases = _releases(spark, folder)
    winners = pb.merge_catalogue(None, releases).select("release_id")
    frames, parts = pb.dataset_frames(releases, _dists(spark, folder), _blobs(spark, folder))
    frames = frames.join(winners, "release_id", "left_semi")
    rel = F.regexp_replace("version_id", r"^[^:/]+://[^/]+/[^/]+/", "")
    path = F.concat(F.lit("account="), F.col("account"), F.lit("/"), rel, F.lit(".jsonld"))
    n = max(1, spark.sparkContext.defaultParallelism)
    index = out + "/_written"
    pb.write_dataset_files(frames, parts, out, path, n).write.mode("errorifexists").parquet(index)
    return spark.read.parquet(index)


VERSION_FOLDER = r"^([^/]+/[^/]+/[^/]+/[^/]+)/"  # account, group, artifact and version of a local path


def local_files_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """Local files that publishing leaves out: ``blob_id``, ``local_path`` and the first ``reason``.

    ``outside`` the remote folder, in ``no_version_folder``, ``checksum_mismatch`` with the catalogue, or
    ``overwritten`` by a later file of the same path.
    """
    blobs = _blobs(spark, folder)
    status = fl.validate_checksums(blobs, catalogue_parts(spark, folder)).select("blob_id", (F.col("status") == "mismatch").alias("_differs"))
    checked = blobs.select("blob_id", "local_path", "modified_at").join(status, "blob_id")
    latest = (checked.where("NOT _differs").groupBy("local_path")
              .agg(F.max_by("blob_id", F.struct("modified_at", "blob_id")).alias("_latest")))
    reason = (F.when(fl.leaves_root("local_path"), "outside").when(~F.col("local_path").rlike(VERSION_FOLDER), "no_version_folder")
               .when(F.col("_differs"), "checksum_mismatch").when(F.col("_latest") != F.col("blob_id"), "overwritten"))
    return checked.join(latest, "local_path", "left").select("blob_id", "local_path", reason.alias("reason")).where("reason IS NOT NULL")


def publish_local_files(spark: SparkSession, folder: str, remote_root: str | None = None,
                        base_url: str = DEFAULT_BASE_URL, remote_path: str = DEFAULT_REMOTE_PATH) -> DataFrame:
    """Publish landed local files: hash them, place them in the remote folder, compute
    their public URLs and build one dataset document per version folder.

    A file's version is the first four segments of its local path
    (account/group/artifact/version); its parts get ``count=n`` variants in path order,
    and the version takes its title and licence from the latest release of that version,
    whatever its host. Files that differ from their declared checksum, and the others that
    ``local_files_left_out`` lists, are not published.
    Columns: version_key, version_id, account, files, document.
    """
    left_out = materialize(local_files_left_out(spark, folder).select("blob_id"), "left-out")
    blobs = _blobs(spark, folder).join(left_out, "blob_id", "left_anti")
    remote_root = (remote_root or os.path.join(job_folder(spark, "publish"), "remote")).rstrip("/")
    placed = fl.place_files(blobs, os.path.join(remote_root, remote_path)).where(F.col("status") == "written")
    urls = fl.public_urls(blobs, base_url, remote_path)
    stats = fl.file_stats(blobs)
    files = (blobs.select("blob_id", "local_path")
                  .join(placed.select("blob_id"), "blob_id", "left_semi")
                  .join(urls, "blob_id").join(stats, "blob_id")
                  .withColumn("version_key", F.regexp_extract("local_path", VERSION_FOLDER, 1)))
    ext = dist.name_extensions("local_path")
    numbered = row_numbers(files, ["version_key"], [F.col("local_path").asc(), F.col("blob_id").asc()], "_rn") \
        .select("version_key", F.col("public_url").alias("url"), "sha256", F.col("byte_length").alias("length"),
                ext["format"].alias("format"), ext["compression"].alias("compression"),
                (F.col("_rn") - 1).cast("bigint").alias("seq"))
    rows = numbered.withColumn("variants", F.create_map(F.lit("count"), F.col("seq").cast("string")))
    parts = pb.part_json(rows, ("version_key", "seq"))
    grouped = parts.groupBy("version_key").agg(
        F.sort_array(F.collect_list(F.struct("seq", "part_json"))).alias("_p"))
    # Several hosts may hold one path: the latest release of all gives its version's data.
    released = pb.merge_catalogue(None, _releases(spark, folder))
    latest = F.max_by(F.struct(*released.columns), F.struct("submitted_at", "release_id"))
    catalogue = (released.groupBy(F.regexp_replace("version_id", r"^[^:/]+://[^/]+/", "").alias("version_key"))
                 .agg(latest.alias("_r")).select("version_key", "_r.*"))
    releases = _releases(spark, folder).select("release_id", "abstract", "description", "attribution",
                                               "derived_from")
    meta = catalogue.join(releases, "release_id")
    d = grouped.join(meta, "version_key", "left")
    dist_json = F.concat(F.lit("["), F.array_join(F.transform("_p", lambda p: p["part_json"]), ","), F.lit("]"))
    version_id = F.coalesce(F.col("version_id"), F.col("version_key"))
    artifact_id = F.regexp_replace(version_id, r"/[^/]*$", "")
    artifact = F.to_json(F.struct(artifact_id.alias("@id"), F.lit("Artifact").alias("@type"),
                                  "title", "abstract", "description"))
    version = F.to_json(F.struct(
        F.array(F.lit("Version"), F.lit("Dataset")).alias("@type"), version_id.alias("@id"),
        F.substring_index(version_id, "/", -1).alias("hasVersion"), "title", "abstract", "description",
        "license", "attribution", F.col("derived_from").alias("wasDerivedFrom")))
    version = F.concat(F.regexp_replace(version, r"\}$", ""), F.lit(',"distribution":'), dist_json, F.lit("}"))
    doc = F.concat(F.lit('{"@context":' + json.dumps(pb.DEFAULT_CONTEXT) + ',"@graph":['),
                   artifact, F.lit(","), version, F.lit("]}"))
    return d.select("version_key", version_id.alias("version_id"),
                    F.substring_index("version_key", "/", 1).alias("account"),
                    F.size("_p").cast("bigint").alias("files"), doc.alias("document"))


# Version-id checks in SQL (DuckDB dialect).
VALIDATE_VERSION_IDS_SQL = r"""
WITH s AS (SELECT release_id, regexp_replace(regexp_replace(version_id, '^/+', ''), '/+$', '') AS id
           FROM releases)
SELECT release_id, length(id) - length(replace(id, '/', '')) >= 4 AS valid,
  CASE WHEN length(id) - length(replace(id, '/', '')) >= 4 THEN regexp_extract(id, '[^/]*$') END AS version,
  CASE WHEN length(id) - length(replace(id, '/', '')) >= 4 THEN regexp_replace(id, '/[^/]*$', '') END AS artifact_id,
  CASE WHEN length(id) - length(replace(id, '/', '')) >= 4
       THEN regexp_replace(regexp_replace(id, '/[^/]*$', ''), '/[^/]*$', '') END AS group_id
FROM s
"""

# The merged version catalogue (DuckDB dialect).
UPSERT_CATALOGUE_SQL = r"""
WITH s AS (SELECT *, regexp_replace(regexp_replace(version_id, '^/+', ''), '/+$', '') AS id FROM releases)
SELECT id AS version_id, arg_max(release_id, (submitted_at, release_id)) AS release_id,
       arg_max(title, (submitted_at, release_id)) AS title,
       arg_max(license, (submitted_at, release_id)) AS license,
       max(submitted_at) AS submitted_at
FROM s WHERE length(id) - length(replace(id, '/', '')) >= 4 GROUP BY id
"""

# Declared stats of each distribution string (DuckDB dialect).
DECLARED_STATS_SQL = r"""
WITH s AS (SELECT dist_id, string_split(dist, '|') AS f FROM distributions),
t AS (SELECT dist_id, len(f) AS nf, f[len(f)] AS last FROM s),
u AS (SELECT dist_id, nf >= 2 AND contains(last, ':') AS has, string_split(last, ':') AS p FROM t)
SELECT dist_id,
  CASE WHEN has AND len(p) = 2 AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
       THEN p[1] END AS sha256,
  CASE WHEN has AND len(p) = 2 AND regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS length,
  CASE WHEN has AND NOT (len(p) = 2 AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL)
       THEN 'bad_stats' END AS reason
FROM u
"""

# Declared format and compression (DuckDB dialect).
DECLARED_FILETYPES_SQL = r"""
WITH s AS (SELECT dist_id, string_split(dist, '|') AS f FROM distributions)
SELECT dist_id,
  CASE WHEN len(f) - 1 IN (3, 4) THEN f[3]
       WHEN len(f) - 1 = 2 AND NOT contains(f[3], ':') THEN f[3] END AS format,
  CASE WHEN len(f) - 1 = 4 THEN f[4]
       WHEN len(f) - 1 = 3 AND NOT contains(f[4], ':') THEN f[4] END AS compression
FROM s
"""
