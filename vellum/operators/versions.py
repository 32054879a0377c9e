"""What changes from version to version of a dataset, and what a mirror of the latest ones must fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.identifiers import last_segment
from vellum.operators.catalogue import document_rejects, normalise_doc_uri
from vellum.operators.files import validate_checksums
from vellum.operators.ranking import row_numbers


def consecutive_versions(version_edges: DataFrame, current: DataFrame) -> DataFrame:
    """``artifact_uri``, ``version_uri`` and ``previous_uri`` for every version but an artifact's first.

    Versions count if they have a readable current document. They are ordered as whole strings.
    """
    named = version_edges.select("artifact_uri", normalise_doc_uri("version_uri").alias("version_uri")).distinct()
    documents = current.withColumnRenamed("doc_uri", "version_uri").join(named, "version_uri", "left_semi")
    unread = document_rejects(documents.withColumnRenamed("version_uri", "doc_uri")).select(F.col("doc_uri").alias("version_uri"))
    readable = documents.select("version_uri").join(unread, "version_uri", "left_anti")
    ranked = row_numbers(named.join(readable, "version_uri", "left_semi"), ["artifact_uri"], [F.col("version_uri")])
    before = ranked.select("artifact_uri", F.col("version_uri").alias("previous_uri"), (F.col("rn") + 1).alias("rn"))
    return ranked.join(before, ["artifact_uri", "rn"]).select("artifact_uri", "version_uri", "previous_uri")


def version_changes(version_edges: DataFrame, current: DataFrame, parts: DataFrame) -> DataFrame:
    """Files that a version adds, removes or changes against the version before it.

    Files match by name; the last part with a name counts. ``change`` is ``added``, ``removed``,
    ``changed`` (other checksum, ignoring case) or ``unknown`` (a checksum is missing).
    """
    steps = consecutive_versions(version_edges, current)
    files = (parts.groupBy("version_uri", last_segment("file_uri").alias("name"))
                  .agg(F.max_by(F.struct(F.lower("checksum").alias("checksum")), "pos").alias("file")))
    new = steps.join(files, "version_uri").select(*steps.columns, "name", F.col("file").alias("new"), F.lit(None).alias("old"))
    old = steps.join(files.withColumnRenamed("version_uri", "previous_uri"), "previous_uri").select(
        *steps.columns, "name", F.lit(None).alias("new"), F.col("file").alias("old"))
    both = new.union(old).groupBy("artifact_uri", "version_uri", "previous_uri", "name").agg(
        F.max("new").alias("new"), F.max("old").alias("old"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
               .when(F.col("new.checksum").isNull() | F.col("old.checksum").isNull(), "unknown")
               .when(F.col("new.checksum") != F.col("old.checksum"), "changed"))
    return both.withColumn("change", change).where("change IS NOT NULL").drop("new", "old")


def mirror_plan(latest_versions: DataFrame, parts: DataFrame, blobs: DataFrame) -> DataFrame:
    """For every URL of a latest version or a landed file, what a mirror must do.

    ``action``: ``fetch`` what has not landed, ``refetch`` what landed with another checksum than
    declared, ``keep`` the rest; landed files of no latest version are ``not_latest``. ``bytes``
    is what has to be transferred, NULL if its size is not declared.
    """
    latest = latest_versions.select(F.col("latest_version_uri").alias("version_uri")).distinct()
    place = F.struct("version_uri", "pos")
    wanted = (parts.join(latest, "version_uri", "left_semi")
                   .groupBy(F.coalesce("download_url", "file_uri").alias("url"))
                   .agg(F.max("version_uri").alias("version_uri"), F.max_by("byte_size", place).alias("byte_size")))
    checked = validate_checksums(blobs.where("download_url IS NOT NULL"), parts)
    landed = (checked.groupBy(F.col("download_url").alias("url"))
                     .agg(F.max("blob_id").alias("blob_id"), F.max_by("status", "blob_id").alias("status")))
    action = (F.when(F.col("blob_id").isNull(), "fetch").when(F.col("version_uri").isNull(), "not_latest")
               .when(F.col("status") == "mismatch", "refetch").otherwise("keep"))
    return wanted.join(landed, "url", "full").withColumn("action", action).select(
        "url", "action", "version_uri", "blob_id",
        F.when(F.col("action").isin("fetch", "refetch"), F.col("byte_size")).otherwise(F.lit(0)).cast("bigint").alias("bytes"))
