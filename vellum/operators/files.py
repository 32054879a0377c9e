"""Landed file bytes: hashes, checksum validation, codecs, placement and recompression.

Hashes and lengths are native expressions (``sha2``, ``octet_length``) over the binary
column. Writing files is the one thing columns cannot do: it runs in Arrow-batched
Python tasks (``mapInPandas``) that write through :class:`vellum.sources.stores.Store`. A failed or
retried task never leaves a partial file visible, and a re-run writes the same bytes again.
"""

from __future__ import annotations

import lzma
import os
import zlib
from io import BytesIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import compression as codec
from vellum.functions.identifiers import last_segment
from vellum.sources.stores import Store

PUBLIC_URL_SAFE = "/"  # besides letters, digits and '_.-~', the one character left unencoded


def file_stats(blobs: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) and byte length of every landed file, bytes as stored."""
    return blobs.select("blob_id", F.sha2("content", 256).alias("sha256"),
                        F.octet_length("content").cast("bigint").alias("byte_length"))


def expected_by_url(parts: DataFrame) -> DataFrame:
    """Declared checksum per download URL: among parts declaring one, the greatest
    (version_uri, pos) wins. Aggregated map-side before the shuffle."""
    return (parts.where(F.col("checksum").isNotNull() & F.col("download_url").isNotNull())
                 .groupBy("download_url")
                 .agg(F.max_by("checksum", F.struct("version_uri", "pos")).alias("expected")))


def validate_checksums(blobs: DataFrame, parts: DataFrame) -> DataFrame:
    """Every landed file against the checksum its catalogue document declares.

    Status, first match: ``no_expected``, ``not_computed``, ``ok`` (equal ignoring
    case), ``mismatch``. Files with ``mismatch`` are withheld from later steps.
    """
    actual = blobs.select("blob_id", "download_url", F.sha2("content", 256).alias("actual"))
    j = actual.join(expected_by_url(parts), "download_url", "left")
    status = (F.when(F.col("expected").isNull(), "no_expected")
               .when(F.col("actual").isNull(), "not_computed")
               .when(F.lower("expected") == F.col("actual"), "ok")
               .otherwise("mismatch"))
    return j.select("blob_id", "download_url", "expected", "actual", status.alias("status"))


def detect_compression(blobs: DataFrame) -> DataFrame:
    """Codec of each landed file from its name suffix; content is not inspected."""
    name = last_segment("local_path")
    return blobs.select("blob_id", name.alias("name"), codec.detect_compression(name).alias("codec"))


def conversion_plan(blobs: DataFrame, convert_to: str | None, convert_from: str | None = None) -> DataFrame:
    """Which files must be recompressed to ``convert_to``, and from which source codec."""
    to = codec.check_codec(convert_to, "target")
    frm = codec.check_codec(convert_from, "source")
    d = detect_compression(blobs)
    convert = codec.should_convert(F.col("codec"), to, frm)
    return d.select("blob_id", "name", convert.alias("convert"),
                    F.when(convert, F.col("codec")).alias("source"))


def converted_names(blobs: DataFrame, convert_to: str, convert_from: str | None = None) -> DataFrame:
    """New name of each file to convert: source suffix replaced by the target codec's."""
    to = codec.check_codec(convert_to, "target")
    plan = conversion_plan(blobs, convert_to, convert_from).where(F.col("convert"))
    return plan.select("blob_id", "name", codec.converted_name("name", "source", to).alias("new_name"))


# ---------------------------------------------------------------------------------------
# Writing files
# ---------------------------------------------------------------------------------------

def leaves_root(path: str) -> Column:
    """True for a path with a ``..`` piece, which could lead out of the folder it is meant for."""
    return F.array_contains(F.split(path, "/"), "..")


def _write_batches(root: str):
    def run(batches):
        store = Store(root)
        for pdf in batches:
            for name, content in zip(pdf["local_path"], pdf["content"]):
                store.write(name, [content])
            yield pdf[["blob_id"]].assign(done=True)
    return run


def place_files(blobs: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write every landed file to ``root/local_path`` and report what is left there.

    When several files share a local path, the one with the greatest ``modified_at``
    (ties: greatest ``blob_id``) is the only one written; the others are reported as
    ``overwritten``. Writing only the survivor keeps concurrent tasks from racing on one
    path. Paths with a ``..`` piece are not written and reported as ``outside``. The result is computed when returned (an eager job), since it reports files
    actually on disk.
    """
    root = root.rstrip("/")
    Store(root)  # an unknown kind of storage fails before any work
    # the survivor of each path, aggregated map-side: many copies of one path never meet in one task
    winners = (blobs.groupBy("local_path")
                    .agg(F.max_by("blob_id", F.struct("modified_at", "blob_id")).alias("_winner")))
    ranked = (blobs.select("blob_id", "local_path",
                           F.concat(F.lit(root + "/"), F.col("local_path")).alias("path"),
                           F.octet_length("content").cast("bigint").alias("bytes"))
                   .join(winners, "local_path")
                   .withColumn("status", F.when(leaves_root("local_path"), "outside")
                                          .when(F.col("blob_id") == F.col("_winner"), "written")
                                          .otherwise("overwritten")))
    survivors = blobs.select("blob_id", "content").join(
        ranked.where(F.col("status") == "written").select("blob_id", "local_path"), "blob_id")
    n = partitions or max(1, survivors.sparkSession.sparkContext.defaultParallelism)
    written = (survivors.repartition(n, "local_path")
                        .mapInPandas(_write_batches(root), "blob_id bigint, done boolean"))
    written.write.format("noop").mode("overwrite").save()
    return ranked.select("blob_id", "path", "status", "bytes")


def _target_folders(todo: DataFrame, landed: DataFrame) -> DataFrame:
    """``blob_id``, ``folder`` of each converted file, and whether the blob ``owns`` its source path.

    A converted file lies beside its source. Where another file has or gets the same name
    there, it goes to a folder of its own below, so no content replaces another. Of several
    landed files with one path only the last modified is on disk and owns the path.
    """
    latest = F.struct("modified_at", "blob_id")
    paths = landed.groupBy("local_path").agg(F.max_by("blob_id", latest).alias("_owner"))
    beside = F.regexp_replace("local_path", r"[^/]*\z", "")
    named = (todo.select("blob_id", "local_path", "modified_at", beside.alias("_beside"),
                         F.concat(beside, F.col("new_name")).alias("_target"))
                 .join(paths, "local_path").withColumn("owns", F.col("blob_id") == F.col("_owner")))
    first = named.where("owns").groupBy("_target").agg(F.max_by("blob_id", latest).alias("_first"))
    taken = paths.select(F.col("local_path").alias("_target"), F.lit(True).alias("_taken"))
    free = F.col("_taken").isNull() & F.col("owns") & (F.col("_first") == F.col("blob_id"))
    apart = F.concat("_beside", F.lit("_same-name/"), F.col("blob_id").cast("string"), F.lit("/"))
    return (named.join(first, "_target", "left").join(taken, "_target", "left")
                 .select("blob_id", "owns", F.when(free, F.col("_beside")).otherwise(apart).alias("folder")))


def _recompress_batches(root: str, convert_to: str):
    """Recompress files from where they were placed; only a file that is not there is in ``content``."""
    def run(batches):
        store = Store(root)
        for pdf in batches:
            out = []
            for blob_id, content, source, local_path, new_name, folder, owns in zip(
                    pdf["blob_id"], pdf["content"], pdf["source"], pdf["local_path"], pdf["new_name"],
                    pdf["folder"], pdf["owns"]):
                placed = local_path if owns else None
                try:
                    with store.open(placed) if owns else BytesIO(content) as file:
                        stats = codec.recompress(file, source, store, folder + new_name, convert_to)
                    out.append((blob_id, new_name, "converted", *stats, placed))
                except (ValueError, OSError, EOFError, lzma.LZMAError, zlib.error):
                    out.append((blob_id, None, "failed", None, None, placed))
            yield pd.DataFrame(out, columns=["blob_id", "new_name", "status", "decoded_sha256",
                                             "decoded_length", "source_path"])
    return run


def _remove_sources(root: str):
    def run(batches):
        store = Store(root)
        for pdf in batches:
            for name in pdf["source_path"]:
                store.remove(name)
            yield pdf[["blob_id"]]
    return run


RECOMPRESS_SCHEMA = ("blob_id bigint, new_name string, status string, decoded_sha256 string, "
                     "decoded_length bigint, source_path string")


def recompress_files(blobs: DataFrame, validation: DataFrame, convert_to: str | None,
                     convert_from: str | None, work_root: str, partitions: int | None = None) -> DataFrame:
    """Recompress landed files to ``convert_to`` in a folder tree this job builds.

    Unknown codec names stop the job before anything is written. Files whose checksum
    validation says ``mismatch`` are skipped. Steps, each one a Spark job whose result is
    written to a table before the next starts:

    0. write the ids of the withheld files (validation ``mismatch``);
    1. place every file under ``work_root/local_path`` (atomic writes);
    2. read the placed files block by block, decode by the source codec, encode by the target and
       check the round trip; each target lies apart from any other file of that name; a failure
       leaves none (``failed``);
    3. only for ``converted`` rows, remove the source file placed in step 1.

    Files not to convert are ``unchanged`` with the hash and length of the stored bytes.
    Files whose path would lead out of the tree are ``failed``, and nothing is written for them.
    """
    to = codec.check_codec(convert_to, "target")
    frm = codec.check_codec(convert_from, "source")
    spark = blobs.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    # The validation reads the whole catalogue; its outcome is written once (ids only)
    # so the three steps below do not each compute it again.
    withheld_path = os.path.join(work_root.rstrip("/"), "_withheld")
    validation.where(F.col("status") == "mismatch").select("blob_id").write.mode("errorifexists").parquet(withheld_path)
    kept = blobs.join(spark.read.parquet(withheld_path), "blob_id", "left_anti")
    plan = conversion_plan(kept, to, frm)
    work = kept.join(plan, "blob_id")
    place_files(work.drop("name", "convert", "source"), work_root, n)

    unchanged = work.where(~F.col("convert")).select(
        "blob_id", F.lit(None).cast("string").alias("new_name"), F.lit("unchanged").alias("status"),
        F.sha2("content", 256).alias("decoded_sha256"),
        F.octet_length("content").cast("bigint").alias("decoded_length"))
    if to is None:
        return unchanged
    todo = work.where(F.col("convert")).select(
        "blob_id", "content", "source", "local_path", "modified_at",
        codec.converted_name("name", "source", to).alias("new_name"))
    # Files on disk are read from there, so their bytes are not moved again.
    todo = todo.drop("modified_at").join(_target_folders(todo, kept), "blob_id").withColumn(
        "content", F.when(~F.col("owns"), F.col("content")))
    results_path = os.path.join(work_root.rstrip("/"), "_recompress_results")
    (todo.repartition(n, "local_path")
         .mapInPandas(_recompress_batches(work_root.rstrip("/"), to), RECOMPRESS_SCHEMA)
         .write.mode("errorifexists").parquet(results_path))
    results = spark.read.parquet(results_path)
    (results.where((F.col("status") == "converted") & F.col("source_path").isNotNull()).select("blob_id", "source_path")
            .mapInPandas(_remove_sources(work_root.rstrip("/")), "blob_id bigint").write.format("noop").mode("overwrite").save())
    return results.drop("source_path").unionByName(unchanged)


def public_urls(blobs: DataFrame, base_url: str, remote_path: str) -> DataFrame:
    """Public URL of each local file published from a remote folder.

    ``remote_path/local_path`` without leading ``/``, percent-encoded as UTF-8 with
    upper-case hex, keeping only letters, digits, ``_.-~`` and ``/``, then joined to the
    base URL with one ``/``. ``url_encode`` is form encoding; four replacements turn it
    into this path encoding.
    """
    rel = F.regexp_replace(F.concat(F.lit(remote_path + "/"), F.col("local_path")), r"^/+", "")
    enc = F.url_encode(rel)
    for a, b in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", PUBLIC_URL_SAFE)):
        enc = F.replace(enc, F.lit(a), F.lit(b))
    base = base_url.rstrip("/")
    return blobs.select("blob_id", F.concat(F.lit(base + "/"), enc).alias("public_url"))


def duplicate_file_content(blobs: DataFrame) -> DataFrame:
    """Contents landed under at least two different URLs, grouped by SHA-256."""
    h = blobs.select(F.sha2("content", 256).alias("sha256"), "download_url", "blob_id",
                     F.octet_length("content").cast("bigint").alias("n"))
    return (h.groupBy("sha256")
             .agg(F.countDistinct("download_url").alias("urls"), F.count("blob_id").alias("blobs"),
                  F.max("n").alias("bytes"))
             .where(F.col("urls") >= 2))
