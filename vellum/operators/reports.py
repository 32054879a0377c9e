"""Reports over the flattened catalogue.

All are keyed aggregations with map-side partial aggregation. Per-account reports group
by an account URI that may hold a large share of the catalogue (accounts are very
unequal in size); partial aggregation turns each input partition into one row per
account before the shuffle, and distinct counts are computed on (account, value) keys
first, so a heavy account does not funnel its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.compression import detect_compression
from vellum.functions.identifiers import last_segment
from vellum.operators import catalogue as cat

QUANTILE_ACCURACY = 10000  # sketch accuracy: rank error at most 1/10000 of the count


def catalogue_inventory(artifact_edges: DataFrame, version_edges: DataFrame, parts: DataFrame) -> DataFrame:
    """Groups, artifacts, versions, files and declared bytes per account."""
    null = F.lit(None).cast("string")
    rows = (artifact_edges.select(cat.account_of("group_uri").alias("account"), F.col("group_uri").alias("g"),
                                  null.alias("a"), null.alias("v"), F.lit(0).alias("f"),
                                  F.lit(None).cast("bigint").alias("b"))
            .unionByName(version_edges.select(cat.account_of("artifact_uri").alias("account"), null.alias("g"),
                                              F.col("artifact_uri").alias("a"), null.alias("v"),
                                              F.lit(0).alias("f"), F.lit(None).cast("bigint").alias("b")))
            .unionByName(parts.select(cat.account_of("version_uri").alias("account"), null.alias("g"),
                                      null.alias("a"), F.col("version_uri").alias("v"), F.lit(1).alias("f"),
                                      F.col("byte_size").alias("b"))))
    return (rows.where(F.col("account").isNotNull())
                .groupBy("account")
                .agg(F.countDistinct("g").alias("groups"), F.countDistinct("a").alias("artifacts"),
                     F.countDistinct("v").alias("versions"), F.sum("f").cast("bigint").alias("files"),
                     F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes")))


def empty_latest_versions(latest: DataFrame, version_edges: DataFrame, parts: DataFrame) -> DataFrame:
    """Artifacts whose latest version has no files, with how many of their versions do."""
    with_files = parts.select("version_uri").distinct()
    empty = latest.join(with_files.withColumnRenamed("version_uri", "latest_version_uri"),
                        "latest_version_uri", "left_anti")
    counts = (version_edges.select("artifact_uri", "version_uri").distinct()
                           .join(with_files, "version_uri", "left_semi")
                           .groupBy("artifact_uri").agg(F.count("*").alias("versions_with_files")))
    return (empty.join(counts, "artifact_uri", "left")
                 .select("artifact_uri", "latest_version_uri",
                         F.coalesce("versions_with_files", F.lit(0)).cast("bigint").alias("versions_with_files")))


def dangling_references(artifact_edges: DataFrame, version_edges: DataFrame, current: DataFrame) -> DataFrame:
    """Edges whose child (trailing ``/`` removed) is no current document."""
    refs = (artifact_edges.select(F.col("group_uri").alias("parent_uri"), F.col("artifact_uri").alias("child_uri"),
                                  F.lit("artifact").alias("level"))
            .unionByName(version_edges.select(F.col("artifact_uri").alias("parent_uri"),
                                              F.col("version_uri").alias("child_uri"),
                                              F.lit("version").alias("level")))).distinct()
    docs = current.select(F.col("doc_uri").alias("_doc"))
    return refs.join(docs, cat.normalise_doc_uri("child_uri") == F.col("_doc"), "left_anti")


def checksum_coverage(parts: DataFrame) -> DataFrame:
    """Per account: files, with a declared checksum, upper-case ones, missing ones."""
    c = F.col("checksum")
    upper = c.isNotNull() & (c == F.upper(c)) & c.rlike("[A-Za-z]")
    return (parts.select(cat.account_of("version_uri").alias("account"), "checksum")
                 .where(F.col("account").isNotNull())
                 .groupBy("account")
                 .agg(F.count("*").alias("files"), F.count("checksum").alias("with_checksum"),
                      F.count(F.when(upper, 1)).alias("upper_case"),
                      F.count(F.when(c.isNull(), 1)).alias("missing")))


def name_format(name: Column) -> tuple[Column, Column]:
    """(format, codec) of a file name: codec by suffix (``none`` without one); format is
    the dot-separated piece before the codec suffix, else the last piece, lower-cased."""
    codec = detect_compression(name)
    stem = F.when(codec.isNotNull(), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)
    fmt = F.lower(F.substring_index(stem, ".", -1))
    return fmt, F.coalesce(codec, F.lit("none"))


def codec_mix(parts: DataFrame) -> DataFrame:
    """Files and declared bytes per (format, codec) of the file names."""
    fmt, codec = name_format(last_segment("file_uri"))
    return (parts.select(fmt.alias("format"), codec.alias("codec"), "byte_size")
                 .groupBy("format", "codec")
                 .agg(F.count("*").alias("files"), F.coalesce(F.sum("byte_size"), F.lit(0)).cast("bigint").alias("bytes")))


def approx_size_quantiles(parts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of declared sizes per format, from a fixed-size
    quantile sketch per format (merged map-side), with the exact count."""
    fmt, _ = name_format(last_segment("file_uri"))
    sized = parts.where(F.col("byte_size").isNotNull()).select(fmt.alias("format"), "byte_size")
    q = F.percentile_approx("byte_size", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("format")
                 .agg(F.count("*").alias("n"), q.alias("q"))
                 .select("format", "n", F.col("q")[0].cast("bigint").alias("p50"),
                         F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def republished_checksums(docs: DataFrame) -> DataFrame:
    """Files whose declared checksum (ignoring case) changed between successful fetches
    of the same version document, with the checksum the current document declares."""
    fetches = (docs.where((F.col("http_status") == 200) & F.col("body").isNotNull())
                   .select(cat.normalise_doc_uri("doc_uri").alias("doc_uri"), "doc_id", "fetched_at", "body"))
    parts = cat.flatten_catalogue(fetches, ("part",)).where(F.col("checksum").isNotNull()).select(
        F.col("parent_uri").alias("version_uri"), F.col("child_uri").alias("file_uri"), "pos", F.lower("checksum").alias("checksum"), "doc_id")
    current = cat.current_documents(docs).select("doc_id", F.lit(True).alias("is_current"))
    return (parts.join(current, "doc_id", "left").groupBy("version_uri", "file_uri")
                 .agg(F.countDistinct("checksum").alias("values"),
                      F.max_by("checksum", F.when(F.col("is_current"), F.col("pos"))).alias("last_checksum"))
                 .where(F.col("values") >= 2))
