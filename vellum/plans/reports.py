"""Report jobs over the flattened catalogue of the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import catalogue as cat
from vellum.operators import reports as rp
from vellum.operators import versions as vs
from vellum.plans.resolve import Catalogue
from vellum.sources.tables import read_table


def _parts(spark, folder):
    return cat.catalogue_parts(cat.current_documents(read_table(spark, folder, "jsonld_docs")))


def catalogue_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Groups, artifacts, versions, files and bytes per account."""
    c = Catalogue.load(spark, folder)
    return rp.catalogue_inventory(c.artifact_edges, c.version_edges, c.parts)


def empty_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Artifacts whose latest version has no files."""
    c = Catalogue.load(spark, folder)
    return rp.empty_latest_versions(c.latest, c.version_edges, c.parts)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue references to documents never landed."""
    c = Catalogue.load(spark, folder, ("artifact", "version"))
    return rp.dangling_references(c.artifact_edges, c.version_edges, c.current)


def checksum_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, how many files declare a usable checksum."""
    return rp.checksum_coverage(_parts(spark, folder))


def codec_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue files by format and compression codec."""
    return rp.codec_mix(_parts(spark, folder))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated file size quantiles per format."""
    return rp.approx_size_quantiles(_parts(spark, folder))


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Files that each dataset version adds, removes or changes."""
    c = Catalogue.load(spark, folder)
    return vs.version_changes(c.version_edges, c.current, c.parts)


def mirror_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What a mirror of the latest versions must fetch, given the files that have landed."""
    c = Catalogue.load(spark, folder)
    return vs.mirror_plan(c.latest, c.parts, read_table(spark, folder, "file_blobs"))


def republished_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose declared checksum changed between fetches of their version document."""
    return rp.republished_checksums(read_table(spark, folder, "jsonld_docs"))
