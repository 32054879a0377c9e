"""Jobs on the use of the catalogue, over the request log and the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import fetches as fx
from vellum.operators import usage
from vellum.plans.catalogue import catalogue_parts
from vellum.sources.tables import read_table


def _fetched(spark: SparkSession, folder: str) -> DataFrame:
    facts = fx.classified_facts(read_table(spark, folder, "fetch_log"), read_table(spark, folder, "hosts"))
    return usage.fetched_versions(facts, catalogue_parts(spark, folder))


def usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly downloads, runs and bytes of every account, group, artifact and version."""
    return usage.usage_report(_fetched(spark, folder))


def related_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """The artifacts most often downloaded together with each one."""
    return usage.related_artifacts(_fetched(spark, folder))
