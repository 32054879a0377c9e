"""Load the landed input tables of the catalogue by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landed inputs of the catalogue, one Parquet table each.
CATALOGUE_TABLES = (
    "jsonld_docs", "fetch_log", "file_blobs", "releases",
    "distributions", "query_results", "targets", "hosts",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))
