"""Spark session settings used by the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps (days are UTC days), adaptive query
# execution for partition coalescing and skew splitting, and last-wins map keys so a
# repeated content-variant key behaves like a Python dict. Parsing JSON documents costs
# far more per byte than shuffling them, so a small shuffle is still spread over all
# cores (minimum coalesced partition 256 KB); large shuffles use the advisory size.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "vellum",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for cut lineage and job state.

    On a cluster this is ``spark.checkpoint.dir`` as configured for the cluster (a
    shared file system). Only when the session has none (local runs and tests) is a
    fresh local folder made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master or "").startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder when running on a cluster")
        configured = tempfile.mkdtemp(prefix="vellum-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one job run's own files."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{name}-{os.getpid()}-{next(_RUN_COUNTER)}")
    return path


def materialize(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), file_rows: int = 0) -> DataFrame:
    """Compute ``df`` once into a Parquet table in a new job folder and read it back.

    This cuts the lineage (a lost executor does not recompute the source) and, unlike
    an eager ``checkpoint()`` without caching, evaluates the plan only once. With
    ``partition_by``, later filters on those columns skip whole folders. Spark reads files together
    up to a size on disk; at most ``file_rows`` rows in each (0: any number) keep rows that compress well from
    filling a task's memory.
    """
    folder = job_folder(df.sparkSession, name)
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    out = df.sparkSession.read.parquet(folder)
    return out.select(*df.columns) if partition_by else out


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_RUN_COUNTER = _counter()
