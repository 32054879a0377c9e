"""Classify download attempts continuously while the request log streams in.

Log lines may arrive days after the request was made, and a line may arrive twice (the
copies are identical). The outcome of an attempt depends on all of its lines, so each
micro-batch

1. drops repeated lines of the batch (same ``request_id``);
2. adds the batch's lines to the ``lines`` table for exactly the attempts they belong
   to, dropping lines already stored (copies that arrived in earlier batches);
3. classifies those attempts again from all their stored lines with the same rules as
   the batch job and replaces their rows in the ``outcomes`` table.

Both tables are :class:`~vellum.streaming.tables.KeyedTable` s keyed and bucketed by
``attempt_id``, so a micro-batch rewrites only the buckets of the attempts it touches.
Attempts hold a handful of requests each, so no key can grow large even when one URL
carries a large share of the traffic. Progress is tracked by Spark's checkpoint of the
stream; restarts and replays neither lose nor double rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vellum.operators import fetches as fx
from vellum.streaming.tables import DEFAULT_BUCKETS, KeyedTable


def outcome_tables(spark: SparkSession, root: str, log_schema: StructType, hosts: DataFrame,
                   buckets: int = DEFAULT_BUCKETS, write_split: int = 1) -> dict[str, KeyedTable]:
    """The ``lines`` and ``outcomes`` tables under ``root``."""
    empty = spark.createDataFrame([], log_schema)
    root = root.rstrip("/")
    return {
        "lines": KeyedTable(spark, f"{root}/lines", log_schema, "attempt_id", buckets, write_split),
        "outcomes": KeyedTable(spark, f"{root}/outcomes", fx.classify_fetch_attempts(empty, hosts).schema,
                               "attempt_id", buckets, write_split),
    }


def classify_batch(batch: DataFrame, batch_id: int, tables: dict[str, KeyedTable], hosts: DataFrame) -> None:
    """Fold one micro-batch of log lines into the tables."""
    fresh = batch.dropDuplicates(["request_id"]).persist()
    try:
        lines = tables["lines"]
        touched = lines.touched_buckets(fresh)
        if not touched:
            return
        keys = fresh.select("attempt_id").distinct()
        stored = lines.read_buckets(touched, before=batch_id).join(keys, "attempt_id", "left_semi")
        new_only = fresh.join(stored.select("request_id"), "request_id", "left_anti")
        merged = stored.unionByName(new_only.select(*stored.columns)).persist()
        try:
            n = merged.count()
            # the two rewrites are independent: they run as concurrent Spark jobs
            with ThreadPoolExecutor(max_workers=2) as pool:
                jobs = [pool.submit(lines.replace, keys, merged, batch_id, touched, n),
                        pool.submit(tables["outcomes"].replace, keys, fx.classify_fetch_attempts(merged, hosts),
                                    batch_id, touched, n)]
                for done in jobs:
                    done.result()
        finally:
            merged.unpersist()
    finally:
        fresh.unpersist()


def log_stream(spark: SparkSession, landing: str, schema: StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines as a stream: Parquet files appearing under ``landing``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_classification(stream: DataFrame, hosts: DataFrame, root: str, checkpoint: str,
                         buckets: int = DEFAULT_BUCKETS, available_now: bool = False,
                         processing_time: str | None = None, write_split: int = 1) -> StreamingQuery:
    """Start the stream that keeps the ``outcomes`` table under ``root`` current.

    ``hosts`` is the small host table (which hosts need a vault token); it is read once
    per micro-batch. Restarting with the same checkpoint and root continues where the
    last run stopped.
    """
    tables = outcome_tables(stream.sparkSession, root, stream.schema, hosts, buckets, write_split)
    writer = stream.writeStream.foreachBatch(lambda df, i: classify_batch(df, i, tables, hosts)) \
                               .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
