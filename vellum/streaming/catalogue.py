"""Keep the flattened catalogue current while catalogue documents keep landing.

Landed document rows arrive as a stream (a folder of Parquet files that grows). Each
micro-batch

1. picks, per document URI, the best successful fetch of the batch (latest
   ``fetched_at``, then greatest ``doc_id``, the same rule as the batch job);
2. compares it with the URI's current fetch in the ``documents`` table and keeps only
   the winners, so a row landing late with an older ``fetched_at`` and an exact repeated
   load change nothing;
3. flattens the winning documents once and replaces, for exactly those URIs, their rows
   in the ``parts``, ``artifact_edges``, ``version_edges`` and ``rejects`` (quarantine)
   tables and their entry in ``documents``.

All tables are :class:`~vellum.streaming.tables.KeyedTable` s keyed by the document URI
and bucketed alike, so a micro-batch rewrites the same few buckets of each. Progress is
tracked by Spark's checkpoint of the stream; with the replay-safe table writes a stopped
or failed job resumes without losing or doubling rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vellum.operators import catalogue as cat
from vellum.streaming.tables import DEFAULT_BUCKETS, KeyedTable

# table name -> key column (always the URI of the document the rows came from)
TABLE_KEYS = {
    "documents": "doc_uri",
    "parts": "version_uri",
    "artifact_edges": "group_uri",
    "version_edges": "artifact_uri",
    "rejects": "doc_uri",
}


def _schemas(spark: SparkSession, landed_schema: StructType) -> dict[str, StructType]:
    empty = spark.createDataFrame([], landed_schema)
    current = cat.current_documents(empty)
    flat = cat.flatten_catalogue(current)
    return {
        "documents": current.select("doc_uri", "doc_id", "fetched_at").schema,
        "parts": cat.parts_of(flat).schema,
        "artifact_edges": cat.artifact_edges_of(flat).schema,
        "version_edges": cat.version_edges_of(flat).schema,
        "rejects": cat.document_rejects(current).schema,
    }


def catalogue_tables(spark: SparkSession, root: str, landed_schema: StructType,
                     buckets: int = DEFAULT_BUCKETS, write_split: int = 1) -> dict[str, KeyedTable]:
    """The kept-current tables under ``root``, one sub-folder each."""
    schemas = _schemas(spark, landed_schema)
    return {name: KeyedTable(spark, f"{root.rstrip('/')}/{name}", schemas[name], key, buckets, write_split)
            for name, key in TABLE_KEYS.items()}


def refresh_batch(batch: DataFrame, batch_id: int, tables: dict[str, KeyedTable]) -> None:
    """Fold one micro-batch of landed document rows into the tables."""
    best = cat.current_documents(batch).persist()
    try:
        _fold(best, batch_id, tables)
    finally:
        best.unpersist()


def _fold(best: DataFrame, batch_id: int, tables: dict[str, KeyedTable]) -> None:
    docs = tables["documents"]
    # every table is keyed by the document URI and bucketed alike: one bucket list serves all
    touched = docs.touched_buckets(best, "doc_uri")
    if not touched:
        return
    known = docs.read_buckets(touched, before=batch_id).select(
        "doc_uri", F.col("doc_id").alias("_old_id"), F.col("fetched_at").alias("_old_at"))
    newer = (F.col("_old_at").isNull() | (F.col("fetched_at") > F.col("_old_at"))
             | ((F.col("fetched_at") == F.col("_old_at")) & (F.col("doc_id") > F.col("_old_id"))))
    winners = best.join(known, "doc_uri", "left").where(newer).drop("_old_id", "_old_at").persist()
    try:
        keys = winners.select("doc_uri")
        flat = cat.flatten_catalogue(winners).persist()
        try:
            writes = [
                (docs, keys, winners.select("doc_uri", "doc_id", "fetched_at")),
                (tables["parts"], keys.withColumnRenamed("doc_uri", "version_uri"), cat.parts_of(flat)),
                (tables["artifact_edges"], keys.withColumnRenamed("doc_uri", "group_uri"),
                 cat.artifact_edges_of(flat)),
                (tables["version_edges"], keys.withColumnRenamed("doc_uri", "artifact_uri"),
                 cat.version_edges_of(flat)),
                (tables["rejects"], keys, cat.document_rejects(winners)),
            ]
            n = flat.count()
            # The tables are independent: their rewrites run as concurrent Spark jobs.
            with ThreadPoolExecutor(max_workers=len(writes)) as pool:
                for done in [pool.submit(t.replace, k, r, batch_id, touched, n) for t, k, r in writes]:
                    done.result()
        finally:
            flat.unpersist()
    finally:
        winners.unpersist()


def landed_documents_stream(spark: SparkSession, landing: str, schema: StructType,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed document rows as a stream: Parquet files appearing under ``landing`` (a
    folder or a glob), taken oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_refresh(stream: DataFrame, root: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS,
                  available_now: bool = False, processing_time: str | None = None,
                  write_split: int = 1) -> StreamingQuery:
    """Start the stream that keeps the catalogue tables under ``root`` current.

    ``checkpoint`` holds the stream's progress; restarting with the same checkpoint and
    root continues where the last run stopped.
    """
    tables = catalogue_tables(stream.sparkSession, root, stream.schema, buckets, write_split)
    writer = stream.writeStream.foreachBatch(lambda df, i: refresh_batch(df, i, tables)) \
                               .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
