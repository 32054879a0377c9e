"""Link tool calls of conversations with their results and write them as training records.

Calls and results are joined by identifier. A call may use the result of another one by
naming it in its arguments as {"$result": "<call id>"}; calls are put in an order in which
every result is there before it is used. Arguments are checked against the JSON schema of
their tool, and each call becomes one canonical JSON record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.json_schema import Json, Schema, canonical, parsed
from vellum.operators.ranking import row_numbers
from vellum.session import materialize

REFERENCE = "$result"


def is_reference(value: Json) -> bool:
    """Whether a value stands for another call's result, which can be anything."""
    return isinstance(value, dict) and set(value) == {REFERENCE}


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 for calls that use no result, else one more than the last call used.

    Calls that use each other's results in a circle, or those of such calls, have no step. Results
    of calls that do not exist are not waited for. A call that waits for a single other one is
    skipped by those that wait for it, so a chain is done in as many passes as its length has binary digits.
    """
    ids, used = ["conv_id", "call_id"], ["conv_id", "uses"]
    names = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]+)"'), 1))
    known = calls.select("conv_id", F.col("call_id").alias("uses"))
    # ``step``: how far a call is behind the one it uses or, once that has its step, the step itself.
    waiting = materialize(calls.select(*ids, F.explode(names).alias("uses")).join(known, used, "left_semi")
                          .withColumn("step", F.lit(1)), "waiting")
    ready = calls.select(*ids).join(waiting, ids, "left_anti").withColumn("step", F.lit(0))
    steps = ready

    def follow(rows: DataFrame, others: DataFrame) -> DataFrame:
        """Replace the call used, if it is among ``others`` (ids, uses, step), by what that one uses."""
        others = others.select("conv_id", F.col("call_id").alias("uses"), F.col("uses").alias("next"), F.col("step").alias("more"))
        return rows.join(others, used, "left").select(
            *ids, F.when(F.col("more").isNull(), F.col("uses")).otherwise(F.col("next")).alias("uses"),
            (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"))

    while not waiting.isEmpty():
        waiting = materialize(follow(waiting, ready.withColumn("uses", F.lit(None).cast("string"))), "waiting")
        calls_left = waiting.groupBy(*ids).agg(F.count("uses").alias("open"), F.count("*").alias("n"), F.min("uses").alias("uses"),
                                               F.max("step").alias("step"))
        ready = materialize(calls_left.where("open = 0").select(*ids, "step"), "ready")
        if ready.isEmpty():
            break
        steps = steps.union(ready)
        single = calls_left.where("open = 1 AND n = 1")
        waiting = follow(waiting.join(ready, ids, "left_anti"), single)
    return steps


def unlinked(rows: DataFrame, columns: list[str], detail: Column) -> DataFrame:
    """``conv_id``, ``call_id``, ``status`` and ``detail`` of rows without identifier, or with that of an earlier row.

    Rows that are equal in all columns count as one.
    """
    ids, row = ["conv_id", "call_id"], F.struct(*columns)
    rows = rows.select(*ids, *columns)
    known = rows.dropna(subset=ids)
    several = (known.groupBy(*ids).agg(F.min(F.xxhash64(*columns)).alias("low"), F.max(F.xxhash64(*columns)).alias("high"))
               .where("low <> high").select(*ids))
    shared = known.join(several, ids, "left_semi")
    later = shared.join(shared.groupBy(*ids).agg(F.min(row).alias("first")), ids).where(~row.eqNullSafe(F.col("first"))).drop("first")
    return (rows.where("conv_id IS NULL OR call_id IS NULL").withColumn("status", F.lit("no_id"))
            .union(later.withColumn("status", F.lit("repeated_id"))).distinct().select(*ids, "status", detail.alias("detail")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One record for each call, and a row for each result that belongs to none.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text). ``results``: conv_id,
    call_id, turn, content. ``schemas``: name, schema (JSON text); one for each tool.

    Columns: conv_id, call_id, ``position`` (1, 2, ... in the conversation; null for rows
    that are not linked), ``step`` (see call_steps), ``status``, ``detail`` and ``record``. The status is
    ok, no_result, no_call, unknown_tool, invalid_json, invalid_schema (the tool's, or it has keywords
    that are not supported), invalid_arguments, circular, no_id or repeated_id; only ok calls have a record. Of several calls or results with one identifier the
    first turn is linked, the others are repeated_id. Calls and results without conversation or
    identifier are no_id. The detail of both says what they are. Rows equal in all columns count
    as one.
    """
    ids = ["conv_id", "call_id"]
    loose = unlinked(calls, ["turn", "name", "arguments"], F.format_string("call of %s in turn %s", "name", "turn")).union(
        unlinked(results, ["turn", "content"], F.format_string("result in turn %s", "turn")))
    calls = materialize(calls.dropna(subset=ids).groupBy(*ids).agg(F.min(F.struct("turn", "name", "arguments")).alias("c"))
                        .select(*ids, "c.*"), "calls")
    results = results.dropna(subset=ids).groupBy(*ids).agg(F.min(F.struct("turn", "content")).alias("r")).select(
        *ids, F.col("r.content").alias("content"), F.lit(True).alias("answered"))
    tools = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    ordered = row_numbers(calls.join(call_steps(calls), ids, "left"), ["conv_id"],
                          [F.col("step").asc_nulls_last(), F.col("turn"), F.col("call_id")], "position")
    linked = ordered.join(results, ids, "left").join(tools, "name", "left").select(
        *ids, "position", "step", "name", "arguments", "content", "answered", "schema")

    tools_read: dict[str, Schema] = {}

    def judge(call: dict) -> tuple[str, str | None, str | None]:
        if call["schema"] is None:
            return "unknown_tool", call["name"], None
        try:
            arguments = parsed(call["arguments"])
        except (ValueError, RecursionError) as error:
            return "invalid_json", str(error), None
        try:
            if call["schema"] not in tools_read:
                tools_read[call["schema"]] = Schema(parsed(call["schema"]), is_reference)
            wrong = tools_read[call["schema"]].fault(arguments)
        except (ValueError, RecursionError) as error:
            return "invalid_schema", str(error), None
        if wrong:
            return "invalid_arguments", wrong, None
        if call["step"] is None:
            return "circular", None, None
        if not call["answered"]:
            return "no_result", None, None
        return "ok", None, canonical({"id": call["call_id"], "name": call["name"], "arguments": arguments, "result": call["content"]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(c) for c in batch.to_pylist()]
            columns = [pa.array([j[i] for j in judged], pa.string()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(4)), *columns],
                                             names=[*batch.schema.names[:4], "status", "detail", "record"])

    schema = linked.select(*ids, "position", "step", *(F.lit("").alias(c) for c in ("status", "detail", "record"))).schema
    for column in schema:
        column.nullable = True
    lonely = results.join(calls, ids, "left_anti").select(*ids, F.lit("no_call").alias("status"), F.lit(None).cast("string").alias("detail"))
    lonely = lonely.union(loose).select(*ids, F.lit(None).cast("int").alias("position"), F.lit(None).cast("int").alias("step"),
                                        "status", "detail", F.lit(None).cast("string").alias("record"))
    return linked.mapInArrow(write, schema).union(lonely)
