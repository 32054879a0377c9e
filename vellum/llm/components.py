"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node it is connected with) for every
    node that has an edge to another node.

    The graph is contracted until no edge is left. In each pass every node points to the first
    of itself and its neighbours, pointers are followed twice, and edges are renamed to where
    their ends point. The first node is the smallest in one pass, which settles stars, and one
    drawn by hash in the next, which shortens long chains to a part of their length. Hot nodes
    stay cheap: neighbours are only ever aggregated to a minimum before the shuffle. Each pass
    is written to the shared checkpoint folder.
    Edges with a null end and loops connect nothing.
    """
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    rest = materialize(edges.where(x.isNotNull() & y.isNotNull() & (x != y))
                       .select(F.least(x, y).alias("u"), F.greatest(x, y).alias("v")).distinct(), "edges")
    labels, passes = None, 0
    while not rest.isEmpty():
        ends = rest.select(F.col("u").alias("node"), F.col("v").alias("other")).union(
            rest.select(F.col("v").alias("node"), F.col("u").alias("other")))
        ranked = [F.struct((F.xxhash64(c, F.lit(passes)) if passes % 2 else F.lit(0).cast("long")).alias("rank"), F.col(c).alias("id"))
                  for c in ("node", "other")]
        first = ends.groupBy("node").agg(F.min(ranked[1]).alias("first")).select(
            "node", F.least(F.col("first"), ranked[0])["id"].alias("to"))
        passes += 1
        second = first.select(F.col("node").alias("to"), F.col("to").alias("root"))
        step = materialize(first.join(second, "to").select("node", "root"), "pointers")
        if labels is None:
            labels = step.select("node", F.col("root").alias("component"))
        else:
            labels = materialize(
                labels.join(step.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("root", "component").alias("component")), "labels")
        for end in ("u", "v"):
            rest = rest.join(step.select(F.col("node").alias(end), F.col("root").alias("r" + end)), end)
        rest = materialize(rest.where("ru != rv").select(
            F.least("ru", "rv").alias("u"), F.greatest("ru", "rv").alias("v")).distinct(), "edges")
    if labels is None:
        return rest.select(F.col("u").alias("node"), F.col("v").alias("component"))
    if passes == 1:
        return labels
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
