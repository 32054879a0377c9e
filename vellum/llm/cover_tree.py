"""Exact near-duplicate search among embeddings with cover trees.

The top level of the tree of a label is a set of centres far apart. Each vector belongs to the
cell of its nearest centre, and it also visits those cells that can hold a vector near it: those whose border
with its own cell is near enough. Clustered vectors visit few cells. Within a cell, vectors are
split into blocks, and each pair of blocks is compared in one task. A block's tree has nested levels whose radii halve; each node knows how far its
vectors lie from its centre. Two trees are walked together: a pair of nodes is dropped when
no two of their vectors can be close enough, taken as a whole when all of them must be, and
divided otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.batches import groups
from vellum.llm.components import connected_components
from vellum.session import materialize

BLOCK = 4096      # vectors in a block, and in a cell of a label without clusters, about
CENTRES = 20_000  # vectors of all labels that centres are chosen from; the driver holds them
FEW = 24          # vectors that are compared one by one
SLICE = 512       # rows of a distance matrix made at once
MARGIN = 1e-7     # distances this near to a bound are decided by the vectors themselves


class Node:
    """Vectors (rows of the block) around a centre, and the nodes of the next level."""

    __slots__ = ("centre", "rows", "radius", "children")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, away: np.ndarray, reach: float):
        """``away``: distances from the centre, ``rows[0]``; ``reach``: the radius of this level."""
        self.centre, self.rows, self.radius, self.children = rows[0], rows, float(away.max()), []
        if len(rows) > FEW and self.radius > MARGIN:
            self.children = cover(vectors, rows, min(reach, self.radius) / 2)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(vectors: np.ndarray, rows: np.ndarray, reach: float) -> list[Node]:
    """Nodes whose centres are more than ``reach`` apart and within it of all their vectors."""
    free = np.ones(len(rows), bool)
    nodes = []
    for start in range(0, len(rows), SLICE):
        part = start + np.flatnonzero(free[start:start + SLICE])
        if not len(part):
            continue
        away = distances(vectors[rows[part]], vectors[rows[start:]])
        for i, near in zip(part, away):
            if free[i]:
                own = np.flatnonzero(free[start:] & (near <= reach))
                own = np.concatenate([[i - start], own[own != i - start]])
                free[start + own] = False
                nodes.append(Node(vectors, rows[start + own], near[own], reach))
    return nodes


class Search:
    """Links between the vectors of one or two blocks: a count for each and their components."""

    def __init__(self, vectors: np.ndarray, cosine: float):
        self.vectors, self.cosine = vectors, cosine
        self.near = float(np.sqrt(2 - 2 * cosine))
        self.counts = np.zeros(len(vectors), np.int64)
        self.root = list(range(len(vectors)))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def join(self, rows: np.ndarray) -> None:
        roots = {self.find(i) for i in rows.tolist()}
        for r in roots:
            self.root[r] = min(roots)

    def tree(self, rows: np.ndarray) -> Node:
        away = distances(self.vectors[rows[:1]], self.vectors[rows])[0]
        away[0] = 0
        return Node(self.vectors, rows, away, 2.0)

    def compare(self, a: Node, b: Node) -> None:
        """Every vector of one node with every vector of another, or of the same node."""
        for start in range(0, len(a.rows), SLICE):
            rows = a.rows[start:start + SLICE]
            linked = self.vectors[rows] @ self.vectors[b.rows].T >= self.cosine
            if a is b:
                linked[np.arange(len(rows)), start + np.arange(len(rows))] = False
            self.counts[rows] += linked.sum(1)
            if a is not b:
                self.counts[b.rows] += linked.sum(0)
            for i in np.flatnonzero(linked.any(1)):
                self.join(np.append(b.rows[linked[i]], rows[i]))

    def walk(self, a: Node, b: Node) -> None:
        """All links between two nodes, or within one."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            if a is b and 2 * a.radius <= self.near - MARGIN:
                self.counts[a.rows] += len(a.rows) - 1
                self.join(a.rows)
                continue
            if not a.children and not b.children:
                self.compare(a, b)
                continue
            left, right = a.children or [a], b.children or [b]
            far = np.array([n.radius for n in right])
            centres = self.vectors[[n.centre for n in right]]
            for start in range(0, len(left), SLICE):
                part = left[start:start + SLICE]
                apart = distances(self.vectors[[n.centre for n in part]], centres)
                reach = np.array([n.radius for n in part])[:, None] + far
                close = apart <= reach + (self.near + MARGIN)
                if a is b:
                    close &= np.arange(start, start + len(part))[:, None] <= np.arange(len(right))
                for i, j in zip(*np.nonzero(close)):
                    x, y = part[i], right[j]
                    if x is not y and apart[i, j] + reach[i, j] <= self.near - MARGIN:
                        self.counts[x.rows] += len(y.rows)
                        self.counts[y.rows] += len(x.rows)
                        self.join(np.concatenate([x.rows, y.rows]))
                    elif x is not y or len(x.rows) > 1:
                        waiting.append((x, y))


def search(vectors: np.ndarray, second: np.ndarray, cosine: float) -> tuple[np.ndarray, list[int]]:
    """Number of links and first row of the component, for each vector.

    With rows marked ``second``, only links between them and the others are found.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = Search(unit, cosine)
    if second.any():
        found.walk(found.tree(np.flatnonzero(~second)), found.tree(np.flatnonzero(second)))
    else:
        whole = found.tree(np.arange(len(unit)))
        found.walk(whole, whole)
    return found.counts, [found.find(i) for i in range(len(unit))]


def far_apart(vectors: np.ndarray, number: int) -> np.ndarray:
    """Of some unit vectors so many that lie far apart: each is the one farthest from those before it."""
    chosen, away = [0], distances(vectors[:1], vectors)[0]
    while len(chosen) < number and away.max() > MARGIN:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(vectors[chosen[-1:]], vectors)[0])
    return vectors[chosen]


def cells(unit: np.ndarray, centres: np.ndarray, near: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, cell, whether it only visits) for the own cell of each vector and those it visits.

    A vector whose distance to the border between two cells is more than ``near`` has no partner beyond
    it. Only the lower one of two cells sends visitors to the other.
    """
    away = np.maximum(2 - 2 * (unit @ centres.T), 0)
    own = away.argmin(1)
    between = distances(centres, centres)[own]
    border = (away - away[np.arange(len(own)), own][:, None]) / (2 * np.maximum(between, MARGIN))
    visits = (border <= near + MARGIN) & (np.arange(len(centres)) > own[:, None])
    rows, other = np.nonzero(visits)
    return (np.concatenate([np.arange(len(own)), rows]), np.concatenate([own, other]),
            np.repeat([False, True], [len(own), len(rows)]))


def in_cells(usable: DataFrame, cosine: float) -> DataFrame:
    """``usable`` (label, length, row, vector) with ``cell`` and ``visitor``, a row for each cell of a vector."""
    group = ["label", "length"]
    sizes = materialize(usable.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("cells")).where("cells > 1"), "labels")
    each = CENTRES // max(1, sizes.count())
    order = Window.partitionBy(*group).orderBy("row")
    drawn = (usable.join(F.broadcast(sizes), group).withColumn("n", F.row_number().over(order))
             .where((F.col("n") <= each) & (F.col("n") <= 4 * F.col("cells"))))
    samples: dict[tuple, list] = {}
    for r in drawn.select(F.col("label").cast("string"), "length", "cells", "vector").collect():
        samples.setdefault((r["label"], r["length"]), []).append((r["cells"], r["vector"]))
    centres = {}
    for key, rows in samples.items():
        vectors = np.array([v for _, v in rows])
        centres[key] = far_apart(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), rows[0][0])
    shared = usable.sparkSession.sparkContext.broadcast(centres)
    near = float(np.sqrt(2 - 2 * cosine))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("name").to_pylist(), batch.column("length").to_pylist()))
            for key in dict.fromkeys(keys):
                part = batch.take(pa.array([i for i, k in enumerate(keys) if k == key], pa.int64()))
                rows, cell, visitor = np.arange(part.num_rows), np.zeros(part.num_rows, int), np.zeros(part.num_rows, bool)
                if key in shared.value:
                    vectors = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                    rows, cell, visitor = cells(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), shared.value[key], near)
                part = part.take(pa.array(rows)).drop_columns("name")
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell, pa.int32()), pa.array(visitor)],
                                                 names=[*part.schema.names, "cell", "visitor"])

    schema = usable.withColumn("cell", F.lit(0)).withColumn("visitor", F.lit(False)).schema
    return usable.withColumn("name", F.col("label").cast("string")).mapInArrow(deal, schema)


def near_vectors(embeddings: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """For each row: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels and lengths are equal and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the others linked with a vector;
    ``component_id`` is the smallest key that links connect it with, its own included, and a
    vector is kept if that is itself. Vectors that are null, empty, zero, or have null or
    non-finite components link with nothing, as do those without label. Rows that repeat
    key, label and vector are one vector: each gets the same result. Rows with the same key
    and other content are vectors of their own.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"),
                             F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("row", F.xxhash64("key", F.col("label").cast("string"), "vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    usable = usable.withColumn("length", F.size("vector"))

    # Blocks of a cell: first those of its own vectors, then those of visitors, which are only compared with its own.
    place, own = ["label", "length", "cell"], ~F.col("visitor")
    dealt = materialize(in_cells(usable, cosine), "cells")
    sizes = dealt.groupBy(*place).agg(*(F.ceil(F.count_if(c) / BLOCK).cast("int").alias(n) for c, n in ((own, "blocks"), (~own, "guests"))))
    drawn = F.xxhash64("row")
    placed = dealt.join(sizes, place).withColumn("own", F.when(own, F.pmod(drawn, "blocks")).otherwise(
        F.col("blocks") + F.pmod(drawn, F.greatest("guests", F.lit(1)))).cast("int"))
    last = F.when(own, F.col("blocks") + F.col("guests")).otherwise(F.col("blocks")) - 1
    sent = (placed.where("blocks > 0").withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
            .select(*place, "x", "y", F.expr("own > x").alias("second"), "row", "vector"))
    task = [*place, "x", "y"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, task):
            group = group.combine_chunks()
            second = np.array(group.column("second").to_pylist(), bool)
            across = group.column("x")[0] != group.column("y")[0]
            if len(group) < 2 or across and (second.all() or not second.any()):
                continue
            ids = np.array(group.column("row").to_pylist(), np.int64)
            flat = group.column("vector").combine_chunks().flatten().to_numpy()
            counts, first = search(flat.reshape(len(ids), -1), second, cosine)
            linked = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[linked], counts[linked], ids[first][linked])],
                                             names=["row", "n", "with"])

    found = materialize(sent.repartition(*task).sortWithinPartitions(*task)
                        .mapInArrow(compare, "row long, n long, with long"), "vector-links")
    joined = connected_components(found, "row", "with").withColumnsRenamed({"node": "row"})
    linked = (found.groupBy("row").agg(F.sum("n").alias("n_links")).join(joined, "row")
              .join(rows.select("row", "key").distinct(), "row"))
    first = linked.groupBy("component").agg(F.min("key").alias("first"))
    result = linked.join(first, "component").select("row", "n_links", "first")
    component = F.coalesce("first", "key")
    return rows.join(result, "row", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
