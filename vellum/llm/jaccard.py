"""Exact Jaccard join of documents by their word shingles.

Shingles are hashed into groups, and a document becomes the point of its group counts. Two
sets share at most the summed minima of their counts, so an R-tree over the points rules
out most pairs, and only the rest is compared shingle by shingle.

One tree over a whole corpus would neither fit a task nor part it well. So documents that
may link meet first: sets that are similar enough differ in so few shingles that, dealt
into more groups than that, some groups are the same in both. Documents with a common digest of
such a group are brought together with their points only, a few per cent of their text. The pairs that
the points allow form clusters, and hashes of shingles are read and moved only for these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.batches import Remembered, groups, lookup
from vellum.llm.components import connected_components
from vellum.operators.ranking import row_numbers
from vellum.session import materialize

#: Least number of coordinates of a document's point, and shingles for each coordinate. Points of
#: large documents have 2, 4, 8 ... times as many coordinates, or they would not tell documents apart.
COORDINATES, DENSITY = 32, 8
#: Documents that a task compares at once: by points, by shingles, and in a leaf of its tree.
POINTS, LEAF, SMALL_LEAF = 2_000, 400, 16
#: Shared shingles up to which sets are compared as rows of a matrix.
WIDE = 50_000
#: Documents whose digests are compared in one group, about; there are as many groups as that takes.
TOGETHER = 5_000
#: Digests collected before they are sent on, and sets with one of them that are still sent one by one.
PACK, FEW = 1_000_000, 64
NOTHING = np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def new_words() -> Remembered:
    """Hashes of words by word."""
    return Remembered(xxhash.xxh3_64_intdigest)


def shingles(text: str | bytes | None, width: int, words: Remembered) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words of a whole text.

    A-Z count as a-z, and words are separated by the characters 9 to 13 and 32 only. A text
    with fewer words is one shingle; a text without words has none.
    """
    data = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    found = data.lower().split()  # of bytes: exactly these letters and separators
    if not found:
        return NOTHING
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(width, len(found))
    last = len(found) - width + 1
    joined = hashes[:last].copy()
    for i in range(1, width):
        joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:last + i]
    return np.unique(mix(joined))


def set_id(hashes: np.ndarray) -> int:
    """A signed 64-bit name for a set; equal sets have equal names."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


class Threshold:
    """Similarity of at least ``num`` / ``den``, with what follows for the sizes of sets."""

    def __init__(self, num: int, den: int):
        if not 4 * den <= 5 * num <= 5 * den:
            # Less similar sets can differ in more groups than they fill.
            raise ValueError("the similarity must be from 0.8 to 1")
        self.num, self.den = num, den
        self.starts, self.groups = [1, 2], []

    def linked(self, shared: int, a: int, b: int) -> bool:
        return self.den * shared >= self.num * (a + b - shared)

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """The least number of shared shingles of two sets with this sum of sizes."""
        return -(-sizes * self.num // (self.num + self.den))

    def bands(self, size: int) -> list[tuple[int, int, int]]:
        """(band, groups, differences) for the set as the smaller and as the larger of a pair.

        Bands are ranges of sizes so wide that the larger set lies in the same or the next one.
        """
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, (self.starts[-1] - 1) * self.den // self.num + 1))
        while len(self.groups) < len(self.starts) - 1:
            largest = self.starts[len(self.groups) + 1] - 1
            differ = (self.den - self.num) * (largest + largest * self.den // self.num) // (self.den + self.num)
            self.groups.append((differ + 1 + differ // 4, differ))
        band = int(np.searchsorted(self.starts, size, "right")) - 1
        return [(b, *self.groups[b]) for b in (band, band - 1) if b >= 0]

    def digests(self, hashes: np.ndarray) -> np.ndarray:
        """Digests of groups of a set, one of which it shares with every set that it links with.

        Similar sets agree in all groups but ``differ``. So even if each leaves out as many digests
        less one as they must have in common, the first ones in some order that both follow, one
        common digest is left. Left out are the groups with the fewest shingles, in which documents also
        agree by chance. Should so many groups be empty that agreeing may mean nothing, the set is
        dealt out again by another rule; so is its partner, which has the same empty groups.
        """
        out = []
        low, high = (hashes & np.uint64(0xFFFFFFFF)).astype(float), (hashes >> np.uint64(32)).astype(float)
        for band, number, differ in self.bands(len(hashes)):
            deal = 0
            while True:
                rule = np.uint64(2 * deal + 1) * np.uint64(0xD6E8FEB86659FD93)
                place = ((mix(hashes * rule) >> np.uint64(32)) % np.uint64(number)).astype(np.int64)
                count = np.bincount(place, minlength=number)
                # Sums of 32-bit halves are exact in doubles.
                content = (np.bincount(place, low, number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                           + np.bincount(place, high, number).astype(np.uint64))
                full = np.flatnonzero(count)
                where = np.uint64(band << 40 | deal << 34) + full.astype(np.uint64)
                digests = mix(content[full] ^ mix(where))
                spare = max(0, number - differ - (number - len(full)) - 1)
                out.append(digests[np.lexsort((digests, count[full]))[spare:]])
                if number - len(full) < number - differ:
                    break
                deal += 1
        return np.concatenate(out)


def _pairs(digests: np.ndarray, ids: np.ndarray, more: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted digests with ids, and pairs (the smallest id of a digest, another one with it).

    Only digests that more than ``more`` ids have make pairs. Of those the smallest id is kept, of others all.
    """
    order = np.lexsort((ids, digests))
    digests, ids = digests[order], ids[order]
    starts = np.flatnonzero(np.append(True, digests[1:] != digests[:-1])[:len(digests)])
    sizes = np.diff(np.append(starts, len(digests)))
    smallest = np.repeat(ids[starts], sizes)
    other = (ids != smallest) & np.repeat(sizes > more, sizes)
    edges = np.unique(np.stack([smallest[other], ids[other]]), axis=1) if other.any() else np.empty((2, 0), np.int64)
    return digests[~other], ids[~other], edges


def meetings(docs: DataFrame, text: str, width: int, least: Threshold) -> DataFrame:
    """Pairs ``a``, ``b`` of set ids, so that sets that link have a digest in common with one ``a``.

    Each digest is followed from the smallest set id that has it, never between all that have
    it. If very many sets of a task have it, only their smallest is sent on, and the pairs with it are
    ``early``: the smallest set of all is then two pairs away from the others.
    """
    parts = 16 + docs.count() // TOGETHER

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = new_words()
        digests, ids, held = [], [], 0

        def send() -> pa.RecordBatch:
            keys, smallest, edges = _pairs(np.concatenate(digests), np.repeat(*map(np.array, zip(*ids))), FEW)
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            keys, smallest = keys[order], smallest[order]
            filled, starts = np.unique(part[order], return_index=True)
            cuts = list(zip(starts, np.append(starts[1:], len(keys))))
            step = -(-edges.shape[1] // len(filled)) or 1
            return pa.RecordBatch.from_arrays([
                pa.array(filled, pa.int32()),
                pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
                pa.array([smallest[a:b].tobytes() for a, b in cuts], pa.binary()),
                pa.array([edges[:, i * step:(i + 1) * step].tobytes() for i in range(len(filled))], pa.binary()),
            ], names=["part", "digests", "ids", "edges"])

        for batch in batches:
            for value in batch.column(0).to_pylist():
                hashes = shingles(value, width, words)
                if len(hashes):
                    digests.append(least.digests(hashes))
                    ids.append((set_id(hashes), len(digests[-1])))
                    held += len(digests[-1])
                if held >= PACK:
                    yield send()
                    digests, ids, held = [], [], 0
        if held:
            yield send()

    def meet(table: pa.Table) -> pa.Table:
        joined = [b"".join(table.column(c).to_pylist()) for c in ("digests", "ids")]
        _, _, edges = _pairs(np.frombuffer(joined[0], np.uint64), np.frombuffer(joined[1], np.int64))
        known = [np.frombuffer(e, np.int64).reshape(2, -1) for e in table.column("edges").to_pylist()]
        early = np.repeat([False, True], [edges.shape[1], sum(k.shape[1] for k in known)])
        edges = np.concatenate([edges, *known], axis=1)
        return pa.table({"a": edges[0], "b": edges[1], "early": early})

    packs = docs.select(F.col(text).cast("binary")).mapInArrow(deal, "part int, digests binary, ids binary, edges binary")
    return packs.groupBy("part").applyInArrow(meet, "a long, b long, early boolean").distinct()


def point(hashes: np.ndarray) -> np.ndarray:
    """Numbers of shingles in equal ranges of hashes; neighbouring ranges add up to coarser points."""
    bits = COORDINATES.bit_length() - 1
    while len(hashes) > DENSITY << bits:
        bits += 1
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


class PointTree:
    """An R-tree of two levels over count vectors: boxes of points that are alike in size."""

    def __init__(self, points: list[np.ndarray]):
        self.points = points
        self.sizes = np.array([int(p.sum()) for p in points])
        self.coarse = np.stack([p.reshape(COORDINATES, -1).sum(1) for p in points])
        order = np.lexsort((self.coarse[:, 1], self.coarse[:, 0], self.sizes))
        self.leaves = [order[i:i + SMALL_LEAF] for i in range(0, len(order), SMALL_LEAF)]
        self.tops = np.stack([self.coarse[leaf].max(0) for leaf in self.leaves])
        self.smallest = np.array([self.sizes[leaf].min() for leaf in self.leaves])

    def bound(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The most shingles that sets of two leaves can share, by the finest coordinates all have."""
        finest = min(len(self.points[i]) for i in (*left, *right))
        a, b = (np.stack([self.points[i].reshape(finest, -1).sum(1) for i in leaf]) for leaf in (left, right))
        return np.minimum(a[:, None], b[None]).sum(2)

    def candidates(self, least: Threshold, forest: Forest) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Two leaves each, and for their pairs of sets whether the counts allow enough shared shingles.

        Leaves whose sets are all connected already are left out.
        """
        for i, leaf in enumerate(self.leaves):
            bound = np.minimum(self.tops[i], self.tops[i:]).sum(1)
            for j in i + np.flatnonzero(bound >= least.needed(self.smallest[i] + self.smallest[i:])):
                other = self.leaves[j]
                if len({forest.find(k) for k in (*leaf.tolist(), *other.tolist())}) == 1:
                    continue
                needed = least.needed(self.sizes[leaf][:, None] + self.sizes[other][None])
                enough = np.minimum(self.coarse[leaf][:, None], self.coarse[other][None]).sum(2) >= needed
                if i == j:
                    enough = np.triu(enough, 1)
                if enough.any():
                    enough &= self.bound(leaf, other) >= needed
                if enough.any():
                    yield leaf, other, enough


class Forest:
    """Places that are connected, and the pairs that connected them."""

    def __init__(self, joined: list[int]):
        """``joined`` names the component that each place is already known to be in."""
        first: dict[int, int] = {}
        self.root = [first.setdefault(c, i) for i, c in enumerate(joined)]
        self.pairs: list[tuple[int, int]] = []

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def join(self, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> None:
        for i, j in zip(*np.nonzero(linked)):
            a, b = int(left[i]), int(right[j])
            x, y = self.find(a), self.find(b)
            if x != y:
                self.root[max(x, y)] = min(x, y)
                self.pairs.append((a, b))


class Overlap:
    """Exact numbers of shared shingles.

    Copies share most shingles, and those that only one set has do not matter. The others are
    few, so sets become rows of a small matrix. Where they are many, pairs are compared alone.
    """

    def __init__(self, sets: list[np.ndarray]):
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[place]
        self.width = int((count > 1).sum())
        self.columns = [c[c >= 0] for c in np.split(column, np.cumsum([len(s) for s in sets])[:-1])]

    def rows(self, leaf: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(leaf), self.width), np.float32)
        for row, i in zip(rows, leaf):
            row[self.columns[i]] = 1
        return rows

    def count(self, left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """For the wanted pairs of two leaves."""
        if self.width <= WIDE:
            return (self.rows(left) @ self.rows(right).T).astype(np.int64)
        shared = np.zeros(wanted.shape, np.int64)
        for i, j in zip(*np.nonzero(wanted)):
            shared[i, j] = len(np.intersect1d(self.columns[left[i]], self.columns[right[j]], assume_unique=True))
        return shared


def links(sets: list[np.ndarray], joined: list[int], least: Threshold) -> list[tuple[int, int]]:
    """Pairs of places in ``sets`` that connect all linked sets, a spanning forest of the links."""
    overlap, tree, forest = Overlap(sets), PointTree([point(s) for s in sets]), Forest(joined)
    for left, right, enough in tree.candidates(least, forest):
        shared = overlap.count(left, right, enough)
        sizes = tree.sizes[left][:, None] + tree.sizes[right]
        forest.join(left, right, enough & (least.den * shared >= least.num * (sizes - shared)))
    return forest.pairs


def possible_links(points: list[np.ndarray], joined: list[int], least: Threshold) -> list[tuple[int, int]]:
    """The same for the pairs of sets whose points allow a link."""
    forest = Forest(joined)
    for left, right, enough in PointTree(points).candidates(least, forest):
        forest.join(left, right, enough)
    return forest.pairs


#: Finds pairs of places that connect a list of sets, given what is known to be connected.
Search = Callable[[list[bytes], list[int]], list[tuple[int, int]]]


def _search_groups(rows: DataFrame, keys: list[str], search: Search) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the rows (keys, sid, joined, data) with the same keys."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            rows = dict(zip(group.column("sid").to_pylist(), zip(group.column("joined").to_pylist(), group.column("data").to_pylist())))
            ids = list(rows)
            found = search([d for _, d in rows.values()], [j for j, _ in rows.values()]) if len(ids) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([ids[p[i]] for p in found], pa.int64()) for i in (0, 1)],
                                                 names=["a", "b"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(connect, "a long, b long")


def connect(members: DataFrame, data: DataFrame, met: DataFrame, search: Search, most: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect what ``search`` connects within each cluster.

    ``members`` has rows (cluster, sid), ``data`` (sid, data) what a set is compared by. Clusters with
    more than ``most`` members are dealt out in leaves, and pairs of leaves are compared. There, the
    pairs that ``met`` come first: that usually joins almost all copies of a text, and leaves
    that lie in one component need no comparison with each other.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"))
    large = materialize(sizes.where(F.col("n") > most).select("cluster"), "clusters")
    small = members.join(lookup(large), "cluster", "left_anti").join(data, "sid").withColumn("joined", F.col("sid"))
    found = _search_groups(small, ["cluster"], search)
    if large.isEmpty():
        return found
    crowd = members.join(lookup(large), "cluster")

    own = data.join(crowd.select("sid").distinct(), "sid", "left_semi")
    # One pair for each member is enough to join copies.
    direct = materialize(compared(met.groupBy("b").agg(F.min("a").alias("a")), own, search).where("linked").select("a", "b"), "links")
    joined = connected_components(direct).withColumnsRenamed({"node": "sid", "component": "joined"})
    size = own.select("sid", F.octet_length("data").alias("size"))
    placed = row_numbers(crowd.join(size, "sid").join(joined, "sid", "left").withColumn("joined", F.coalesce("joined", "sid")),
                         ["cluster"], [F.col("joined"), F.col("size"), F.col("sid")])
    placed = materialize(placed.select("cluster", "sid", "joined", F.expr(f"(rn - 1) div {most}").alias("leaf")), "leaves")

    boxes = placed.groupBy("cluster", "leaf").agg(F.min("joined").alias("from"), F.max("joined").alias("to"))
    x, y = boxes.alias("x"), boxes.alias("y")
    alone = (F.col("x.from") == F.col("x.to")) & (F.col("x.from") == F.col("y.from")) & (F.col("y.from") == F.col("y.to"))
    pairs = materialize(x.join(y, F.col("x.cluster") == F.col("y.cluster")).where((F.col("x.leaf") <= F.col("y.leaf")) & ~alone).select(
        F.col("x.cluster").alias("cluster"), F.col("x.leaf").alias("x"), F.col("y.leaf").alias("y")), "leaf-pairs")
    sent = pairs.select("cluster", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("leaf"))
    rows = placed.join(sent, ["cluster", "leaf"]).join(own, "sid")
    return found.union(direct).union(_search_groups(rows.select("cluster", "x", "y", "sid", "joined", "data"), ["cluster", "x", "y"], search))


def compared(met: DataFrame, data: DataFrame, search: Search) -> DataFrame:
    """The pairs ``a``, ``b`` with ``linked``: whether ``search`` connects the two sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("da").to_pylist(), batch.column("db").to_pylist())
            linked = [bool(search(p, [0, 1])) for p in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    ends = [data.select(F.col("sid").alias(x), F.col("data").alias("d" + x)) for x in ("a", "b")]
    return met.join(ends[1], "b").join(ends[0], "a").select("a", "b", "da", "db").mapInArrow(compare, "a long, b long, linked boolean")


def meeting_places(met: DataFrame, linked: DataFrame) -> DataFrame:
    """``cluster`` and ``sid``, so that sets with a common digest share a cluster.

    A cluster is a set with those that it met, or that met one of these early. Where all these
    pairs are ``linked``, as among copies of a text, the sets are connected and need no place to meet.
    """
    early = met.where("early").select(F.col("a").alias("b"), F.col("b").alias("further"))
    further = met.join(early, "b").select("a", F.col("further").alias("b"))
    around = met.select("a", "b").union(further).distinct().join(linked.withColumn("linked", F.lit(True)), ["a", "b"], "left")
    apart = materialize(around.where("linked IS NULL").select("a").distinct(), "centres")
    near = around.select("a", "b").join(lookup(apart), "a", "left_semi").union(apart.select("a", F.col("a").alias("b")))
    return near.select(F.col("a").alias("cluster"), F.col("b").alias("sid"))


def similar_sets(docs: DataFrame, sets: DataFrame, text: str, width: int, least: Threshold) -> DataFrame:
    """``node`` and ``component`` for each set id that has a link to another set.

    ``sets`` has one row for each document: ``key``, ``mark`` (a digest of the text), ``sid`` and ``point``.
    """
    def possible(points: list[bytes], joined: list[int]) -> list[tuple[int, int]]:
        return possible_links([np.frombuffer(p, np.uint16).astype(np.int64) for p in points], joined, least)

    def exact(sets: list[bytes], joined: list[int]) -> list[tuple[int, int]]:
        return links([np.frombuffer(s, np.uint64) for s in sets], joined, least)

    met = materialize(meetings(docs, text, width, least), "meetings")
    some = met.select(F.explode(F.array("a", "b")).alias("sid")).distinct()
    known = materialize(sets.join(some, "sid", "left_semi").groupBy("sid").agg(
        F.min(F.struct("key", "mark")).alias("row"), F.first("point").alias("data")), "points")
    points = known.select("sid", "data")
    linked = materialize(compared(met.select("a", "b").distinct(), points, possible).where("linked").select("a", "b"), "linked")
    places = materialize(meeting_places(met, linked), "meeting-places")
    clusters = connected_components(connect(places, points, met, possible, POINTS).union(linked))
    members = materialize(known.join(clusters.withColumnRenamed("node", "sid"), "sid").select(
        "sid", F.col("component").alias("cluster"), F.col("row.key").alias("k"), F.col("row.mark").alias("m")), "members")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = new_words(), set()
        for batch in batches:
            kept, hashed = [], []
            for i, (sid, value) in enumerate(zip(batch.column("sid").to_pylist(), batch.column("text").to_pylist())):
                if sid not in seen:  # equal rows are one set
                    seen.add(sid)
                    kept.append(i)
                    hashed.append(shingles(value, width, words).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("sid").take(kept), pa.array(hashed, pa.binary())], names=["sid", "data"])

    texts = docs.select("key", F.xxhash64(text).alias("mark"), F.col(text).cast("binary").alias("text"))
    same = (F.col("mark") == F.col("m")) & F.col("key").eqNullSafe(F.col("k"))
    hashed = materialize(texts.join(lookup(members), same).select("sid", "text").mapInArrow(read, "sid long, data binary"), "sets")
    found = connect(members.select("cluster", "sid"), hashed, met, exact, LEAF)
    return connected_components(found)


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                       similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each row of ``docs``: ``key``, ``n_shingles``, ``set_id`` and ``component_id``.

    Two documents link when their sets of ``width``-word shingles have at least the given
    Jaccard similarity, a fraction of two integers from 0.8 on; no link is missed. ``component_id`` is the
    smallest key that a document is connected with by links, its own included. Documents
    without words link with nothing. Rows with the same key are each judged by their own
    text; rows without a key link as others do, but never name a component.
    """
    least = Threshold(*similarity)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = new_words()
        for batch in batches:
            sets = [shingles(t, width, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("mark"), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([point(s).astype(np.uint16).tobytes() for s in sets], pa.binary())],
                names=["key", "mark", "sid", "n_shingles", "point"])

    sets = materialize(docs.select("key", F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text"))
                       .mapInArrow(measure, "key long, mark long, sid long, n_shingles long, point binary"), "documents")
    same = similar_sets(docs, sets, "text", width, least)
    named = (sets.where("sid IS NOT NULL").groupBy("sid").agg(F.min("key").alias("first"))
             .join(same.withColumnRenamed("node", "sid"), "sid", "left")
             .withColumn("component", F.coalesce("component", "sid")))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(first, "component").select("sid", "component_id")
    return sets.join(known, "sid", "left").select(
        F.col("key").alias(key), "n_shingles", F.col("sid").alias("set_id"),
        F.coalesce("component_id", "key").alias("component_id"))
