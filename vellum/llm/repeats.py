"""Periodic runs in texts: stretches of words that repeat with a period.

The words of a text form a suffix array with longest common prefixes (LCP). Suffixes that share
exactly ``depth`` words are an interval of that array, split into children by their next
word. A word position i starts a branching tandem, two equal pieces of ``depth`` words followed by
different words, if i and i + depth lie in different children of one interval. The inverse
array tells that at once, and only suffixes of the smaller children are asked, for i + depth and for
i - depth. Each tandem is then rotated to the left as far as it goes, which gives the run that
ends with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Pairs of an interval and a suffix that are tested at once.
TESTED = 1_000_000


def numbered_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, and a number for each that is equal for equal words."""
    words = (text or "").encode("utf-8", "replace").split()  # of bytes: at the characters 9 to 13 and 32 only
    numbers: defaultdict = defaultdict(count().__next__)
    return words, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def repeated_stretches(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """(start, end) of the maximal stretches covered by pieces of ``width`` words that occur again."""
    n = len(words) - width + 1
    if n < 2:
        return []
    rank = words
    done = 1
    while done < width:  # pieces of twice the words each time, the last ones overlapping
        step = min(done, width - done)
        pair = rank[:len(rank) - step] * (len(words) + 1) + rank[step:]
        rank, done = np.unique(pair, return_inverse=True)[1], done + step
    again = np.bincount(rank)[rank] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(again), 1)
    np.add.at(covered, np.flatnonzero(again) + width, -1)
    inside = np.concatenate([[False], np.cumsum(covered[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse, and the LCP of each suffix with the one before it."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    ranks, width = [rank.astype(np.int32)], 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = rank[width:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[0], pair[order][1:] != pair[order][:-1]]))
        rank, width = new, 2 * width
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank.astype(np.int32))
    # Equal ranks of one level mean equal pieces, so common prefixes are found from long to short.
    lcp = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + (1 << level) <= n)
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        lcp[same + 1] += 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
    return order, rank, lcp


def smaller_children(lcp: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (depth, first, last, child's first, child's last) of the array places of all LCP
    intervals and their children, without the largest child of each."""
    found: list[tuple[int, int, int, int, int]] = []
    # Open intervals: depth, first place, the places where children start.
    opened: list[tuple[int, int, list[int]]] = [(0, 0, [0])]
    values = lcp.tolist()
    values.append(-1)
    for place in range(1, len(values)):
        depth, start = values[place], place - 1
        while opened and opened[-1][0] > depth:
            deep, first, starts = opened.pop()
            start = first
            ends = [*starts[1:], place]
            largest = max(range(len(starts)), key=lambda k: ends[k] - starts[k])
            found += [(deep, first, place - 1, s, e - 1) for k, (s, e) in enumerate(zip(starts, ends)) if k != largest]
        if depth < 0:
            break
        if opened and opened[-1][0] == depth:
            opened[-1][2].append(place)
        else:
            opened.append((depth, start, [start, place]))
        if len(found) > 100_000:
            yield np.array(found)
            found = []
    if found:
        yield np.array(found)


def branching_tandems(words: np.ndarray) -> np.ndarray:
    """Distinct rows (end, period) of the pairs of equal neighbouring pieces that do not go on."""
    order, place, lcp = suffix_array(words)
    n, out = len(words), [np.empty((0, 2), np.int64)]
    follows = np.append(words, -1)
    for rows in smaller_children(lcp):
        rows = rows[rows[:, 0] > 0]
        sizes = rows[:, 4] - rows[:, 3] + 1
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(sizes) // TESTED)) + 1):
            size = sizes[part]
            depth, first, last = (np.repeat(rows[part, k], size) for k in range(3))
            offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            suffix = order[np.repeat(rows[part, 3], size) + offset]
            for start in (suffix, suffix - depth):
                other = np.where(start == suffix, suffix + depth, start)
                there = (start >= 0) & (other < n)
                where = place[np.where(there, other, 0)]
                there &= (first <= where) & (where <= last)
                i, d = start[there], depth[there]
                ends = follows[i + d] != follows[i + 2 * d]
                out.append(np.stack([i + 2 * d, d], 1)[ends])
    return np.unique(np.concatenate(out), axis=0)


def rotate(words: np.ndarray, end: int, period: int) -> int:
    """Where the stretch with this period that ends before ``end`` starts."""
    start, step = end - period, 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def periodic_runs(words: np.ndarray, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of the maximal stretches with that smallest period, in order.

    Only those of at least ``least`` words and ``times`` periods. ``words`` are numbers from 0.
    """
    # A run agrees with itself, moved by one period, in at least so many words. Pieces of that
    # many words that occur again therefore cover all runs, and only those stretches are searched.
    width = least - least // times
    found = []
    for low, high in repeated_stretches(words, width):
        stretch = words[low:high]
        if high - low < least:
            continue
        tandems = branching_tandems(stretch)
        for back in range(1, width + 1):  # most tandems end too soon to be part of a run
            at = tandems[:, 0] - tandems[:, 1] - back
            tandems = tandems[(at >= 0) & (stretch[np.maximum(at, 0)] == stretch[tandems[:, 0] - back])]
        last, known = -1, []
        for end, period in tandems.tolist():
            if end != last:
                last, known = end, []
            # Several periods in a row are a period too, of the same run.
            if any(period % q == 0 and 2 * period <= length for q, length in known):
                continue
            start = rotate(stretch, end, period)
            known.append((period, end - start))
            if end - start >= max(least, times * period):
                found.append((low + start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, k in zip(words, np.cumsum(dropped).tolist()) if not k]


def find_runs(docs: DataFrame, text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the text.

    A run is a stretch of consecutive words with a smallest period (words one period apart are
    equal) that no neighbouring word extends, of at least ``least`` words and ``times`` periods.
    ``start`` counts words from 0. ``collapsed`` has the words that no run repeats, with one
    space between them. Words are separated by the characters 9 to 13 and 32.

    Each row is judged alone, whatever the length of its text: null and empty texts have no runs
    and collapse to nothing, equal rows have equal results, and an empty table stays empty. Other
    columns stay; those named ``runs`` or ``collapsed`` are replaced.
    """
    if times < 2 or least < 2:
        raise ValueError("a run has at least two words and two periods")
    kept = [c for c in docs.columns if c not in (text, "runs", "collapsed")]
    rows = docs.select(F.struct(*kept, F.lit(0).alias("")).alias("row"), F.col(text).alias("text"))
    run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for value in batch.column("text").to_pylist():
                words, numbers = numbered_words(value)
                found = periodic_runs(numbers, least, times)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                collapsed.append(b" ".join(without_repeats(words, found) if found else words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(runs, run_type), pa.array(collapsed, pa.string())],
                                             names=["row", "runs", "collapsed"])

    schema = rows.select("row").schema.add(
        "runs", DataType.fromDDL("array<struct<start: bigint, length: bigint, period: bigint>>")).add("collapsed", "string")
    return rows.mapInArrow(search, schema).select(*[F.col("row")[c].alias(c) for c in kept], "runs", "collapsed")


def describe_runs(found: DataFrame) -> DataFrame:
    """Figures and digests in place of the ``runs`` and the ``collapsed`` text.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length by
    period) of the run with the most periods, the first of several, null without a run; SHA-256 of the
    list of runs, one ``start,length,period`` a line, and of the collapsed text.
    """
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (found.withColumn("best", best)
            .withColumns({"n_runs": F.size("runs").cast("long")} | {c: F.col("best")[c] for c in ("start", "length", "period")})
            .withColumns({"exponent_milli": F.expr("1000 * length div period"),
                          "runs_sha256": F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256),
                          "collapsed_sha256": F.sha2("collapsed", 256)})
            .drop("best", "runs", "collapsed"))
