"""Small helpers: Arrow record batches from Spark, and tables that are joined with texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor can hold, about 50 MB.
MOST_BROADCAST = 1_000_000


def lookup(written: DataFrame) -> DataFrame:
    """A written table of ids to join texts with: broadcast, so texts stay where they are, if it is small.

    Beyond ``MOST_BROADCAST`` rows Spark shuffles both sides.
    """
    return F.broadcast(written) if written.count() <= MOST_BROADCAST else written


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches, one table for each run of equal ``keys``.

    The caller repartitions by the keys and sorts within partitions, so one group at a time
    is in memory and a group may span batches.
    """
    last, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != last:
                if i > start:
                    parts.append(batch.slice(start, i - start))
                if parts:
                    yield pa.Table.from_batches(parts)
                last, parts, start = key, [], i
        parts.append(batch.slice(start))
    if parts:
        yield pa.Table.from_batches(parts)


class Remembered(dict):
    """Results of ``function`` by argument, forgotten when there are ``most`` of them."""

    def __init__(self, function, most: int = 300_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value
