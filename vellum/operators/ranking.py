"""Row numbers within groups that stay balanced when one group holds much of the data.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to one task, and
adaptive execution cannot split a window partition. Here the rows are instead
range-partitioned on (g, o), so a large group spreads over many tasks in order. Each
task numbers its own slice of a group; the offset of a slice is the number of rows of
the same group in earlier slices, found from one small count per (slice, group).

The range-partitioned rows are written once (to the shared checkpoint folder) so the
slice of every row is fixed before it is counted and numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import materialize


def row_numbers(df: DataFrame, group: list[str], order: list[Column], name: str = "rn") -> DataFrame:
    """``df`` plus column ``name``: 1, 2, 3 ... within each group in ``order``, which must
    order the rows of a group totally (equal keys would be numbered arbitrarily)."""
    spread = materialize(
        df.repartitionByRange(*[F.col(g) for g in group], *order).withColumn("_slice", F.spark_partition_id()),
        "ranking")
    local = Window.partitionBy("_slice", *group).orderBy(*order)
    numbered = spread.withColumn("_local", F.row_number().over(local))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy("_slice", *group).agg(F.count("*").alias("_n"))
                     .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                     .drop("_n"))
    o = offsets.select(*[F.col(c).alias("_o" + c) for c in ("_slice", *group)], "_offset")
    same = F.col("_slice") == F.col("_o_slice")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col("_o" + g))
    return (numbered.join(o, same)
                    .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
                    .drop("_slice", "_local", "_offset", *o.columns))
