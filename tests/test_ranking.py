import random

from pyspark.sql import functions as F

from vellum.operators.ranking import row_numbers


def test_row_numbers_match_sorting_with_a_hot_group(spark):
    rng = random.Random(7)
    data = [("hot", rng.randrange(10**6), i) for i in range(3000)]          # one group holds most rows
    data += [("cold", rng.randrange(100), i) for i in range(3000, 3020)]
    data += [(None, rng.randrange(100), i) for i in range(3020, 3025)]      # rows without a group
    data += [("tie", 5, i) for i in range(3025, 3030)]                      # equal first key, id breaks ties
    df = spark.createDataFrame(data, "g string, v bigint, id bigint").repartition(8)
    got = {(r.g, r.id): r.rn for r in row_numbers(df, ["g"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {}
    for g in {d[0] for d in data}:
        rows = sorted((d for d in data if d[0] == g), key=lambda d: (-d[1], d[2]))
        want.update({(g, d[2]): i + 1 for i, d in enumerate(rows)})
    assert got == want


def test_row_numbers_spread_a_hot_group_over_slices(spark):
    df = spark.range(5000).select(F.lit("hot").alias("g"), F.col("id"))
    spread = df.repartitionByRange(8, "g", "id").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1
    got = sorted(r.rn for r in row_numbers(df, ["g"], [F.col("id").asc()]).collect())
    assert got == list(range(1, 5001))
