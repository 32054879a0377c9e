"""Jobs give the same rows in a session without the library's settings."""

import os

import pytest


def test_repeated_variant_key_without_last_win_policy(spark):
    from vellum.operators import publish as pb
    d = spark.createDataFrame([(1, "u|a=1_b=2_a=3_c=4_b=5")], "dist_id bigint, dist string")
    saved = spark.conf.get("spark.sql.mapKeyDedupPolicy")
    try:
        spark.conf.set("spark.sql.mapKeyDedupPolicy", "EXCEPTION")
        r = pb.content_variants(d).collect()[0]
    finally:
        spark.conf.set("spark.sql.mapKeyDedupPolicy", saved)
    # first position, last value: as a Python dict built item by item
    assert list(r.variants.items()) == [("a", "3"), ("b", "5"), ("c", "4")]
