"""Declared checksums of written-out nodes, and fields that end in a line break."""

import pytest
from pyspark.sql import functions as F

from vellum.functions.distributions import declared_stats
from vellum.functions.jsonld import node_checksum

A, B, C = "a" * 64, "B" * 64, "0123456789abcdef" * 4


@pytest.mark.parametrize("node, expected", [
    ('{"sha256": "%s", "checksum": "%s"}' % (A, B), B),
    ('{"checksum": "none", "sha256sum": " %s\\n"}' % A, A),
    ('{"checksum": {"type": "%s", "@value": "%s"}}' % (A, B), B),
    ('{"checksum": {"x": {"@value": "%s"}, "@value": "short"}}' % C, C),
    ('{"cat:checksum": [{"@value": 7}, {"@value": ["x", "%s"]}, "%s"]}' % (B, A), B),
    ('{"other": "%s"}' % A, None),
    ('{"checksum": "%s"}' % A[1:], None),
    ('["%s"]' % A, None),
])
def test_declared_checksum(node, expected):
    assert node_checksum(node) == expected


def test_a_length_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("u|a=b|x:12",), ("u|a=b|x:12\n",)], "dist string")
    found = rows.select(declared_stats(F.col("dist"))["length"]).collect()
    assert [r[0] for r in found] == [12, None]
