"""Documents that are too large for one parsed value, made up for the test."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from vellum.functions import jsonld
from vellum.operators import catalogue as cat
from vellum.session import build_session, materialize

SCHEMA = "doc_uri string, doc_id long, fetched_at timestamp, body string"
PART = '{"@id":"v#%d","@type":"Part","file":"https://h.example/a/g/x/v/%d","byteSize":%d,"note":"%s"}'


def documents(spark, bodies):
    return spark.createDataFrame([(f"https://h.example/{i}", i, None, b) for i, b in enumerate(bodies)], SCHEMA)


def read_large_document():
    """Parts and rejects of a document of 160 MiB; it needs more memory than a test session has."""
    spark = build_session("local[1]", shuffle_partitions=1, extra={"spark.driver.memory": "6g"})
    parts = F.transform(F.sequence(F.lit(0), F.lit(40_999)), lambda i: F.format_string(PART.replace("%s", "n" * 4_000), i, i, i))
    body = F.concat(F.lit('{"@context":{},"@graph":['), F.array_join(parts, ","), F.lit("]}"))
    docs = spark.range(1).select(F.lit("https://h.example/0").alias("doc_uri"), F.col("id").alias("doc_id"), body.alias("body"))
    docs = materialize(docs, "document")
    assert docs.select(F.octet_length("body")).first()[0] > 160 << 20
    found = cat.catalogue_parts(docs).agg(F.count("file_uri"), F.max("pos"), F.sum("byte_size")).first()
    print("found", *found, cat.document_rejects(docs).count())


def test_a_document_of_160_mib_gives_all_its_parts():
    run = subprocess.run([sys.executable, __file__], capture_output=True, text=True, check=True,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert run.stdout.split()[-5:] == ["found", "41000", "40999", str(sum(range(41_000))), "0"]


BODIES = [json.dumps({"@context": {"a": 1}, "cat:hasArtifact": [{"@id": "https://h.example/a/g/x"}], "@graph": ["s", 1, None, {"@id": "i", "@type": "T"}]}),
          json.dumps(["s", {"@id": "https://h.example/a", "cat:hasVersion": {"@id": "https://h.example/a/g/x/1"}}]), '{"a":1}', "[]", "5", '"text"',
          '{"@graph":{}}', '{"@graph":null}', '{"@graph":[],"@graph":[]}', '{"@graph":[{"a":{"b":1,"b":1}}]}', '{"@context":{"a":1,"a":1},"@graph":[]}',
          '[{"a":1,"a":1}]', '{"@graph":[', PART % (1, 1, 1, ""), "[" + PART % (1, 1, 1, "") + "]"]


@pytest.mark.parametrize("table", [cat.graph_nodes, cat.document_rejects, cat.flatten_catalogue])
def test_both_ways_of_reading_agree(spark, monkeypatch, table):
    docs = documents(spark, BODIES)
    whole = sorted(map(str, table(docs).collect()))
    monkeypatch.setattr(jsonld, "LARGE", -1)
    monkeypatch.setattr(jsonld, "parse", lambda body: F.try_parse_json(F.lit(None).cast("string")))
    assert sorted(map(str, table(docs).collect())) == whole


if __name__ == "__main__":
    read_large_document()
