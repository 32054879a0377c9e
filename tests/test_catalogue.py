from rowsets import rows, sorted_tuples

import model
from vellum.operators import catalogue as cat
from vellum.plans import catalogue as plans
from vellum.sources.tables import read_table


def test_current_documents_keeps_latest_fetch(spark, sf001):
    got = rows(plans.current_documents(spark, sf001), "doc_uri", "doc_id")
    want = sorted_tuples((u, r.doc_id) for u, r in model.current_documents(sf001).items())
    assert got == want


def test_parts_match_row_model(spark, sf001):
    got = rows(plans.catalogue_parts(spark, sf001))
    assert got == sorted_tuples(model.parts(sf001))


def test_parts_on_odd_rows(spark, odd):
    got = rows(plans.catalogue_parts(spark, odd))
    assert got == sorted_tuples(model.parts(odd))


def test_rejects_match_row_model(spark, sf001, odd):
    for folder in (sf001, odd):
        got = rows(plans.document_rejects(spark, folder))
        assert got == sorted_tuples(model.rejects(folder))


def test_edges_match_row_model(spark, sf001, odd):
    for folder in (sf001, odd):
        assert rows(plans.artifact_edges(spark, folder)) == sorted_tuples(
            model.edges(folder, "cat:hasArtifact", True))
        assert rows(plans.version_edges(spark, folder)) == sorted_tuples(
            model.edges(folder, "cat:hasVersion", False))


def _docs(spark, bodies):
    data = [(i, "https://h/a/g/x/v", None, 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(data, "doc_id bigint, doc_uri string, fetched_at timestamp, "
                                     "http_status int, body string")
    return df


H1 = "a" * 64
H2 = "B" * 64


def test_checksum_search_shapes(spark):
    # Each case is one Part node; the expected value follows the ordered depth-first rule.
    cases = [
        ({"sha256sum": f"  {H1}\n"}, H1),
        ({"checksum": {"@value": H1}}, H1),
        ({"checksum": "junk", "sha256": H2}, H2),
        ({"cat:checksum": [{"@value": H1}, {"@value": H2}]}, H1),
        ({"checksum": {"x": H1, "@value": H2}}, H2),
        ({"checksum": {H1: "key not value"}}, None),
        ({"checksum": "a" * 63}, None),
        ({"checksum": 12}, None),
        ({"checksum": None, "sha256sum": H2}, H2),
        ({"checksum": {"zz": H1, "aa": H2}}, H1),
        ({"checksum": f'say "{H1}" ok'}, None),
    ]
    import json
    nodes = []
    for i, (extra, _) in enumerate(cases):
        node = {"@type": "Part", "file": f"f{i}"}
        node.update(extra)
        nodes.append(node)
    body = json.dumps({"@graph": nodes})
    current = cat.current_documents(_docs(spark, [body]))
    got = {r.file_uri: r.checksum for r in cat.catalogue_parts(current).collect()}
    assert got == {f"f{i}": want for i, (_, want) in enumerate(cases)}


def test_reject_reasons(spark):
    bodies = ['{"@graph": [', '{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 2}}', '"text"',
              '{"@graph": {"x": 1}}', '{"x": 1}', '[1, 2]', '{"x": 1} tail', '{"x": 1}\n{"x": 2}', '12 34',
              '{"a": 1, "a": 2} x', '{"x": 1}, {"x": 2}', '1, "x": 2', '[1]] [[2]', "{'x': 1}", "null", " [1]\n"]
    docs = _docs(spark, bodies).withColumn("doc_uri", F_concat_id())
    got = {r.doc_id: r.reason for r in cat.document_rejects(cat.current_documents(docs)).collect()}
    assert got == {0: "invalid_json", 1: "duplicate_key", 2: "duplicate_key", 3: "not_a_graph",
                   4: "not_a_graph", **dict.fromkeys(range(7, 15), "invalid_json"), 15: "not_a_graph"}


def F_concat_id():
    from pyspark.sql import functions as F
    return F.concat(F.lit("https://h/a/g/"), F.col("doc_id").cast("string"))


def test_checksum_map_last_wins(spark):
    parts = spark.createDataFrame(
        [("v", 0, "f", "v#f", "c0"), ("v", 1, "f", "v#g", "c1"), ("v", 2, "g", None, "c2"),
         ("v", 3, "v#f", None, "c3"), ("v", 4, "h", None, None)],
        "version_uri string, pos int, file_uri string, node_id string, checksum string")
    got = rows(cat.checksum_map(parts))
    assert got == sorted_tuples([("v", "f", "c1"), ("v", "v#f", "c3"), ("v", "v#g", "c1"),
                                 ("v", "g", "c2")])


def test_latest_is_string_order(spark):
    edges = spark.createDataFrame([("a", 0, "a/1.9"), ("a", 1, "a/1.10"), ("a", 2, "a/1.9"),
                                   ("b", 0, "b/v12"), ("b", 1, "b/v9")],
                                  "artifact_uri string, pos int, version_uri string")
    assert rows(cat.latest_versions(edges)) == [("a", "a/1.9"), ("b", "b/v9")]
    assert rows(cat.ranked_versions(edges)) == sorted_tuples(
        [("a", 0, "a/1.9", 1), ("a", 2, "a/1.9", 2), ("a", 1, "a/1.10", 3),
         ("b", 1, "b/v9", 1), ("b", 0, "b/v12", 2)])


def test_tables_read_by_name(spark, sf0001):
    assert "body" in read_table(spark, sf0001, "jsonld_docs").columns
