from rowsets import rows, sorted_tuples

from vellum.operators import catalogue as cat
from vellum.operators import resolve as res

T_SCHEMA = ("target_id bigint, request_id bigint, pos int, verb string, target string, "
            "all_versions boolean")


def _targets(spark, data):
    return spark.createDataFrame(data, T_SCHEMA)


def test_identifier_parts_edges(spark):
    t = _targets(spark, [
        (1, 1, 0, "download", "https://h/a/g/x/v/f.ttl", False),
        (2, 1, 1, "download", "https://http://h/a", False),
        (3, 1, 2, "download", "http://h//g/", False),
        (4, 1, 3, "download", "", False),
        (5, 1, 4, "download", "https://h/a/g/x/v/f/extra?q=1#frag", False),
        (6, 1, 5, "download", "HTTPS://h/a", False),
    ])
    got = {r.target_id: tuple(r)[1:] for r in res.identifier_parts_table(t).collect()}
    assert got[1] == ("h", "a", "g", "x", "v", "f.ttl")
    assert got[2] == ("h", "a", None, None, None, None)
    assert got[3] == ("h", "", "g", None, None, None)
    assert got[4] == ("", None, None, None, None, None)
    assert got[5] == ("h", "a", "g", "x", "v", "f")
    assert got[6] == ("HTTPS:", "", "h", "a", None, None)


def test_target_kinds(spark):
    t = _targets(spark, [
        (1, 1, 0, "x", "https://h/a/collections/c", False),
        (2, 1, 1, "x", "https://h/a/g/x/v/f", False),
        (3, 1, 2, "x", "https://h/a/g/x/v", False),
        (4, 1, 3, "x", "https://h/a/g/x", False),
        (5, 1, 4, "x", "https://h/a/g", False),
        (6, 1, 5, "x", "https://h/a", False),
        (7, 1, 6, "x", "https://h/a/collections", False),
        (8, 1, 7, "x", "file:///tmp/q.sparql", False),
        (9, 1, 8, "x", "SELECT ?file WHERE {}", False),
        (10, 1, 9, "x", "https://h", False),
    ])
    got = {r.target_id: (r.download_kind, r.delete_kind) for r in res.target_kinds(t).collect()}
    assert got == {1: ("collection", "collection"), 2: ("file", "file_unsupported"),
                   3: ("version", "version"), 4: ("artifact", "artifact"), 5: ("group", "group"),
                   6: ("account_unsupported", "unsupported"), 7: ("account_unsupported", "unsupported"),
                   8: ("file_query_unsupported", "version"), 9: ("query", "unsupported"),
                   10: ("unsupported", "unsupported")}


def test_collection_members_and_rejects(spark):
    import json
    good = json.dumps({"results": {"bindings": [{"file": {"type": "uri", "value": "u1"}},
                                                {"file": {"type": "uri", "value": "u1"}}]}})
    two_vars = json.dumps({"results": {"bindings": [{"a": {"value": "u"}, "b": {"value": "v"}}]}})
    numeric = json.dumps({"results": {"bindings": [{"file": {"value": 3}}]}})
    missing = json.dumps({"head": {}})
    r = spark.createDataFrame([(1, "c", good), (2, "c", two_vars), (3, "c", numeric), (4, "c", missing),
                               (5, "c", "{oops")], "result_id bigint, collection_uri string, body string")
    assert rows(res.collection_members(r)) == [(1, "c", 0, "u1"), (1, "c", 1, "u1")]
    assert rows(res.collection_rejects(r), "result_id", "reason") == [
        (2, "bad_binding"), (3, "bad_binding"), (4, "no_bindings"), (5, "invalid_json")]


def test_resolve_bag_union_and_latest_without_fallback(spark):
    t = _targets(spark, [
        (1, 7, 0, "download", "https://h/a/g", False),
        (2, 7, 1, "download", "https://h/a/g/x", True),
        (3, 7, 2, "download", "https://h/a/g/x/2", False),
        (4, 7, 3, "download", "https://h/a/g/x/2/f", False),
        (5, 7, 4, "download", "https://h/a/collections/c", False),
        (6, 7, 5, "download", "https://h/a", False),
        (7, 7, 6, "delete", "https://h/a/g", False),
    ])
    a_edges = spark.createDataFrame([("https://h/a/g", 0, "https://h/a/g/x"), ("https://h/a/g", 1, "https://h/a/g/y")],
                                    "group_uri string, pos int, artifact_uri string")
    v_edges = spark.createDataFrame([("https://h/a/g/x", 0, "https://h/a/g/x/10"),
                                     ("https://h/a/g/x", 1, "https://h/a/g/x/2"),
                                     ("https://h/a/g/y", 0, "https://h/a/g/y/9")],
                                    "artifact_uri string, pos int, version_uri string")
    parts = spark.createDataFrame([("https://h/a/g/x/10", 0, "https://h/a/g/x/10/f"),
                                   ("https://h/a/g/x/2", 0, "https://h/a/g/x/2/f"),
                                   ("https://h/a/g/x/2", 1, "https://h/a/g/x/2/f")],
                                  "version_uri string, pos int, file_uri string")
    members = spark.createDataFrame([(9, "https://h/a/collections/c", 0, "m")],
                                    "result_id bigint, collection_uri string, pos int, file_url string")
    latest = cat.latest_versions(v_edges)
    got = rows(res.resolve_download_targets(t, a_edges, v_edges, latest, parts, members),
               "target_id", "kind", "file_url")
    f2 = "https://h/a/g/x/2/f"
    assert got == sorted_tuples([
        # group, latest: x -> 2 (string order) has two parts, y -> 9 has none
        (1, "group", f2), (1, "group", f2),
        # artifact, all versions
        (2, "artifact", "https://h/a/g/x/10/f"), (2, "artifact", f2), (2, "artifact", f2),
        (3, "version", f2), (3, "version", f2),
        (4, "file", f2),
        (5, "collection", "m"),
    ])
    assert rows(res.unsupported_targets(t), "target_id", "kind") == [(6, "account_unsupported")]


def test_attach_checksums_scoped_to_version(spark):
    resolved = spark.createDataFrame(
        [(1, 0, 1, "file", "http://h/a/g/x/1/f"), (1, 1, 2, "file", "https://h/a/g/x/1/f"),
         (1, 2, 3, "file", "https://h/a/g")],
        "request_id bigint, target_pos int, target_id bigint, kind string, file_url string")
    cmap = spark.createDataFrame([("https://h/a/g/x/1", "https://h/a/g/x/1/f", "c1"),
                                  ("https://h/a/g/x/1", "http://h/a/g/x/1/f", "c0")],
                                 "version_uri string, key string, checksum string")
    got = rows(res.attach_checksums(resolved, cmap), "target_id", "expected_checksum")
    assert got == sorted_tuples([(3, None), (1, "c0"), (2, "c1")])


def test_target_paths_and_collisions(spark):
    resolved = spark.createDataFrame(
        [(1, 0, "https://h/a/g/x/1/f.ttl", [0]), (1, 1, "https://h/a/g/y/1/f.ttl", [0]),
         (1, 2, "https://h/a/g/x/", [0]), (1, 3, "https://h/a", [0])],
        "request_id bigint, target_pos int, file_url string, _order array<bigint>")
    tree = rows(res.target_paths(resolved), "target_pos", "path", "status")
    assert tree == sorted_tuples([(0, "a/g/x/1/f.ttl", "ok"), (1, "a/g/y/1/f.ttl", "ok"),
                                  (2, "a/g/x/latest/", "ok"), (3, None, "no_path")])
    flat = res.target_paths(resolved, "/d")
    assert rows(res.target_collisions(flat)) == [(1, "/d/f.ttl", 2, "https://h/a/g/y/1/f.ttl")]


def test_select_files_top_n(spark):
    parts = spark.createDataFrame(
        [("v", i, f"https://h/a/{i % 3}/{i}", None, f"d{i}", i * 10) for i in range(20)] +
        [("v", 99, "https://h/a/1/zz", None, "d", None)],
        "version_uri string, pos int, file_uri string, node_id string, download_url string, byte_size bigint")
    got = [r.file_uri for r in res.select_files(parts, "https://h/a/1/", 150, 3).collect()]
    assert got == ["https://h/a/1/1", "https://h/a/1/10", "https://h/a/1/13"]


def test_collection_answers_with_faults(spark):
    member = '{"f": {"value": "u"}}'
    bodies = ['{"head": {"a": 1, "a": 2}, "results": {"bindings": [%s]}}' % member, '{"results": {"bindings": [%s]}} x' % member,
              '{"results": {"bindings": [%s]' % member, '{"results": {"bindings": 3}}', '{"results": 3}', "[]",
              '{"results": {"bindings": [{"f": {"value": 3}}]}}', '{"results": {"bindings": [%s, 4]}}' % member, None]
    answers = spark.createDataFrame([(i, "c", b) for i, b in enumerate(bodies)], "result_id bigint, collection_uri string, body string")
    assert rows(res.collection_members(answers)) == [(0, "c", 0, "u")]
    assert rows(res.collection_rejects(answers), "result_id", "reason") == [
        (1, "invalid_json"), (2, "invalid_json"), (3, "no_bindings"), (4, "no_bindings"), (5, "no_bindings"),
        (6, "bad_binding"), (7, "bad_binding"), (8, "invalid_json")]
