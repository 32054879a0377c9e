from rowsets import rows, sorted_tuples

from vellum.operators import versions as vs

PARTS = "version_uri string, pos int, file_uri string, node_id string, download_url string, byte_size bigint, checksum string"
A, B = "a" * 64, "b" * 64


def _part(version, pos, name, checksum=None, url=None, size=None):
    return version, pos, f"{version}/{name}", None, url, size, checksum


def test_changes_between_versions(spark):
    edges = spark.createDataFrame([("x", 0, "x/1"), ("x", 1, "x/2/"), ("x", 2, "x/2"), ("x", 3, "x/3"), ("x", 4, "x/4"), ("x", 5, "x/5")],
                                  "artifact_uri string, pos int, version_uri string")
    bodies = {"x/1": "{}", "x/2": "{}", "x/3": "{", "x/5": "{}"}  # x/3 cannot be read, x/4 never landed
    current = spark.createDataFrame([(u, i, None, b) for i, (u, b) in enumerate(bodies.items())],
                                    "doc_uri string, doc_id bigint, fetched_at timestamp, body string")
    parts = spark.createDataFrame([
        _part("x/1", 0, "same", A), _part("x/1", 1, "gone", A), _part("x/1", 2, "other", A), _part("x/1", 3, "open", A),
        _part("x/2", 0, "same", B), _part("x/2", 1, "same", A.upper()), _part("x/2", 2, "new"), _part("x/2", 3, "other", B),
        _part("x/2", 4, "open")], PARTS)
    assert rows(vs.version_changes(edges, current, parts)) == sorted_tuples([
        ("x", "x/2", "x/1", "gone", "removed"), ("x", "x/2", "x/1", "other", "changed"), ("x", "x/2", "x/1", "new", "added"),
        ("x", "x/2", "x/1", "open", "unknown"),
        *(("x", "x/5", "x/2", name, "removed") for name in ("same", "new", "other", "open"))])


def test_mirror_plan(spark):
    latest = spark.createDataFrame([("x", "x/2"), ("y", "y/1"), ("z", "x/2")], "artifact_uri string, latest_version_uri string")
    parts = spark.createDataFrame([
        _part("x/1", 0, "old", url="old"), _part("x/2", 0, "f", url="shared", size=1), _part("y/1", 1, "f", url="shared", size=5),
        _part("y/1", 2, "f", url="shared"), _part("x/2", 3, "g", size=7), _part("x/2", 4, "h", A, "wrong", 9), _part("x/2", 5, "i", url="kept", size=3)], PARTS)
    blobs = spark.createDataFrame([(1, "old", b"1"), (2, "wrong", b"2"), (3, "kept", b"3"), (4, "kept", b"4"), (5, None, b"5")],
                                  "blob_id bigint, download_url string, content binary")
    assert rows(vs.mirror_plan(latest, parts, blobs)) == sorted_tuples([
        ("old", "not_latest", None, 1, 0), ("shared", "fetch", "y/1", None, None), ("x/2/g", "fetch", "x/2", None, 7),
        ("wrong", "refetch", "x/2", 2, 9), ("kept", "keep", "x/2", 4, 0)])
