import datetime as dt
import json
import os
from collections import defaultdict

from rowsets import rows, sorted_tuples

import model
from vellum.operators import resolve as res
from vellum.plans import catalogue, files, publish

T0 = dt.datetime(2025, 1, 1)
TARGETS = ("target_id bigint, request_id bigint, pos int, verb string, target string, all_versions boolean, "
           "requested_at timestamp")
CMAP = "version_uri string, key string, checksum string"


def test_graph_nodes_match_model(spark, sf001):
    want = []
    for uri, r in model.current_documents(sf001).items():
        v, reason = model.parse(r.body)
        if reason:
            continue
        for pos, node in enumerate(model.items(v)):
            is_obj = isinstance(node, dict)
            s = (lambda k: node.get(k) if is_obj and isinstance(node.get(k), str) else None)
            want.append((uri, pos, s("@id"), s("@type")))
    got = rows(catalogue.graph_nodes(spark, sf001), "doc_uri", "pos", "node_id", "node_type")
    assert got == sorted_tuples(want)


def test_attach_checksum_single_and_versions_to_read(spark):
    v = "https://cat.example/acc/grp/art/1.0"
    targets = spark.createDataFrame([
        (1, 1, 0, "download", v + "/a.nt", False, T0),                       # exact key
        (2, 1, 1, "download", "http://cat.example/acc/grp/art/1.0/b.nt", False, T0),  # found in https form
        (3, 1, 2, "download", v + "/c.nt", False, T0),                       # no checksum declared
        (4, 1, 3, "download", v, False, T0),                                 # a version, not a file
        (5, 1, 4, "delete", v + "/a.nt", False, T0)], TARGETS)
    cmap = spark.createDataFrame([(v, v + "/a.nt", "aa" * 32), (v, v + "/b.nt", "bb" * 32)], CMAP)
    got = {r.target_id: r.expected_checksum for r in res.attach_checksum_single(targets, cmap).collect()}
    assert got == {1: "aa" * 32, 2: "bb" * 32, 3: None}
    resolved = spark.createDataFrame(
        [(v + "/a.nt",), ("http://cat.example/acc/grp/art/1.0/b.nt",), (v + "/a.nt",), ("https://cat.example/acc",)],
        "file_url string")
    assert rows(res.versions_to_read(resolved)) == [(v,)]


def test_publish_local_files_structure(spark, sf001, tmp_path):
    blobs = model.load(sf001, "file_blobs")
    differs = {r.blob_id for r in files.validate_checksums(spark, sf001).collect() if r.status == "mismatch"}
    per_version = defaultdict(set)
    for p in blobs.local_path[~blobs.blob_id.isin(differs)]:
        pieces = p.split("/")
        if len(pieces) >= 5:
            per_version["/".join(pieces[:4])].add(p)
    got = publish.publish_local_files(spark, sf001, str(tmp_path / "remote")).collect()
    assert {r.version_key for r in got} == set(per_version)
    for r in got:
        doc = json.loads(r.document)
        version = [n for n in doc["@graph"] if "Version" in (n.get("@type") or [])][0]
        parts = version["distribution"]
        assert r.files == len(parts) == len(per_version[r.version_key])
        assert r.account == r.version_key.split("/")[0]
    placed = [os.path.relpath(os.path.join(d, f), tmp_path / "remote") for d, _, fs in os.walk(tmp_path / "remote")
              for f in fs if not f.startswith(".")]
    assert placed


def test_require_and_duplicate_variants(spark):
    from vellum.operators import publish as pb
    dists = [(1, 0, "https://f.example/1a.nt|a=1"), (1, 1, "https://f.example/1b.nt|a=2"),
             (2, 0, "https://f.example/2a.nt|a=1"), (2, 1, "https://f.example/2b.nt"),
             (3, 0, "https://f.example/3a.nt"),
             (4, 0, "https://f.example/4a.nt|a=1_b=2"), (4, 1, "https://f.example/4b.nt|b=2_a=1"),
             (6, 0, "https://f.example/6a.nt|a=1"), (6, 1, "https://f.example/6b.nt|a")]  # 6b does not parse
    d = spark.createDataFrame([(i, r, s, t) for i, (r, s, t) in enumerate(dists)],
                              "dist_id bigint, release_id bigint, seq int, dist string")
    parsed = pb.parse_distributions(d)
    assert rows(pb.require_variants(parsed)) == [(1, 2, False), (2, 2, True), (3, 1, False), (4, 2, False),
                                                 (6, 1, False)]
    assert rows(pb.duplicate_variants(parsed)) == [(4, "a=1_b=2", 2)]


def test_fill_file_stats(spark):
    import hashlib

    from vellum.operators import publish as pb
    sha = "cd" * 32
    dist_rows = spark.createDataFrame([(1, "https://f.example/a", sha, 5), (2, "https://f.example/b", None, 3),
                                       (3, "https://f.example/c", sha, None)],
                                      "dist_id bigint, url string, sha256 string, length bigint")
    blobs = spark.createDataFrame([(10, "https://f.example/b", "p/b", bytearray(b"old"), T0),
                                   (11, "https://f.example/b", "p/b", bytearray(b"newer"), T0)],
                                  "blob_id bigint, download_url string, local_path string, content binary, "
                                  "modified_at timestamp")
    got = rows(pb.fill_file_stats(dist_rows, blobs), "dist_id", "sha256", "length", "source")
    assert got == [(1, sha, 5, "declared"), (2, hashlib.sha256(b"newer").hexdigest(), 5, "scanned"),
                   (3, None, None, "missing")]


def test_expansions(spark):
    h = "https://cat.example"
    g, a1, a2 = f"{h}/acc/grp", f"{h}/acc/grp/art1", f"{h}/acc/grp/art2"
    targets = spark.createDataFrame([
        (1, 1, 0, "download", g + "/", False, T0),             # a group, trailing slash
        (2, 1, 1, "download", "http://cat.example/acc/grp/art1", True, T0),   # all versions, http form
        (3, 1, 2, "download", a1, False, T0),                  # latest only
        (4, 1, 3, "download", a2, False, T0),                  # artifact without versions
        (5, 1, 4, "download", f"{h}/acc/collections/c1", False, T0),
        (6, 1, 5, "download", f"{h}/acc/collections/none", False, T0)], TARGETS)
    kinded = res.download_targets(targets)
    artifact_edges = spark.createDataFrame([(g, 0, a1), (g, 1, a2), (g, 2, a1)],
                                           "group_uri string, pos int, artifact_uri string")
    version_edges = spark.createDataFrame([(a1, 0, a1 + "/1.9"), (a1, 1, a1 + "/1.10"), (a1, 2, a1 + "/1.9")],
                                          "artifact_uri string, pos int, version_uri string")
    latest = spark.createDataFrame([(a1, a1 + "/1.9")], "artifact_uri string, latest_version_uri string")
    assert rows(res.expand_groups(kinded, artifact_edges)) == [(1, 0, a1), (1, 1, a2), (1, 2, a1)]
    assert rows(res.expand_artifacts(kinded, version_edges, latest)) == sorted_tuples(
        [(2, 0, a1 + "/1.9"), (2, 1, a1 + "/1.10"), (2, 2, a1 + "/1.9"), (3, 0, a1 + "/1.9")])
    parts = spark.createDataFrame([(a1 + "/1.9", 0, a1 + "/1.9/x.nt"), (a1 + "/1.9", 1, a1 + "/1.9/x.nt")],
                                  "version_uri string, pos int, file_uri string")
    versions = spark.createDataFrame([(7, a1 + "/1.9"), (8, a1 + "/1.10")], "target_id bigint, version_uri string")
    assert rows(res.expand_versions(versions, parts)) == [
        (7, a1 + "/1.9", 0, a1 + "/1.9/x.nt"), (7, a1 + "/1.9", 1, a1 + "/1.9/x.nt")]
    members = spark.createDataFrame([(9, f"{h}/acc/collections/c1", 0, "https://f.example/m.nt")],
                                    "result_id bigint, collection_uri string, pos int, file_url string")
    assert rows(res.expand_collections(kinded, members)) == [(5, 9, 0, "https://f.example/m.nt")]


def test_publish_summary_matches_model(spark, sf001):
    import re

    from vellum.operators import publish as pb
    from vellum.sources.tables import read_table
    releases = read_table(spark, sf001, "releases")
    parsed = pb.parse_distributions(read_table(spark, sf001, "distributions"))
    validated = pb.validate_metadata(releases)
    accepted = defaultdict(list)
    for r in parsed.where("reason is null").select("release_id", "variants").collect():
        accepted[r.release_id].append(r.variants or {})
    valid_entries = defaultdict(int)
    for r in validated.where("reason is null").select("release_id").collect():
        valid_entries[r.release_id] += 1
    kept = {}
    for r in model.load(sf001, "releases").itertuples():
        vid = re.sub(r"^/+|/+$", "", r.version_id)
        if vid.count("/") < 4:
            continue
        key = (r.submitted_at, r.release_id)
        if vid not in kept or key > kept[vid][0]:
            kept[vid] = (key, r)
    want = []
    for vid, (_, r) in kept.items():
        files = accepted.get(r.release_id, [])
        if len(files) > 1 and any(len(v) == 0 for v in files):
            continue
        n = valid_entries.get(r.release_id, 0) if r.mode == "metadata" else len(files)
        want.append((vid, r.mode, n))
    assert rows(pb.publish_summary(releases, parsed, validated)) == sorted_tuples(want)
