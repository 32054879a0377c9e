import bz2
import datetime as dt
import gzip
import hashlib
import lzma
import os
from urllib.parse import quote

import pytest
from rowsets import rows, sorted_tuples

from vellum.operators import files as fl

B_SCHEMA = "blob_id bigint, download_url string, local_path string, content binary, modified_at timestamp"
T0 = dt.datetime(2025, 1, 1)


def _blobs(spark, data):
    return spark.createDataFrame([(i, u, p, bytearray(c), t or T0) for i, u, p, c, t in data], B_SCHEMA)


def test_detect_compression_by_suffix(spark):
    names = ["birds.nt.xz", "rivers.GZ", "2024/lakes.csv.Bz2", "lakes.gz.csv", "gz", ".xz", "towns.bz2 "]
    b = _blobs(spark, [(i, "u", f"acc/{n}", b"", None) for i, n in enumerate(names)])
    got = {r.name: r.codec for r in fl.detect_compression(b).collect()}
    assert got == {"birds.nt.xz": "xz", "rivers.GZ": "gz", "lakes.csv.Bz2": "bz2", "lakes.gz.csv": None, "gz": None,
                   ".xz": "xz", "towns.bz2 ": None}


def test_conversion_plan_and_new_names(spark):
    names = ["birds.nt.xz", "Rivers.CSV.Gz", "lakes.gz.bz2", "towns.csv"]
    b = _blobs(spark, [(i, "u", f"d/{n}", b"", None) for i, n in enumerate(names)])

    def plan(*codecs):
        converted = {r.blob_id: r.new_name for r in fl.converted_names(b, *codecs).collect()} if codecs[0] else {}
        return [(r.source, converted.get(r.blob_id)) for r in fl.conversion_plan(b, *codecs).orderBy("blob_id").collect()]

    stays = (None, None)
    assert plan("BZ2") == [("xz", "birds.nt.bz2"), ("gz", "Rivers.CSV.bz2"), stays, stays]
    assert plan("xz", "bz2") == [stays, stays, ("bz2", "lakes.gz.xz"), stays]
    assert plan(None) == [stays] * 4


def test_no_file_is_written_outside_the_root(spark, tmp_path):
    b = _blobs(spark, [(1, "u", "../out.nt", b"x", None), (2, "u", "a/..b", b"y", None), (3, "u", "a/../../up.nt.xz", lzma.compress(b"z"), None)])
    assert rows(fl.place_files(b, str(tmp_path / "root")), "blob_id", "status") == [(1, "outside"), (2, "written"), (3, "outside")]
    left = fl.recompress_files(b, spark.createDataFrame([], "blob_id long, status string"), "gz", None, str(tmp_path / "tree" / "files"))
    assert rows(left, "blob_id", "status") == [(1, "unchanged"), (2, "unchanged"), (3, "failed")]
    assert {p.name for p in tmp_path.iterdir()} == {"root", "tree"} and [p.name for p in (tmp_path / "tree").iterdir()] == ["files"]


def test_unknown_codec_rejected_before_work(spark):
    b = _blobs(spark, [(1, "u", "f.gz", b"", None)])
    with pytest.raises(ValueError):
        fl.conversion_plan(b, "rar")
    with pytest.raises(ValueError):
        fl.conversion_plan(b, "gz", "zip")


def test_recompress_round_trips_and_corrupt_input(spark, tmp_path):
    text = b"<s> <p> \"caf\xc3\xa9\" .\n" * 100
    data = [
        (1, "u1", "a/g/x/1/f.nt.bz2", bz2.compress(text), None),
        (2, "u2", "a/g/x/1/g.nt.gz", gzip.compress(text), None),
        (3, "u3", "a/g/x/1/h.nt.xz", lzma.compress(text), None),
        (4, "u4", "a/g/x/1/bad.nt.bz2", text, None),   # plain bytes under a compressed name
        (5, "u5", "a/g/x/1/plain.nt", text, None),
        (6, "u6", "a/g/x/1/skip.nt.gz", gzip.compress(text), None),
    ]
    b = _blobs(spark, data)
    validation = spark.createDataFrame([(6, "mismatch")], "blob_id bigint, status string")
    root = str(tmp_path / "files")
    out = {r.blob_id: r for r in fl.recompress_files(b, validation, "xz", None, root).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    digest = hashlib.sha256(text).hexdigest()
    assert out[1].status == "converted" and out[1].new_name == "f.nt.xz" and out[1].decoded_sha256 == digest
    assert out[2].status == "converted" and out[2].decoded_length == len(text)
    assert out[3].status == "unchanged" and out[3].decoded_sha256 == hashlib.sha256(lzma.compress(text)).hexdigest()
    assert out[4].status == "failed" and out[4].new_name is None and out[4].decoded_sha256 is None
    assert out[5].status == "unchanged"
    folder = os.path.join(root, "a/g/x/1")
    names = sorted(n for n in os.listdir(folder) if not n.startswith("."))
    assert names == ["bad.nt.bz2", "f.nt.xz", "g.nt.xz", "h.nt.xz", "plain.nt"]
    with open(os.path.join(folder, "g.nt.xz"), "rb") as fh:
        assert lzma.decompress(fh.read()) == text


def test_place_files_last_modified_survives(spark, tmp_path):
    later = T0 + dt.timedelta(days=1)
    b = _blobs(spark, [(1, "u", "a/f", b"old", T0), (2, "u", "a/f", b"new", later), (3, "u", "a/g", b"g", T0)])
    root = str(tmp_path)
    got = rows(fl.place_files(b, root), "blob_id", "status", "bytes")
    assert got == [(1, "overwritten", 3), (2, "written", 3), (3, "written", 1)]
    with open(os.path.join(root, "a/f"), "rb") as fh:
        assert fh.read() == b"new"


def test_public_urls_equal_path_quoting(spark):
    paths = ["acc/grp/a b/é~*(x)+%.ttl", "/lead/slash", "plain/file_name-1.2.nt"]
    b = _blobs(spark, [(i, "u", p, b"", None) for i, p in enumerate(paths)])
    got = {r.blob_id: r.public_url for r in fl.public_urls(b, "https://h/dav/", "/remote").collect()}
    want = {i: "https://h/dav/" + quote(("/remote/" + p).lstrip("/"), safe="/") for i, p in enumerate(paths)}
    assert got == want


def test_validate_and_duplicates(spark):
    h = hashlib.sha256(b"x").hexdigest()
    b = _blobs(spark, [(1, "u1", "a", b"x", None), (2, "u2", "b", b"x", None), (3, "u3", "c", b"y", None),
                       (4, "u4", "d", b"", None)])
    parts = spark.createDataFrame(
        [("v1", 0, "u1", h.upper()), ("v1", 1, "u3", h), ("v0", 5, "u3", None), ("v2", 0, "u2", "f" * 64),
         ("v1", 9, "u2", h)],
        "version_uri string, pos int, download_url string, checksum string")
    got = rows(fl.validate_checksums(b, parts), "blob_id", "status")
    assert got == [(1, "ok"), (2, "mismatch"), (3, "mismatch"), (4, "no_expected")]
    dup = fl.duplicate_file_content(b).collect()
    assert [(r.sha256, r.urls, r.blobs, r.bytes) for r in dup] == [(h, 2, 2, 1)]
    stats = {r.blob_id: (r.sha256, r.byte_length) for r in fl.file_stats(b).collect()}
    assert stats[4] == (hashlib.sha256(b"").hexdigest(), 0)


def test_recompression_keeps_every_content(spark, tmp_path):
    """Siblings in other codecs, a file that already has the new name, and two files with one path."""
    made = [(1, "d/f.nt.bz2", bz2.compress(b"one"), 1), (2, "d/f.nt.xz", lzma.compress(b"two"), 1),
            (3, "d/f.nt.gz", gzip.compress(b"three"), 1), (4, "d/g.nt.xz", lzma.compress(b"old"), 1),
            (5, "d/g.nt.xz", lzma.compress(b"new"), 2)]
    blobs = spark.createDataFrame(made, "blob_id long, local_path string, content binary, modified_at int").selectExpr(
        "blob_id", "concat('https://h/', local_path) AS download_url", "local_path", "content", "timestamp_seconds(modified_at) AS modified_at")
    root = str(tmp_path / "tree")
    found = fl.recompress_files(blobs, spark.createDataFrame([], "blob_id long, status string"), "gz", None, root).collect()
    assert {r.blob_id: (r.status, r.new_name) for r in found} == {
        1: ("converted", "f.nt.gz"), 2: ("converted", "f.nt.gz"), 3: ("unchanged", None), 4: ("converted", "g.nt.gz"), 5: ("converted", "g.nt.gz")}
    left = [p for p in (tmp_path / "tree" / "d").rglob("*") if p.is_file() and not p.name.startswith(".")]
    assert sorted(gzip.decompress(p.read_bytes()) for p in left) == [b"new", b"old", b"one", b"three", b"two"]
    assert gzip.decompress((tmp_path / "tree" / "d" / "g.nt.gz").read_bytes()) == b"new"
