"""Files and metadata files read from folders, against Python's own readers."""

import hashlib
import tracemalloc

import pytest
from vellum.sources import folders
from vellum.sources.metadata import entries, read_entries


def test_every_file_has_a_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "TASK_BYTES", 5)
    files = {"a/b/Ünï %20 x.NT": b"1", ".hidden/_part": b"22", "_SUCCESS": b"", "empty.nt": b"", "same.nt": b"1", "a/ü": b"333" * 9}
    for name, content in files.items():
        path = tmp_path / "root" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    (tmp_path / "root/no files/here").mkdir(parents=True)
    expected = {n: (len(c), hashlib.sha256(c).hexdigest()) for n, c in files.items()}
    for root in (str(tmp_path / "root"), f"file://{tmp_path}/root/"):
        found = folders.scan_files(spark, root)
        assert {r["path"]: (r["byte_length"], r["sha256"]) for r in found.collect()} == expected
        assert found.count() == len(files)
    one = folders.read_folder(spark, str(tmp_path / "root/same.nt"), content=True).collect()
    assert [(r["path"], bytes(r["content"])) for r in one] == [("same.nt", b"1")]
    (tmp_path / "bare").mkdir()
    assert folders.scan_files(spark, str(tmp_path / "bare")).count() == 0


def test_files_are_dealt_by_size(monkeypatch):
    monkeypatch.setattr(folders, "TASK_BYTES", 10)
    monkeypatch.setattr(folders, "TASK_FILES", 3)
    listed = [("a", 4), ("b", 6), ("c", 1), ("d", 50), *((str(i), 0) for i in range(4))]
    listed = [(name, size, None) for name, size in listed]
    assert [[f[0] for f in t.listed] for t in folders.deal(listed)] == [["a", "b"], ["c"], ["d"], ["0", "1", "2"], ["3"]]


ITEMS = r'''[ {"url":"u","size" : 12, "checksum":"c", "compression":null}, {"size":"12","url":5},
 {"size":12.0}, {"size":true, "file_format":"nt"}, {"size":null}, {"size":-1e3,"size": [1, {"a":2}] }, 7, "{", [], {}, {"url":"\ud800"} ]'''


def test_values_are_kept_as_written(spark, tmp_path):
    sizes = ["12", r'"12"', "12.0", "true", None, '[1, {"a":2}]', None, None, None, None, None]
    assert [e.get("size") for e in entries(ITEMS.encode())] == sizes
    assert [e.get("url") for e in entries(ITEMS.encode())][:2] == ["u", None]
    bad = {"2": b'{"url": "u"}', "3": b"[1] 2", "4": b"", "5": b"[1,]", "6": b"[NaN]", "7": b"\xff[]", "8": b"[" * 100_000, "x": b"null"}
    for name, content in {"1": ITEMS.encode(), "9": b" [\n] ", "10": b'[{"size":' + b"9" * 5000 + b"}]", **bad}.items():
        (tmp_path / f"{name}.json").write_bytes(content)
    kept, left = read_entries(spark, str(tmp_path))
    assert [(r["entry_pos"], r["size"]) for r in kept.where("release_id = 1").orderBy("entry_pos").collect()] == list(enumerate(sizes))
    assert kept.where("release_id <> 1").count() == 1
    assert {r["path"] for r in left.collect()} == {f"{n}.json" for n in bad}
