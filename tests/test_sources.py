import gzip
import hashlib
import json
import os

from rowsets import rows

from vellum.operators import catalogue as cat
from vellum.operators import files as fl
from vellum.operators import publish as pb
from vellum.sources import files as src

V = "https://cat.example/acc/grp/art/1.0"
SUM = "ab" * 32


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_documents_from_files_flatten_like_landed_rows(spark, tmp_path):
    version_doc = {"@context": {}, "@graph": [
        {"@id": V.rsplit("/", 1)[0], "@type": "Artifact"},
        {"@id": V, "@type": "Version"},
        {"@id": V + "#a.nt", "@type": "Part", "file": V + "/a.nt", "downloadURL": "https://f.example/a.nt",
         "byteSize": 12, "sha256sum": SUM},
        {"@id": V + "#b.nt", "@type": "Part", "file": V + "/b.nt"}]}
    group_doc = {"@id": "https://cat.example/acc/grp", "cat:hasArtifact": [{"@id": V.rsplit("/", 1)[0]}]}
    _write(str(tmp_path / "docs" / "v.jsonld"), json.dumps(version_doc).encode())
    _write(str(tmp_path / "docs" / "sub" / "g.jsonld"), json.dumps(group_doc).encode())
    _write(str(tmp_path / "docs" / "broken.jsonld"), b'{"@id": "https://cat.example/acc/x", ')  # made-up truncated text
    docs = src.read_documents(spark, str(tmp_path / "docs"))
    assert sorted(r.doc_uri or "" for r in docs.collect()) == ["", "https://cat.example/acc/grp", V]
    current = cat.current_documents(docs)
    assert rows(cat.catalogue_parts(current), "version_uri", "pos", "file_uri", "byte_size", "checksum") == [
        (V, 2, V + "/a.nt", 12, SUM), (V, 3, V + "/b.nt", None, None)]
    assert rows(cat.artifact_edges(current), "group_uri", "artifact_uri") == [
        ("https://cat.example/acc/grp", V.rsplit("/", 1)[0])]


def test_landed_files(spark, tmp_path):
    root = tmp_path / "tree"
    packed = gzip.compress(b"<a> <b> <c> .\n")
    _write(str(root / "acc" / "grp" / "a.nt.gz"), packed)
    _write(str(root / "acc" / "b.nt"), b"x")
    _write(str(root / "acc" / "empty.nt"), b"")
    landed = src.landed_files(spark, str(root))
    stats = {r.local_path: (r.sha256, r.byte_length) for r in landed.join(fl.file_stats(landed), "blob_id").collect()}
    assert stats == {name: (hashlib.sha256(data).hexdigest(), len(data))
                     for name, data in (("acc/b.nt", b"x"), ("acc/grp/a.nt.gz", packed), ("acc/empty.nt", b""))}


def test_metadata_files_validate(spark, tmp_path):
    entries = [{"checksum": SUM, "size": 12, "url": "https://f.example/a.nt"},
               {"checksum": SUM, "size": "12", "url": "https://f.example/b.nt"},
               {"checksum": SUM, "size": 12.0, "url": "https://f.example/c.nt"}]
    _write(str(tmp_path / "meta" / "m.json"), json.dumps(entries).encode())
    subs = src.read_metadata(spark, str(tmp_path / "meta"), version_id=V)
    got = sorted((r.entry_pos, r.reason) for r in pb.validate_metadata(subs).collect())
    assert got == [(0, None), (1, "bad_size"), (2, "bad_size")]
