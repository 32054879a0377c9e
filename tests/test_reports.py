from collections import defaultdict

from rowsets import rows, sorted_tuples

import model
from vellum.plans import reports as plans

CODECS = ("bz2", "gz", "xz")


def _account(uri):
    p = model._pieces(uri)
    return f"https://{p[0]}/{p[1]}" if len(p) >= 2 else None


def _name_format(name):
    low = name.lower()
    codec = next((c for c in CODECS if low.endswith("." + c)), None)
    stem = name[: name.rfind(".")] if codec else name
    return stem.split(".")[-1].lower(), codec or "none"


def test_inventory_coverage_and_codec_mix(spark, sf001):
    parts = model.parts(sf001)
    ae = model.edges(sf001, "cat:hasArtifact", True)
    ve = model.edges(sf001, "cat:hasVersion", False)
    inv = defaultdict(lambda: [set(), set(), set(), 0, 0])
    for g, _, _ in ae:
        inv[_account(g)][0].add(g)
    for a, _, _ in ve:
        inv[_account(a)][1].add(a)
    cov = defaultdict(lambda: [0, 0, 0, 0])
    mix = defaultdict(lambda: [0, 0])
    for v, _, f, _, _, size, checksum in parts:
        acc = _account(v)
        inv[acc][2].add(v)
        inv[acc][3] += 1
        inv[acc][4] += size or 0
        c = cov[acc]
        c[0] += 1
        if checksum is not None:
            c[1] += 1
            if checksum == checksum.upper() and any(ch.isalpha() for ch in checksum):
                c[2] += 1
        else:
            c[3] += 1
        m = mix[_name_format(f.split("/")[-1])]
        m[0] += 1
        m[1] += size or 0
    want_inv = [(a, len(x[0]), len(x[1]), len(x[2]), x[3], x[4]) for a, x in inv.items()]
    assert rows(plans.catalogue_inventory(spark, sf001)) == sorted_tuples(want_inv)
    assert rows(plans.checksum_coverage(spark, sf001)) == sorted_tuples([(a, *x) for a, x in cov.items()])
    assert rows(plans.codec_mix(spark, sf001)) == sorted_tuples([(*k, *x) for k, x in mix.items()])


def test_size_quantiles_within_rank_error(spark, sf001):
    sizes = defaultdict(list)
    for _, _, f, _, _, size, _ in model.parts(sf001):
        if size is not None:
            sizes[_name_format(f.split("/")[-1])[0]].append(size)
    for r in plans.approx_size_quantiles(spark, sf001).collect():
        values = sorted(sizes[r.format])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_empty_latest_and_dangling(spark, sf001):
    parts = model.parts(sf001)
    ve = model.edges(sf001, "cat:hasVersion", False)
    with_files = {p[0] for p in parts}
    latest, versions = {}, defaultdict(set)
    for a, _, v in ve:
        latest[a] = max(latest.get(a, v), v)
        versions[a].add(v)
    want = [(a, v, len(versions[a] & with_files)) for a, v in latest.items() if v not in with_files]
    assert rows(plans.empty_latest_versions(spark, sf001)) == sorted_tuples(want)
    docs = set(model.current_documents(sf001))
    ae = model.edges(sf001, "cat:hasArtifact", True)
    dangling = {(g, a, "artifact") for g, _, a in ae if a.rstrip("/") not in docs}
    dangling |= {(a, v, "version") for a, _, v in ve if v.rstrip("/") not in docs}
    assert rows(plans.dangling_references(spark, sf001)) == sorted_tuples(dangling)


def test_republished_checksums(spark, sf001):
    docs = model.load(sf001, "jsonld_docs")
    docs = docs[(docs.http_status == 200) & docs.body.notna()]
    seen = defaultdict(set)
    for r in docs.itertuples():
        for v, _, f, _, _, _, checksum in model.doc_parts(r.doc_uri.rstrip("/"), r.body):
            if checksum is not None:
                seen[(v, f)].add(checksum.lower())
    last = {}
    for v, pos, f, _, _, _, checksum in sorted(model.parts(sf001), key=lambda p: p[1]):
        if checksum is not None:
            last[(v, f)] = checksum.lower()
    want = [(v, f, len(s), last.get((v, f))) for (v, f), s in seen.items() if len(s) >= 2]
    got = rows(plans.republished_checksums(spark, sf001))
    assert want, "the tables republish some checksums"
    assert got == sorted_tuples(want)
