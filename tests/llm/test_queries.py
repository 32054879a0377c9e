"""The queries of the text tables against plain Python, on made-up tables."""

import os
import random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from vellum.llm import language, queries

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(str(folder), f"{name}.parquet"))


def test_token_counts_are_kept_between_runs(spark, tmp_path):
    own = Tokenizer.from_file(BYTES)
    texts = [None, "", "a b", "word " * 1024, "word " * 1030]
    table(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string")
    cache = str(tmp_path / "cache")
    spark.conf.set("spark.vellum.tokenCache", cache)
    try:
        runs = [queries.document_tokens(spark, str(tmp_path)).collect() for _ in range(2)]
    finally:
        spark.conf.unset("spark.vellum.tokenCache")
    for rows in runs:
        counts = {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
        assert {r["doc_id"]: (r["n_tokens"], r["over_limit"]) for r in rows} == {i: (n, n > 1024) for i, n in counts.items()}
    assert spark.read.parquet(cache).count() == 4  # the second run found every text


def test_held_out_documents_teach_nothing(spark, tmp_path):
    rows = [(i, "the cat and the hat " * 5, "en") for i in range(40)] + [(i, "ein hut und eine katze " * 5, "de") for i in range(40, 80)]
    rows = [(i, text, "xx" if crc32(str(i).encode()) % 3 == 1 else lang) for i, text, lang in rows] + [(99, "123", "en")]
    table(spark, tmp_path, "documents", rows, "doc_id long, text string, lang string")
    found = queries.document_languages(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {i: crc32(str(i).encode()) % 3 == 1 for i, *_ in rows}
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: "en" if i < 40 else "de" for i in range(80)} | {99: "und"}


def judged(url):
    """The verdict of the longest rule for a URL, trying each."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h), len(p), h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, None)))


def test_url_rules(spark, tmp_path):
    draw = random.Random(3)
    hosts = ["example.com", "www.example.com", "a.www.Example.com", "com", "x.net", "net", "notexample.com", "example.org", "example.com.net"]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(['', '/', '/en', '/en/', '/en/a', '/es/?/en/', '/fr/#x', '?/en/', '#/es/', '/EN/'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "http:///en/"]
    table(spark, tmp_path, "pages", list(enumerate(urls)), "page_id long, url string")
    found = queries.page_verdicts(spark, str(tmp_path)).collect()
    for r in found:
        host, path, rule, verdict = judged(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), urls[r["page_id"]]
        assert verdict is None or r["verdict"] == verdict
    assert len(found) == len(urls)


def test_many_letters_fit_in_memory():
    draw = random.Random(5)
    samples = {f"l{k}": "".join(chr(0x4E00 + 3000 * k % 20_000 + draw.randrange(3000)) for _ in range(20_000)) for k in range(10)}
    parser = language.Parser(samples)
    assert parser.table.keys.nbytes + parser.table.targets.nbytes + parser.start.nbytes < 100e6
    assert parser.predict([samples["l3"][500:900]])[0] == ["l3"]
    assert parser.phrases([parser.read(samples["l3"][500:900])])[0][3] == 1


def test_strange_texts_take_more_bits():
    samples = {"x": " ".join(f"the {w} sat on a mat" for w in ("cat", "dog", "hat") * 200), "y": "ein hut und eine katze " * 200}
    usual = language.usual_bits(samples)
    _, _, bits = language.Parser(samples).predict(["the dog sat " * 20, "qxj zzk wvf " * 20, "a"])
    assert bits[0] <= usual < bits[1] and bits[2] == 0
    assert np.isfinite(usual) and language.usual_bits({}) == 0
