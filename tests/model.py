"""Plain-Python statement of the catalogue rules, row by row, for comparing with the jobs.

It reads the landed Parquet tables with pandas and applies each rule literally; it
shares no code with the library.
"""

from __future__ import annotations

import json
import os
import re

import pandas as pd

HEX64 = re.compile(r"[0-9a-fA-F]{64}")
KEYS = ("checksum", "sha256sum", "sha256", "cat:checksum")


class DuplicateKey(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey()
    return dict(pairs)


def load(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def current_documents(folder):
    docs = load(folder, "jsonld_docs")
    docs = docs[(docs.http_status == 200) & docs.body.notna()].copy()
    docs["doc_uri"] = docs.doc_uri.str.rstrip("/")
    best = {}
    for r in docs.itertuples():
        k = (r.fetched_at, r.doc_id)
        if r.doc_uri not in best or k > best[r.doc_uri][0]:
            best[r.doc_uri] = (k, r)
    return {uri: v[1] for uri, v in best.items()}


def parse(body):
    """(value, reason)."""
    try:
        v = json.loads(body, object_pairs_hook=_no_dups)
    except DuplicateKey:
        return None, "duplicate_key"
    except ValueError:
        return None, "invalid_json"
    if isinstance(v, dict):
        if "@graph" in v and not isinstance(v["@graph"], list):
            return None, "not_a_graph"
        return v, None
    if isinstance(v, list):
        return v, None
    return None, "not_a_graph"


def items(v):
    if isinstance(v, dict):
        return v.get("@graph", [])
    return v


def strings(value):
    """All texts in a JSON value, those under @value before their neighbours."""
    inner = value if isinstance(value, list) else []
    if isinstance(value, dict):
        inner = [value[k] for k in sorted(value, key=lambda k: k != "@value")]
    yield from [value] if isinstance(value, str) else (t for v in inner for t in strings(v))


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def doc_parts(uri, body):
    """Part rows of one document text (nothing for a reject)."""
    v, reason = parse(body)
    if reason:
        return []
    out = []
    for pos, node in enumerate(items(v)):
        if not isinstance(node, dict):
            continue
        if node.get("@type") != "Part" or not isinstance(node.get("file"), str):
            continue
        checksum = next((t.strip() for k in KEYS if k in node for t in strings(node[k]) if HEX64.fullmatch(t.strip())), None)
        s = lambda k: node.get(k) if isinstance(node.get(k), str) else None
        out.append((uri, pos, node["file"], s("@id"), s("downloadURL"),
                    node["byteSize"] if is_int(node.get("byteSize")) else None, checksum))
    return out


def parts(folder):
    out = []
    for uri, r in current_documents(folder).items():
        out.extend(doc_parts(uri, r.body))
    return out


def rejects(folder):
    out = []
    for uri, r in current_documents(folder).items():
        _, reason = parse(r.body)
        if reason:
            out.append((uri, r.doc_id, reason))
    return out


def _pieces(uri):
    u = uri
    if u.startswith("https://"):
        u = u[len("https://"):]
    if u.startswith("http://"):
        u = u[len("http://"):]
    return u.strip("/").split("/")


def edges(folder, key, artifacts):
    out = []
    for uri, r in current_documents(folder).items():
        v, reason = parse(r.body)
        if reason:
            continue
        holders = []
        if isinstance(v, dict) and key in v:
            holders.append(v[key])
        for node in items(v):
            if isinstance(node, dict) and key in node:
                holders.append(node[key])
        rows = []
        bad = False
        for value in holders:
            if isinstance(value, dict):
                value = [value]
            if not isinstance(value, list):
                bad = True
                continue
            for pos, item in enumerate(value):
                if not isinstance(item, dict) or not isinstance(item.get("@id"), str):
                    continue
                if artifacts and (item["@id"] == "" or len(_pieces(item["@id"])) > 4):
                    continue
                rows.append((uri, pos, item["@id"]))
        if artifacts and bad:
            continue
        out.extend(rows)
    return out
