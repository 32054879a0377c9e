"""JSON-LD helpers over Spark's VARIANT type, and the declared-checksum search.

Documents are parsed once with ``try_parse_json``; invalid text and objects with a
repeated key both parse to NULL. ``from_json`` still accepts repeated keys, so the
two together tell the reasons apart. VARIANT keeps JSON types exactly (``12`` is an
integer, ``12.0`` is not) but sorts object keys, so the one rule that depends on key
order in the original text (the checksum search when several hashes compete) reads the
original text instead.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Keys of a Part node that may declare its SHA-256, searched in this order.
CHECKSUM_KEYS = ("checksum", "sha256sum", "sha256", "cat:checksum")

# White space as Python's str.strip() removes it (str.isspace()).
PY_SPACE = r"\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The same white space as it may appear escaped inside JSON text.
_JSON_SPACE_ESCAPE = (r"\\[ntrf]|\\u00(?:0[9a-dA-D]|1[c-fC-F]|20|85|[aA]0)"
                      r"|\\u(?:1680|200[0-9aA]|202[89fF]|205[fF]|3000)")
_PAD = rf"(?:[{PY_SPACE}]|{_JSON_SPACE_ESCAPE})*"
# A whole JSON string value (not an object key) holding a padded 64-digit hex hash.
HASH_VALUE_IN_JSON = rf'(?:^|[\[:,])"{_PAD}([0-9a-fA-F]{{64}}){_PAD}"(?!:)'
HASH_TEXT = rf"^[{PY_SPACE}]*([0-9a-fA-F]{{64}})[{PY_SPACE}]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path(key: str) -> str:
    """JSON path selecting one object key, quoted so ``@`` and ``:`` are safe."""
    return '$["' + key.replace('"', '\\"') + '"]'


# White space as Java regular expressions read ``\s``: the blanks around a JSON text.
BLANKS = " \t\n\x0b\f\r"


def first_char(body) -> Column:
    """First non-blank character of a text: for valid JSON ``{`` is an object, ``[`` an array."""
    return F.left(F.ltrim(_col(body), F.lit(BLANKS)), F.lit(1))


#: Options that hold Spark's JSON reader to the JSON standard.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(body) -> Column:
    """False when anything but blanks follows the first JSON value of a text, or there is none.

    Spark's JSON functions stop at the end of the first value. So the text is read as the
    value of one field, before another field named by the text's own hash: only a text of
    exactly one value leaves these two fields.
    """
    text = _col(body)
    end = F.xxhash64(text).cast("string")
    keys = F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit(',"'), end, F.lit('":0}')))
    return F.coalesce(keys == F.array(F.lit(""), end), F.lit(False))


def parse(body) -> Column:
    """Parse JSON text to VARIANT; NULL for invalid text or a repeated key at any level.

    Text after the first complete value makes the whole text invalid.
    """
    return F.when(is_one_value(body), F.try_parse_json(_col(body)))


def is_wellformed(body) -> Column:
    """True when the text is one JSON value, repeated keys allowed."""
    held = F.from_json(F.concat(F.lit('{"value":'), _col(body), F.lit("}")), "value string", STRICT)
    return is_one_value(body) & (held["value"].isNotNull() | (F.trim(_col(body)) == "null"))


def vtype(v) -> Column:
    """Type name of a VARIANT value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``, ...).

    It describes the whole value, so it costs as much as the value is large; use it on
    scalars, and :func:`is_object` / :func:`as_array` on containers.
    """
    return F.schema_of_variant(_col(v))


def is_object(v) -> Column:
    """True when the VARIANT value is a JSON object (a constant-time test)."""
    return F.try_variant_get(_col(v), "$", "struct<>").isNotNull()


def as_array(v, json_path: str = "$") -> Column:
    """The JSON array at ``json_path`` as ``ARRAY<VARIANT>``; NULL when it is no array."""
    return F.try_variant_get(_col(v), json_path, "array<variant>")


def field(v, key: str) -> Column:
    """The VARIANT value under an object key; SQL NULL when absent or not an object."""
    return F.try_variant_get(_col(v), path(key), "variant")


def string_field(v, key: str) -> Column:
    """An object key's value when it is a JSON string, else NULL."""
    sub = field(v, key)
    return F.when(vtype(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def integer_field(v, key: str) -> Column:
    """An object key's value when it is a JSON integer that fits BIGINT, else NULL."""
    sub = field(v, key)
    return F.when(vtype(sub).isin(*INTEGER_TYPES), F.try_variant_get(sub, "$", "bigint"))


def as_items(v) -> Column:
    """A JSON array as ``ARRAY<VARIANT>``; a single object as a one-item array; else NULL."""
    return F.coalesce(as_array(v), F.when(is_object(v), F.array(_col(v))))


def graph_items(v) -> Column:
    """The graph items of a parsed document: an object's ``@graph`` array, or a top-level
    array itself. NULL (no items) for anything else."""
    return F.coalesce(as_array(v), as_array(v, path("@graph")))


# ---------------------------------------------------------------------------------------
# Declared checksum of a node
# ---------------------------------------------------------------------------------------

def with_checksum(df: DataFrame, node: str, when: Column | None = None) -> DataFrame:
    """Add ``checksum`` and ``needs_walk`` for the Part node in column ``node`` (VARIANT).

    The first key (``CHECKSUM_KEYS`` order) with at least one hash hit decides. With one
    hit the answer is that hit whatever the search order. With several hits the answer
    depends on key order in the original text, which VARIANT does not keep: the row is
    flagged ``needs_walk`` and :func:`walk_checksum` settles it from the original text.

    Built as a few narrow projections (each key's value, then its hits, then the pick)
    so every sub-expression is computed once and the stage stays within code generation
    limits. ``when`` restricts the search to some rows (others get NULL).
    """
    keys = list(enumerate(CHECKSUM_KEYS))
    cond = when if when is not None else F.lit(True)
    df = df.select("*", *[F.when(cond, field(node, key)).alias(f"_cv{i}") for i, key in keys])
    df = df.select("*", *[vtype(f"_cv{i}").alias(f"_ct{i}") for i, _ in keys])
    df = df.select("*", *[
        F.regexp_extract(F.when(F.col(f"_ct{i}") == "STRING", F.try_variant_get(f"_cv{i}", "$", "string")),
                         HASH_TEXT, 1).alias(f"_cs{i}") for i, _ in keys], *[
        F.when(F.col(f"_ct{i}").startswith("OBJECT") | F.col(f"_ct{i}").startswith("ARRAY"),
               F.regexp_extract_all(F.to_json(f"_cv{i}"), F.lit(HASH_VALUE_IN_JSON), 1)).alias(f"_ch{i}")
        for i, _ in keys])
    df = df.select("*", *[F.coalesce(F.when(F.col(f"_cs{i}") != "", 1), F.size(f"_ch{i}"), F.lit(0))
                          .alias(f"_cn{i}") for i, _ in keys])
    checksum = F.lit(None).cast("string")
    walk = F.lit(False)
    for i, _ in reversed(keys):
        one = F.when(F.col(f"_cs{i}") != "", F.col(f"_cs{i}")).otherwise(F.get(f"_ch{i}", 0))
        checksum = F.when(F.col(f"_cn{i}") == 1, one).when(F.col(f"_cn{i}") > 1, F.lit(None)).otherwise(checksum)
        walk = F.when(F.col(f"_cn{i}") == 1, F.lit(False)).when(F.col(f"_cn{i}") > 1, F.lit(True)).otherwise(walk)
    helpers = [f"_c{k}{i}" for i, _ in keys for k in "vtshn"]
    return df.select("*", checksum.alias("checksum"), walk.alias("needs_walk")).drop(*helpers)


_HEX64 = re.compile(r"[0-9a-fA-F]{64}")


class _Hashes(dict):
    """What is left of a parsed JSON object: the hash found under each of its keys, in text order."""


def _hash_of(value) -> str | None:
    """The hash that a parsed value stands for; ``@value`` speaks for an object that has one."""
    if isinstance(value, str):
        return value.strip() if _HEX64.fullmatch(value.strip()) else None
    if isinstance(value, _Hashes):
        return value.get("@value", next(iter(value.values()), None))
    return next(filter(None, map(_hash_of, value)), None) if isinstance(value, list) else None


def _keep_hashes(pairs) -> _Hashes:
    return _Hashes((key, found) for key, value in pairs if (found := _hash_of(value)))


def node_checksum(text: str) -> str | None:
    """The declared checksum of a node's JSON text: that of the first of ``CHECKSUM_KEYS`` with one.

    The decoder reduces each object to its hashes as soon as it is read.
    """
    node = json.loads(text, object_pairs_hook=_keep_hashes)
    return next((node[key] for key in CHECKSUM_KEYS if key in node), None) if isinstance(node, _Hashes) else None


#: Bytes of text from which a document may be too large for one VARIANT (128 MiB).
LARGE = 16 << 20


def parse_large(body, top_keys: tuple[str, ...]) -> Column:
    """A well-formed document read one graph item at a time: struct of ``doc``, ``graph`` and ``reason``.

    ``doc`` holds only the top-level object's ``top_keys``. The reason is NULL if the document is
    accepted. Repeated keys are looked for in graph items, ``top_keys``, the context and the top level.
    """
    text = _col(body)
    is_list = first_char(text) == "["
    keys = F.when(first_char(text) == "{", F.json_object_keys(text))
    graph = F.when(is_list, F.from_json(text, "array<variant>", STRICT)).otherwise(
        F.from_json(text, "`@graph` array<variant>", STRICT)["@graph"])
    named = ("@context", *top_keys)
    head = F.from_json(text, ", ".join(f"`{k}` variant" for k in named), STRICT)
    unread = F.lit(False)
    for key in named:
        unread = unread | (F.array_contains(keys, key) & head[key].isNull())
    repeated = F.coalesce((F.size(keys) != F.size(F.array_distinct(keys))) | unread, F.lit(False))
    wants_graph = is_list | F.array_contains(keys, "@graph")
    reason = (F.when(~is_list & keys.isNull(), "not_a_graph").when(repeated, "duplicate_key")
               .when(wants_graph & graph.isNull(), F.when(graph_item_texts(text).isNull(), "not_a_graph").otherwise("duplicate_key")))
    top = F.try_parse_json(F.to_json(F.struct(*[head[k].alias(k) for k in top_keys])))
    return F.struct(top.alias("doc"), graph.alias("graph"), reason.alias("reason"))


def graph_item_texts(body) -> Column:
    """The original JSON text of every graph item of a document, aligned with
    :func:`graph_items` (an object's ``@graph`` array, or a top-level array).

    Spark's JSON reader returns an object read into a string field as its original text,
    keys in their original order, which the VARIANT form does not keep.
    """
    text = _col(body)
    as_list = F.from_json(text, "array<string>")
    in_graph = F.from_json(text, "struct<`@graph`: array<string>>").getField("@graph")
    return F.when(first_char(text) == "[", as_list).otherwise(in_graph)


@pandas_udf(StringType())
def walk_checksum(node_text: pd.Series) -> pd.Series:
    """Exact ordered checksum search over a node's original text (NULL in, NULL out).

    Used only for the few nodes where several hashes compete; every other row passes
    NULL and costs nothing but the NULL check.
    """
    return pd.Series([None if text is None else node_checksum(text) for text in node_text], dtype="object")
