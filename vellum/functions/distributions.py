"""Classic-mode distribution strings: ``url|k=v_k=v|format|compression|sha256:length``.

Fields after the URL may be left out; the meaning of the later fields depends on how
many there are. Every rule here is a native column expression over ``split(dist, '|')``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.jsonld import PY_SPACE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(dist) -> Column:
    return F.split(_col(dist), r"\|", -1)


def url(dist) -> Column:
    return F.get(fields(dist), 0)


def content_variants(dist) -> Column:
    """Struct(variants MAP, reason) from the second field.

    Missing or blank field: empty map. Else ``_`` stripped at both ends, split on ``_``;
    every item must be ``key=value`` with exactly one ``=``: no ``=`` gives
    ``bad_variant``, two or more ``bad_variant_value`` (first failing item decides).
    A repeated key keeps its last value; keys and values are kept untrimmed.
    """
    g1 = F.get(fields(dist), 1)
    blank = g1.isNull() | (F.regexp_replace(g1, f"[{PY_SPACE}]", "") == "")
    items = F.split(F.regexp_replace(g1, r"^_+|_+$", ""), "_", -1)
    problems = F.transform(items, lambda x: F.when(F.size(F.split(x, "=", -1)) == 1, F.lit("bad_variant"))
                                             .when(F.size(F.split(x, "=", -1)) > 2, F.lit("bad_variant_value")))
    reason = F.get(F.filter(problems, lambda r: r.isNotNull()), 0)
    entries = F.transform(items, lambda x: F.struct(F.split(x, "=", -1)[0].alias("key"),
                                                    F.split(x, "=", -1)[1].alias("value")))
    # A repeated key keeps its first position and its last value (as a Python dict does),
    # stated here rather than left to the session's map-key policy.
    unique = F.filter(
        F.transform(entries, lambda x: F.struct(
            x["key"].alias("key"),
            F.element_at(F.filter(entries, lambda y: y["key"] == x["key"]), -1)["value"].alias("value"))),
        lambda x, i: ~F.exists(F.slice(entries, 1, i), lambda y: y["key"] == x["key"]))
    empty = F.create_map().cast("map<string,string>")
    variants = F.when(blank, empty).when(reason.isNull(), F.map_from_entries(unique))
    return F.struct(variants.alias("variants"), F.when(~blank, reason).alias("reason"))


def declared_filetype(dist) -> Column:
    """Struct(format, compression) as declared by the fields after the variants.

    With c fields after the URL: 4 -> (g2, g3); 3 -> (g2, NULL) if g3 holds ``:``
    (it is the stats field) else (g2, g3); 2 -> NULLs if g2 holds ``:`` else (g2, NULL);
    any other count -> NULLs. An empty field is the value ``''``.
    """
    f = fields(dist)
    c = F.size(f) - 1
    g2, g3 = F.get(f, 2), F.get(f, 3)
    fmt = (F.when(c == 4, g2)
            .when(c == 3, g2)
            .when((c == 2) & ~g2.contains(":"), g2))
    comp = (F.when(c == 4, g3)
             .when((c == 3) & ~g3.contains(":"), g3))
    return F.struct(fmt.alias("format"), comp.alias("compression"))


def name_extensions(file_url) -> Column:
    """Struct(suffix, format, compression) read off a URL's file name.

    The last ``/`` segment cut at the first ``#`` is split on its last two dots:
    one piece -> ('', 'file', 'none'); two -> ('.x', x, 'none'); three a.b.c ->
    ('.b.c', b, c). So ``v1.2.csv`` reads as format ``2``, compression ``csv``.
    """
    name = F.substring_index(F.substring_index(_col(file_url), "/", -1), "#", 1)
    three = name.rlike(r"^.*\..*\.")
    two = ~three & name.contains(".")
    b3 = F.regexp_extract(name, r"^.*\.([^.]*)\.([^.]*)$", 1)
    c3 = F.regexp_extract(name, r"^.*\.([^.]*)\.([^.]*)$", 2)
    x2 = F.regexp_extract(name, r"^[^.]*\.([^.]*)$", 1)
    return F.struct(
        F.when(three, F.concat(F.lit("."), b3, F.lit("."), c3)).when(two, F.concat(F.lit("."), x2))
         .otherwise(F.lit("")).alias("suffix"),
        F.when(three, b3).when(two, x2).otherwise(F.lit("file")).alias("format"),
        F.when(three, c3).otherwise(F.lit("none")).alias("compression"))


def file_extensions(dist) -> Column:
    """Struct(suffix, format, compression): declarations win, else the URL's file name."""
    declared = declared_filetype(dist)
    fmt = declared["format"]
    comp = F.coalesce(declared["compression"], F.lit("none"))
    from_decl = F.struct(
        F.concat(F.lit("."), fmt, F.when(comp != "none", F.concat(F.lit("."), comp)).otherwise(F.lit(""))
                 ).alias("suffix"),
        fmt.alias("format"), comp.alias("compression"))
    return F.when(fmt.isNotNull(), from_decl).otherwise(name_extensions(url(dist)))


def declared_stats(dist) -> Column:
    """Struct(sha256, length, reason) from the last field.

    With at least two fields and a ``:`` in the last one, it must be ``hash:digits``
    (exactly two pieces, digits only), else ``bad_stats``. Without ``:`` or with a single
    field: NULLs and no reason. Rejected rows have NULL hash and length.
    """
    f = fields(dist)
    last = F.get(f, F.size(f) - 1)
    has_stats = (F.size(f) >= 2) & last.contains(":")
    pieces = F.split(last, ":", -1)
    length = F.get(pieces, 1).try_cast("bigint")
    ok = (F.size(pieces) == 2) & F.get(pieces, 1).rlike(r"^[0-9]+\z") & length.isNotNull()
    return F.struct(F.when(has_stats & ok, F.get(pieces, 0)).alias("sha256"),
                    F.when(has_stats & ok, length).alias("length"),
                    F.when(has_stats & ~ok, F.lit("bad_stats")).alias("reason"))


def variants_text(variants) -> Column:
    """``k=v`` pairs sorted by key, joined by ``_``."""
    entries = F.array_sort(F.map_entries(_col(variants)))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), "_")


def format_distribution(url_col, variants, fmt, comp, sha, length) -> Column:
    """Canonical ``url|variants[|format][|compression][|sha256:length]`` string.

    Optional fields are positional, so compression without a format cannot be written:
    that case yields NULL (reported as ``compression_without_format``).
    """
    fmt, comp, sha, length = _col(fmt), _col(comp), _col(sha), _col(length)
    stats = F.when(sha.isNotNull() & length.isNotNull(),
                   F.concat(F.lit("|"), sha, F.lit(":"), length.cast("string")))
    text = F.concat(_col(url_col), F.lit("|"), variants_text(variants),
                    F.coalesce(F.concat(F.lit("|"), fmt), F.lit("")),
                    F.coalesce(F.when(fmt.isNotNull(), F.concat(F.lit("|"), comp)), F.lit("")),
                    F.coalesce(stats, F.lit("")))
    return F.when(fmt.isNull() & comp.isNotNull(), F.lit(None).cast("string")).otherwise(text)
