"""Catalogue identifiers: split, classify and rebuild URIs with native column expressions.

An identifier is ``https://host/account/group/artifact/version/file``. Splitting removes a
leading ``https://`` and then a leading ``http://`` (case-sensitive, in that order), then
``/`` at both ends, and splits on ``/``. The first six pieces are the parts; missing
pieces are NULL, empty pieces from ``//`` stay ``''``, and query strings or fragments stay
inside their piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_NAMES = ("host", "account", "grp", "artifact", "version", "file")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_slashes(c) -> Column:
    """Remove every ``/`` at both ends (like ``str.strip('/')``)."""
    return F.regexp_replace(_col(c), r"^/+|/+$", "")


def strip_scheme(c) -> Column:
    """Remove a leading ``https://``, then a leading ``http://``."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^https://", ""), r"^http://", "")


def identifier_pieces(c) -> Column:
    """All ``/``-separated pieces of an identifier after scheme and slash stripping."""
    return F.split(strip_slashes(strip_scheme(c)), "/", -1)


def identifier_parts(c) -> Column:
    """Struct of the six identifier parts (host, account, grp, artifact, version, file)."""
    pieces = identifier_pieces(c)
    return F.struct(*[F.get(pieces, i).alias(name) for i, name in enumerate(PART_NAMES)])


def https_uri(parts: Column, depth: int) -> Column:
    """``https://`` + the first ``depth`` parts joined by ``/``; NULL if any of them is NULL."""
    fields = [parts[name] for name in PART_NAMES[:depth]]
    present = F.lit(True)
    for f in fields:
        present = present & f.isNotNull()
    return F.when(present, F.concat(F.lit("https://"), F.concat_ws("/", *fields)))


def download_kind(target, parts: Column) -> Column:
    """What a download target denotes, first match wins."""
    t = _col(target)
    return (
        F.when(~(t.startswith("http://") | t.startswith("https://")),
               F.when(t.startswith("file://"), "file_query_unsupported").otherwise("query"))
        .when((parts["grp"] == "collections") & parts["artifact"].isNotNull(), "collection")
        .when(parts["file"].isNotNull(), "file")
        .when(parts["version"].isNotNull(), "version")
        .when(parts["artifact"].isNotNull(), "artifact")
        .when(parts["grp"].isNotNull() & (parts["grp"] != "collections"), "group")
        .when(parts["account"].isNotNull(), "account_unsupported")
        .otherwise("unsupported")
    )


def delete_kind(parts: Column) -> Column:
    """What a delete target denotes: no scheme test, files cannot be deleted one by one."""
    return (
        F.when((parts["grp"] == "collections") & parts["artifact"].isNotNull(), "collection")
        .when(parts["file"].isNotNull(), "file_unsupported")
        .when(parts["version"].isNotNull(), "version")
        .when(parts["artifact"].isNotNull(), "artifact")
        .when(parts["grp"].isNotNull() & (parts["grp"] != "collections"), "group")
        .otherwise("unsupported")
    )


def last_segment(c) -> Column:
    """Text after the last ``/`` (``''`` when the text ends with ``/``)."""
    return F.substring_index(_col(c), "/", -1)


def url_authority(c) -> Column:
    """Text after ``://`` up to the first ``/``; case and port kept."""
    return F.regexp_extract(_col(c), r"^[^:/?#]+://([^/]*)", 1)


def url_host(c) -> Column:
    """Host of a URL: the authority (after ``scheme://`` up to ``/``, ``?`` or ``#``) without
    user info and port, lower-cased; NULL when there is no ``scheme://`` or no host.

    Read off the text rather than through a strict URI parser, so a path holding spaces
    or non-ASCII letters still has its host.
    """
    auth = F.regexp_extract(_col(c), r"^[^:/?#]+://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(auth, r"^.*@", ""), r":[0-9]*$", ""))
    return F.when(host != "", host)


def authority_host(c) -> Column:
    """Authority without user info or port, lower-cased (the host a request went to)."""
    auth = F.regexp_replace(url_authority(c), r"^.*@", "")
    return F.lower(F.regexp_replace(auth, r":[0-9]*$", ""))


MICROS_PER_DAY = 86_400_000_000


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
