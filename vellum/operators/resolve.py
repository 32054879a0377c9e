"""Resolve user requests (targets) into the exact files they denote.

A request is a table of targets; each target is a collection, file, version, artifact or
group URI. Every expansion is an equi-join against the flattened catalogue (edges,
parts, collection members); branches are bag-unioned, so a file named twice appears
twice. Nothing is fetched per item: a request for a thousand groups is one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import jsonld
from vellum.functions.identifiers import (PART_NAMES, delete_kind, download_kind, https_uri,
                                          identifier_parts, last_segment)

DEFAULT_MAX_BYTES = 104857600  # size bound of the file selection: 100 MiB
DEFAULT_LIMIT = 10             # number of files the selection returns


def with_kinds(targets: DataFrame) -> DataFrame:
    """Targets plus ``_p`` (identifier parts), ``download_kind`` and ``delete_kind``."""
    t = targets.withColumn("_p", identifier_parts("target"))
    return (t.withColumn("download_kind", download_kind("target", F.col("_p")))
             .withColumn("delete_kind", delete_kind(F.col("_p"))))


def identifier_parts_table(targets: DataFrame) -> DataFrame:
    """Host, account, group, artifact, version and file of every target."""
    return (targets.select("target_id", identifier_parts("target").alias("_p"))
                   .select("target_id", *[F.col("_p")[n].alias(n) for n in PART_NAMES]))


def target_kinds(targets: DataFrame) -> DataFrame:
    """Download and delete kind of every target, whatever its verb."""
    return with_kinds(targets).select("target_id", "download_kind", "delete_kind")


def derive_uris(targets: DataFrame, hosts: DataFrame) -> DataFrame:
    """Version, artifact and group URIs (always https) and the query endpoint of each target.

    The endpoint is the host's configured one, else ``https://host/sparql``; NULL without
    a host. The host table is tiny and joined by key; Spark broadcasts it when its size
    is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    t = targets.select("target_id", identifier_parts("target").alias("_p"))
    h = hosts.select(F.col("host").alias("_host"), "sparql_endpoint")
    joined = t.join(h, F.col("_p.host") == F.col("_host"), "left")
    host = F.col("_p.host")
    return joined.select(
        "target_id",
        https_uri(F.col("_p"), 5).alias("version_uri"),
        https_uri(F.col("_p"), 4).alias("artifact_uri"),
        https_uri(F.col("_p"), 3).alias("group_uri"),
        F.when(host.isNull() | (host == ""), None)
         .otherwise(F.coalesce(F.col("sparql_endpoint"),
                               F.concat(F.lit("https://"), host, F.lit("/sparql")))).alias("endpoint"))


# ---------------------------------------------------------------------------------------
# Collection query answers
# ---------------------------------------------------------------------------------------

def _parsed_answers(results: DataFrame) -> DataFrame:
    # Only the bindings are parsed: what else an answer holds, such as a repeated key in its head, is no fault.
    answer = F.from_json("body", "results struct<bindings: variant>", jsonld.STRICT)
    bindings = jsonld.as_array(answer["results"]["bindings"])

    def binding_ok(b: Column) -> Column:
        as_map = F.try_variant_get(b, "$", "map<string,variant>")
        value = F.try_variant_get(F.get(F.map_values(as_map), 0), "$.value", "variant")
        return F.coalesce((F.size(as_map) == 1) & (jsonld.vtype(value) == "STRING"), F.lit(False))

    reason = (F.when(~jsonld.is_wellformed("body") | F.col("body").isNull(), "invalid_json")
               .when(bindings.isNull(), "no_bindings")
               .when(~F.forall(bindings, binding_ok), "bad_binding"))
    return results.select("result_id", "collection_uri", bindings.alias("bindings"), reason.alias("reason"))


def collection_members(results: DataFrame) -> DataFrame:
    """Member file URLs of each well-formed collection answer, in binding order, with
    duplicates. Malformed answers contribute nothing (see :func:`collection_rejects`)."""
    ok = _parsed_answers(results).where(F.col("reason").isNull())
    exploded = ok.select("result_id", "collection_uri", F.posexplode("bindings").alias("pos", "b"))
    value = F.try_variant_get(F.get(F.map_values(F.try_variant_get("b", "$", "map<string,variant>")), 0),
                              "$.value", "string")
    return exploded.select("result_id", "collection_uri", F.col("pos").cast("int").alias("pos"),
                           value.alias("file_url"))


def collection_rejects(results: DataFrame) -> DataFrame:
    """Malformed collection answers with the reason."""
    return (_parsed_answers(results).where(F.col("reason").isNotNull())
            .select("result_id", "collection_uri", "reason"))


# ---------------------------------------------------------------------------------------
# Expansion
# ---------------------------------------------------------------------------------------

def download_targets(targets: DataFrame) -> DataFrame:
    return with_kinds(targets.where(F.col("verb") == "download"))


def expand_groups(kinded: DataFrame, artifact_edges: DataFrame) -> DataFrame:
    """Group targets -> one row per artifact edge of the group (duplicates kept)."""
    g = (kinded.where(F.col("download_kind") == "group")
               .select("target_id", https_uri(F.col("_p"), 3).alias("group_uri")))
    return g.join(artifact_edges, "group_uri").select("target_id", "pos", "artifact_uri")


def _artifact_versions(artifacts: DataFrame, version_edges: DataFrame, latest: DataFrame) -> DataFrame:
    """(target_id, artifact_uri, all_versions, order...) -> (target_id, pos, version_uri)
    with ``pos`` 0 for the latest version and the edge position for all versions."""
    all_v = (artifacts.where(F.col("all_versions"))
                      .join(version_edges, "artifact_uri")
                      .select("target_id", "pos", "version_uri", *_extra(artifacts)))
    one_v = (artifacts.where(~F.col("all_versions"))
                      .join(latest, "artifact_uri")
                      .select("target_id", F.lit(0).alias("pos"),
                              F.col("latest_version_uri").alias("version_uri"), *_extra(artifacts)))
    return all_v.unionByName(one_v)


def _extra(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_o")]


def expand_artifacts(kinded: DataFrame, version_edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Artifact targets -> their latest version (pos 0) or every version edge (edge pos)."""
    a = (kinded.where(F.col("download_kind") == "artifact")
               .select("target_id", "all_versions", https_uri(F.col("_p"), 4).alias("artifact_uri")))
    return _artifact_versions(a, version_edges, latest).select("target_id", "pos", "version_uri")


def expand_versions(versions: DataFrame, parts: DataFrame) -> DataFrame:
    """(target_id, version_uri) -> one row per part of that version (file URI, not download
    URL). A version without parts gives nothing; there is no fallback to older versions."""
    p = parts.select("version_uri", F.col("pos").alias("part_pos"), F.col("file_uri").alias("file_url"))
    return versions.join(p, "version_uri").select("target_id", "version_uri", "part_pos", "file_url",
                                                 *_extra(versions))


def version_targets(kinded: DataFrame) -> DataFrame:
    return (kinded.where(F.col("download_kind") == "version")
                  .select("target_id", https_uri(F.col("_p"), 5).alias("version_uri")))


def expand_collections(kinded: DataFrame, members: DataFrame) -> DataFrame:
    """Collection targets -> their member file URLs from every answer for the collection."""
    c = (kinded.where(F.col("download_kind") == "collection")
               .select("target_id", https_uri(F.col("_p"), 4).alias("collection_uri")))
    return c.join(members, "collection_uri").select("target_id", "result_id", "pos", "file_url")


RESOLVED_COLUMNS = ("request_id", "target_pos", "target_id", "kind", "file_url")
SUPPORTED_DOWNLOAD_KINDS = ("file", "version", "artifact", "group", "collection")


def resolve_with_order(targets: DataFrame, artifact_edges: DataFrame, version_edges: DataFrame,
                       latest: DataFrame, parts: DataFrame, members: DataFrame) -> DataFrame:
    """Bag of files per download target, plus ``_order``: the file's order within its
    target (artifact pos, version pos, part pos / result id, member pos)."""
    k = download_targets(targets)
    head = k.select("target_id", F.col("request_id"), F.col("pos").alias("target_pos"),
                    F.col("download_kind").alias("kind"), "all_versions")

    files = (k.where(F.col("download_kind") == "file")
              .select("target_id", F.col("target").alias("file_url"),
                      F.array(F.lit(0).cast("bigint")).alias("_order")))

    versions = expand_versions(version_targets(k), parts) \
        .select("target_id", "file_url", F.array(F.col("part_pos").cast("bigint")).alias("_order"))

    arts = (k.where(F.col("download_kind") == "artifact")
              .select("target_id", "all_versions", https_uri(F.col("_p"), 4).alias("artifact_uri"),
                      F.lit(0).cast("bigint").alias("_o1")))
    groups = (k.where(F.col("download_kind") == "group")
                .select("target_id", "all_versions", https_uri(F.col("_p"), 3).alias("group_uri"))
                .join(artifact_edges, "group_uri")
                .select("target_id", "all_versions", "artifact_uri", F.col("pos").cast("bigint").alias("_o1")))
    art_versions = (_artifact_versions(arts.unionByName(groups), version_edges, latest)
                    .withColumn("_o2", F.col("pos").cast("bigint")))
    art_files = expand_versions(art_versions.select("target_id", "version_uri", "_o1", "_o2"), parts) \
        .select("target_id", "file_url", F.array("_o1", "_o2", F.col("part_pos").cast("bigint")).alias("_order"))

    colls = expand_collections(k, members) \
        .select("target_id", "file_url", F.array("result_id", F.col("pos").cast("bigint")).alias("_order"))

    bag = files.unionByName(versions).unionByName(art_files).unionByName(colls)
    return bag.join(head, "target_id").select(*RESOLVED_COLUMNS, "_order")


def resolve_download_targets(targets, artifact_edges, version_edges, latest, parts, members) -> DataFrame:
    """Every download request resolved into the exact bag of file URLs it denotes."""
    return resolve_with_order(targets, artifact_edges, version_edges, latest, parts, members) \
        .select(*RESOLVED_COLUMNS)


def unsupported_targets(targets: DataFrame) -> DataFrame:
    """Download targets of a kind that cannot be resolved (account, query, file://, ...)."""
    k = download_targets(targets)
    return (k.where(~F.col("download_kind").isin(*SUPPORTED_DOWNLOAD_KINDS))
             .select("request_id", F.col("pos").alias("target_pos"), "target_id", "target",
                     F.col("download_kind").alias("kind")))


def version_of_url(c) -> Column:
    """``https://host/account/group/artifact/version`` of a file URL (scheme forced to
    https); NULL when the URL has fewer than five pieces."""
    return https_uri(identifier_parts(c), 5)


def versions_to_read(resolved: DataFrame) -> DataFrame:
    """Distinct version documents needed to look up checksums of resolved files."""
    return (resolved.select(version_of_url("file_url").alias("version_uri"))
                    .where(F.col("version_uri").isNotNull()).distinct())


def attach_checksums(resolved: DataFrame, cmap: DataFrame) -> DataFrame:
    """Each resolved row plus the expected checksum from its own version's lookup, matched
    by exact file URL. All rows are kept."""
    lookup = cmap.select(F.col("version_uri").alias("_v"), F.col("key").alias("_k"),
                         F.col("checksum").alias("expected_checksum"))
    r = resolved.withColumn("_rv", version_of_url("file_url"))
    return (r.join(lookup, (F.col("_rv") == F.col("_v")) & (F.col("file_url") == F.col("_k")), "left")
             .drop("_rv", "_v", "_k"))


def attach_checksum_single(targets: DataFrame, cmap: DataFrame) -> DataFrame:
    """Single-file download targets with the expected checksum: exact URL first, else
    the URL with a leading ``http://`` made ``https://``."""
    k = download_targets(targets).where(F.col("download_kind") == "file") \
        .select("target_id", "target", version_of_url("target").alias("_v"),
                F.regexp_replace("target", r"^http://", "https://").alias("_https"))
    exact = cmap.select(F.col("version_uri").alias("_v1"), F.col("key").alias("_k1"),
                        F.col("checksum").alias("_c1"))
    https = cmap.select(F.col("version_uri").alias("_v2"), F.col("key").alias("_k2"),
                        F.col("checksum").alias("_c2"))
    j = (k.join(exact, (F.col("_v") == F.col("_v1")) & (F.col("target") == F.col("_k1")), "left")
          .join(https, (F.col("_v") == F.col("_v2")) & (F.col("_https") == F.col("_k2")), "left"))
    return j.select("target_id", "target", F.coalesce("_c1", "_c2").alias("expected_checksum"))


def target_paths(resolved: DataFrame, local_dir: str | None = None) -> DataFrame:
    """Local path of every resolved file: flat ``local_dir/name`` or the catalogue tree
    ``account/group/artifact/(version or latest)/name``."""
    name = last_segment("file_url")
    extra = _extra(resolved)
    if local_dir is not None:
        return resolved.select("request_id", "target_pos", "file_url",
                               F.concat(F.lit(local_dir), F.lit("/"), name).alias("path"),
                               F.lit("ok").alias("status"), *extra)
    p = identifier_parts("file_url")
    ok = p["account"].isNotNull() & p["grp"].isNotNull() & p["artifact"].isNotNull()
    tree = F.concat_ws("/", p["account"], p["grp"], p["artifact"], F.coalesce(p["version"], F.lit("latest")), name)
    return resolved.select("request_id", "target_pos", "file_url",
                           F.when(ok, tree).alias("path"),
                           F.when(ok, "ok").otherwise("no_path").alias("status"), *extra)


def target_collisions(paths: DataFrame) -> DataFrame:
    """Paths of one request written more than once, with the number of writes and the URL
    of the last write (order: target position, then order within the target)."""
    ok = paths.where(F.col("status") == "ok")
    return (ok.groupBy("request_id", "path")
              .agg(F.count("*").alias("n"),
                   F.max_by("file_url", F.struct("target_pos", "_order")).alias("survivor_url"))
              .where(F.col("n") > 1))


def select_files(parts: DataFrame, prefix: str, max_bytes: int = DEFAULT_MAX_BYTES,
                 n: int = DEFAULT_LIMIT) -> DataFrame:
    """Files under an identifier prefix and below a size bound: the first ``n`` by URI.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each partition
    keeps its own best ``n`` and only those reach the final merge.
    """
    return (parts.where(F.col("file_uri").startswith(prefix) & F.col("byte_size").isNotNull()
                        & (F.col("byte_size") < max_bytes))
                 .orderBy("file_uri", "version_uri", "pos")
                 .limit(n)
                 .select("file_uri", "byte_size", "download_url", "version_uri", "pos"))
