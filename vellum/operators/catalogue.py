"""Flatten landed JSON-LD catalogue documents into relational tables.

Input is the landed document table ``(doc_id, doc_uri, fetched_at, http_status, body)``.
Every operator here is a narrow projection or a keyed aggregation, so documents are
processed independently across the cluster; the only shuffles are the "latest fetch
per URI" pick and the per-version / per-artifact aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions import jsonld
from vellum.functions.identifiers import identifier_pieces, strip_scheme, strip_slashes
from vellum.operators.ranking import row_numbers

GROUP_EDGE_KEY = "cat:hasArtifact"    # key of a group node listing its artifacts
ARTIFACT_EDGE_KEY = "cat:hasVersion"  # key of an artifact node listing its versions


def normalise_doc_uri(c) -> Column:
    """Document URI with trailing ``/`` removed (nothing else changed)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"/+$", "")


def current_documents(docs: DataFrame) -> DataFrame:
    """The current text of every document URI: the successful fetch with the latest
    ``fetched_at`` (ties: greatest ``doc_id``). Late landing plays no part.

    ``row_number() == 1`` lets Spark cut each partition to its own winner before the
    shuffle (a partial window group limit), so a URI fetched many times moves one row
    per input partition, not all of them.
    """
    ok = (docs.where((F.col("http_status") == 200) & F.col("body").isNotNull())
              .select(normalise_doc_uri("doc_uri").alias("doc_uri"), "doc_id", "fetched_at", "body"))
    w = Window.partitionBy("doc_uri").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    return (ok.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def parsed_documents(current: DataFrame) -> DataFrame:
    """Current documents with the parsed body ``doc`` (VARIANT), its ``graph`` items and the reject ``reason``.

    Reasons, first that applies: ``invalid_json``, ``duplicate_key`` (valid syntax but an
    object repeats a key), ``not_a_graph`` (top level neither object nor array, or an
    ``@graph`` that is not an array). Accepted documents have ``reason`` NULL. Documents too
    large for one VARIANT are parsed item by item; their ``doc`` holds the top-level edges only.
    """
    is_large = F.col("_doc").isNull() & (F.octet_length("body") > jsonld.LARGE) & jsonld.is_wellformed("body")
    of_large = F.when(is_large, jsonld.parse_large("body", (GROUP_EDGE_KEY, ARTIFACT_EDGE_KEY)))
    reason = (F.when(F.col("_doc").isNull(), F.when(jsonld.is_wellformed("body"), "duplicate_key").otherwise("invalid_json"))
               .when(~F.col("_t").isin("{", "["), "not_a_graph")
               .when((F.col("_t") == "{") & jsonld.field("_doc", "@graph").isNotNull()
                     & jsonld.as_array("_doc", jsonld.path("@graph")).isNull(), "not_a_graph"))
    large = F.col("_large").isNotNull()
    return (current.withColumn("_doc", jsonld.parse("body"))
            .withColumn("_t", F.when(F.col("_doc").isNotNull(), jsonld.first_char("body")))
            .withColumn("_large", of_large)
            .withColumn("doc", F.when(large, F.col("_large.doc")).otherwise(F.col("_doc")))
            .withColumn("reason", F.when(large, F.col("_large.reason")).otherwise(reason))
            .withColumn("graph", F.when(F.col("reason").isNull(), F.when(large, F.col("_large.graph")).otherwise(jsonld.graph_items("_doc"))))
            .drop("_doc", "_t", "_large"))


def document_rejects(current: DataFrame) -> DataFrame:
    """Current documents that cannot be read as catalogue graphs, with the reason."""
    # One row per rejected document, as an explode rather than a filter on the reason,
    # which Spark would push below the parse and so parse every document twice.
    return (parsed_documents(current)
            .select("doc_uri", "doc_id",
                    F.explode(F.when(F.col("reason").isNotNull(), F.array("reason"))).alias("reason")))


def node_table(parsed: DataFrame) -> DataFrame:
    """One row per graph item of each accepted document: doc_uri, doc_id, pos, node (VARIANT)."""
    return parsed.select("doc_uri", "doc_id", F.posexplode("graph").alias("pos", "node"))


def graph_nodes(current: DataFrame) -> DataFrame:
    """Explode every current document into its graph items with id, type and JSON text.

    ``node_type`` is ``@type`` only when it is a string (``["Part"]`` gives NULL); bare
    strings in the graph stay as rows.
    """
    return (node_table(parsed_documents(current))
            .select("doc_uri", F.col("pos").cast("int").alias("pos"),
                    jsonld.string_field("node", "@id").alias("node_id"),
                    jsonld.string_field("node", "@type").alias("node_type"),
                    F.to_json("node").alias("node_json")))


_EMPTY_ITEMS = "cast(array() as array<variant>)"


def _tagged(items: Column, kind: str, texts: Column | None = None) -> Column:
    """Array items tagged with their kind, 0-based position and (graph nodes) original text."""
    def tag(x, i):
        text = F.get(texts, i) if texts is not None else F.lit(None).cast("string")
        return F.struct(F.lit(kind).alias("kind"), i.alias("pos"), x.alias("item"), text.alias("text"))
    return F.transform(items, tag)


def _edge_entries(doc: Column, graph: Column, key: str, scalar_rejects: bool, kind: str) -> Column:
    """Tagged edge items under ``key`` of the top-level object and every object node.

    A list is taken item by item, a single object as a one-item list. Any other value
    gives nothing; with ``scalar_rejects`` it voids every edge of the document.
    """
    top = F.when(jsonld.is_object(doc), F.array(doc)).otherwise(F.expr(_EMPTY_ITEMS))
    holders = F.concat(top, F.filter(F.coalesce(graph, F.expr(_EMPTY_ITEMS)), jsonld.is_object))
    values = F.filter(F.transform(holders, lambda h: jsonld.field(h, key)), lambda v: v.isNotNull())
    items = F.flatten(F.transform(values, lambda v: _tagged(F.coalesce(jsonld.as_items(v), F.expr(_EMPTY_ITEMS)),
                                                            kind)))
    if not scalar_rejects:
        return items
    bad = F.exists(values, lambda v: jsonld.as_array(v).isNull() & ~jsonld.is_object(v))
    return F.when(bad, F.filter(items, lambda x: F.lit(False))).otherwise(items)


FLAT_COLUMNS = ("kind", "parent_uri", "pos", "child_uri", "node_id", "download_url", "byte_size", "checksum",
                "doc_id")
PART_COLUMNS = ("version_uri", "pos", "file_uri", "node_id", "download_url", "byte_size", "checksum")


KINDS = ("part", "artifact", "version")


def flatten_catalogue(current: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Parts, group->artifact edges and artifact->version edges of every current
    document in one pass: each document is parsed once and exploded once. Only ``kinds``
    are made: jobs on edges do not look at parts and their checksums.

    Columns: kind (``part`` / ``artifact`` / ``version``), parent_uri (the document URI),
    pos, child_uri (file, artifact or version URI), node_id, download_url, byte_size,
    checksum (parts only), doc_id (the landed row the document came from).

    The checksum of most parts is settled by native expressions. Parts where several
    hashes compete need the key order of the original text: every graph node carries its
    original text, and only for those parts is it handed to an Arrow-batched function
    (all other rows hand it NULL). One scan, one shuffle, one pass over every document.
    """
    # Graph items and their texts are columns computed once per document: an expression
    # inside the per-item lambda below would be evaluated again for every item. Rejected
    # documents explode to nothing rather than being filtered out: a filter on the
    # reason would be pushed below the parse and parse every document a second time.
    accepted = F.col("reason").isNull()
    parsed = (parsed_documents(current)
              .withColumn("_texts", F.when(accepted & F.lit("part" in kinds), jsonld.graph_item_texts("body"))))
    graph = F.col("graph")
    made = {"part": _tagged(F.coalesce(graph, F.expr(_EMPTY_ITEMS)), "node", F.col("_texts")),
            "artifact": _edge_entries(F.col("doc"), graph, GROUP_EDGE_KEY, True, "artifact"),
            "version": _edge_entries(F.col("doc"), graph, ARTIFACT_EDGE_KEY, False, "version")}
    entries = F.when(accepted, F.concat(*[made[k] for k in kinds]))
    e = parsed.select("doc_uri", "doc_id", F.explode(entries).alias("e")) \
              .select("doc_uri", "doc_id", F.col("e.kind").alias("kind"), F.col("e.pos").alias("pos"),
                      F.col("e.item").alias("item"), F.col("e.text").alias("text"))
    item_id = jsonld.string_field("item", "@id")
    is_part = ((F.col("kind") == "node") & (jsonld.string_field("item", "@type") == "Part")
               & jsonld.string_field("item", "file").isNotNull())
    is_artifact = ((F.col("kind") == "artifact") & (item_id != "")
                   & (F.size(identifier_pieces(item_id)) <= 4))
    is_version = (F.col("kind") == "version") & item_id.isNotNull()
    kept = e.where(is_part | is_artifact | is_version)
    rows = kept.select(
        F.when(F.col("kind") == "node", F.lit("part")).otherwise(F.col("kind")).alias("kind"),
        F.col("doc_uri").alias("parent_uri"), F.col("pos").cast("int").alias("pos"),
        F.when(F.col("kind") == "node", jsonld.string_field("item", "file")).otherwise(item_id).alias("child_uri"),
        F.when(F.col("kind") == "node", item_id).alias("node_id"),
        F.when(F.col("kind") == "node", jsonld.string_field("item", "downloadURL")).alias("download_url"),
        F.when(F.col("kind") == "node", jsonld.integer_field("item", "byteSize")).alias("byte_size"),
        "item", "text", "doc_id")
    if "part" not in kinds:
        return rows.withColumn("checksum", F.lit(None).cast("string")).select(*FLAT_COLUMNS)
    rows = jsonld.with_checksum(rows, "item", F.col("kind") == "part").drop("item")
    walk_flag = F.coalesce(F.col("needs_walk"), F.lit(False))
    # Marked nondeterministic so that no later filter on ``checksum`` is pushed below this
    # projection, which would evaluate the function (and the search feeding it) twice.
    walked = jsonld.walk_checksum.asNondeterministic()(F.when(walk_flag, F.col("text")))
    return rows.withColumn("checksum", F.when(walk_flag, walked).otherwise(F.col("checksum"))).select(*FLAT_COLUMNS)


def parts_of(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("kind") == "part").select(
        F.col("parent_uri").alias("version_uri"), "pos", F.col("child_uri").alias("file_uri"),
        "node_id", "download_url", "byte_size", "checksum")


def artifact_edges_of(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("kind") == "artifact").select(
        F.col("parent_uri").alias("group_uri"), "pos", F.col("child_uri").alias("artifact_uri"))


def version_edges_of(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("kind") == "version").select(
        F.col("parent_uri").alias("artifact_uri"), "pos", F.col("child_uri").alias("version_uri"))


def catalogue_parts(current: DataFrame) -> DataFrame:
    """Every Part node of every current document (``@type`` exactly ``"Part"``, ``file`` a
    string) with its declared checksum. Order and duplicates are kept (key: version_uri, pos)."""
    return parts_of(flatten_catalogue(current, ("part",)))


def artifact_edges(current: DataFrame) -> DataFrame:
    """Artifacts each group document names under ``cat:hasArtifact``.

    The value is a list or a single object; a scalar value makes the document a reject
    (no rows at all from it). Items must be objects with a non-empty string ``@id`` of at
    most four identifier pieces; longer (version) URIs are dropped.
    """
    return artifact_edges_of(flatten_catalogue(current, ("artifact",)))


def version_edges(current: DataFrame) -> DataFrame:
    """Versions each artifact document names under ``cat:hasVersion`` (list or single
    object; other values give nothing). Items are objects with a string ``@id``; repeated
    references stay separate rows."""
    return version_edges_of(flatten_catalogue(current, ("version",)))


def checksum_map(parts: DataFrame) -> DataFrame:
    """Expected-checksum lookup per version, keyed by file URI (slot 0) and node id (slot 1).

    The contributor with the greatest (pos, slot) wins: the last node of the document,
    and for the same node its id beats its file URI. Keys compare exactly.
    """
    keyed = (parts.where(F.col("checksum").isNotNull())
                  .select("version_uri", "pos", "checksum",
                          F.explode(F.array(
                              F.struct(F.col("file_uri").alias("key"), F.lit(0).alias("slot")),
                              F.struct(F.col("node_id").alias("key"), F.lit(1).alias("slot")))).alias("k"))
                  .where(F.col("k.key").isNotNull())
                  .select("version_uri", F.col("k.key").alias("key"), "pos", F.col("k.slot").alias("slot"),
                          "checksum"))
    return (keyed.groupBy("version_uri", "key")
                 .agg(F.max_by("checksum", F.struct("pos", "slot")).alias("checksum")))


def latest_versions(edges: DataFrame) -> DataFrame:
    """Latest version per artifact: the greatest version URI as a whole string in code
    point order (``1.9`` beats ``1.10``). Files are not looked at."""
    return edges.groupBy("artifact_uri").agg(F.max("version_uri").alias("latest_version_uri"))


def ranked_versions(edges: DataFrame) -> DataFrame:
    """Rank every version edge of an artifact newest first by string order, ties by pos.
    Balanced however many versions one artifact has (see :mod:`vellum.operators.ranking`)."""
    return row_numbers(edges.select("artifact_uri", "pos", "version_uri"), ["artifact_uri"],
                       [F.col("version_uri").desc(), F.col("pos").asc()], "rank") \
        .select("artifact_uri", "pos", "version_uri", "rank")


def account_of(c) -> Column:
    """``https://host/account`` of a catalogue URI (NULL when it has no account piece)."""
    pieces = identifier_pieces(c)
    host, account = F.get(pieces, 0), F.get(pieces, 1)
    return F.when(host.isNotNull() & account.isNotNull(),
                  F.concat(F.lit("https://"), host, F.lit("/"), account))


def uri_without_scheme(c) -> Column:
    return strip_slashes(strip_scheme(c))
