"""Release submissions: parse and validate distributions and metadata entries, merge the
version catalogue, and assemble publishable JSON-LD datasets.

A release names one version id and its files, either as classic distribution strings or
as a JSON array of metadata entries. Parsing is per row (native expressions); release
level rules are keyed aggregations by ``release_id``; documents are assembled per
version with one ordered ``collect_list`` of that version's own parts.
"""

from __future__ import annotations

import json
import uuid
from contextlib import ExitStack

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions import distributions as dist
from vellum.functions import jsonld
from vellum.operators.ranking import row_numbers
from vellum.session import job_folder, materialize
from vellum.sources.stores import Store

DEFAULT_CONTEXT = "https://context.lumen.example/catalog.jsonld"  # JSON-LD context of datasets
HEX64 = r"^[0-9a-fA-F]{64}\z"


# ---------------------------------------------------------------------------------------
# Classic mode: distribution strings
# ---------------------------------------------------------------------------------------

def content_variants(dists: DataFrame) -> DataFrame:
    cv = dist.content_variants("dist")
    return dists.select("dist_id", cv["variants"].alias("variants"), cv["reason"].alias("reason"))


def declared_filetypes(dists: DataFrame) -> DataFrame:
    ft = dist.declared_filetype("dist")
    return dists.select("dist_id", ft["format"].alias("format"), ft["compression"].alias("compression"))


def file_extensions(dists: DataFrame) -> DataFrame:
    fe = dist.file_extensions("dist")
    return dists.select("dist_id", fe["suffix"].alias("suffix"), fe["format"].alias("format"),
                        fe["compression"].alias("compression"))


def declared_stats(dists: DataFrame) -> DataFrame:
    st = dist.declared_stats("dist")
    return dists.select("dist_id", st["sha256"].alias("sha256"), st["length"].alias("length"),
                        st["reason"].alias("reason"))


PARSED_COLUMNS = ("dist_id", "release_id", "seq", "url", "variants", "format", "compression",
                  "sha256", "length", "reason")


def parse_distributions(dists: DataFrame) -> DataFrame:
    """Every distribution string parsed into typed fields in one projection.

    ``reason`` is the first of the variant reason and the stats reason; rejected rows
    keep ``url`` and have NULL elsewhere.
    """
    cv = dist.content_variants("dist")
    fe = dist.file_extensions("dist")
    st = dist.declared_stats("dist")
    reason = F.coalesce(cv["reason"], st["reason"])
    ok = reason.isNull()
    return dists.select(
        "dist_id", "release_id", "seq", dist.url("dist").alias("url"),
        F.when(ok, cv["variants"]).alias("variants"),
        F.when(ok, fe["format"]).alias("format"),
        F.when(ok, fe["compression"]).alias("compression"),
        F.when(ok, st["sha256"]).alias("sha256"),
        F.when(ok, st["length"]).alias("length"),
        reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def format_distributions(parsed: DataFrame) -> DataFrame:
    """Accepted rows written back as canonical distribution strings."""
    a = accepted(parsed)
    text = dist.format_distribution("url", "variants", "format", "compression", "sha256", "length")
    return a.select("dist_id", text.alias("dist"),
                    F.when(F.col("format").isNull() & F.col("compression").isNotNull(),
                           F.lit("compression_without_format")).alias("reason"))


def scanned_stats(blobs: DataFrame, urls: DataFrame) -> DataFrame:
    """SHA-256 and length of the landed file for each needed URL (greatest blob id).

    Only blobs whose URL is needed are hashed: the semi-join runs before ``sha2``.
    """
    needed = blobs.join(urls.select(F.col("url").alias("download_url")).distinct(), "download_url", "left_semi")
    return (needed.select("download_url", "blob_id",
                          F.struct(F.sha2("content", 256).alias("sha256"),
                                   F.octet_length("content").cast("bigint").alias("length")).alias("s"))
                  .groupBy("download_url").agg(F.max_by("s", "blob_id").alias("s"))
                  .select(F.col("download_url").alias("url"), F.col("s.sha256").alias("_scan_sha"),
                          F.col("s.length").alias("_scan_len")))


def fill_file_stats(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """Complete (dist_id, url, sha256, length) rows: when either is missing, both come from
    the landed file's bytes (``scanned``), or stay NULL (``missing``); else ``declared``."""
    need = F.col("sha256").isNull() | F.col("length").isNull()
    needing = rows.where(need)
    scans = scanned_stats(blobs, needing.select("url"))
    filled = needing.join(scans, "url", "left").select(
        *[c for c in rows.columns if c not in ("sha256", "length")],
        F.col("_scan_sha").alias("sha256"), F.col("_scan_len").alias("length"),
        F.when(F.col("_scan_sha").isNull(), "missing").otherwise("scanned").alias("source"))
    kept = rows.where(~need).withColumn("source", F.lit("declared"))
    return kept.unionByName(filled)


def part_json(rows: DataFrame, keys: tuple[str, ...] = ("dist_id",)) -> DataFrame:
    """The Part node of each accepted distribution as JSON text (NULL fields left out,
    one ``dcv:key`` per content variant), next to the ``keys`` columns."""
    fixed = F.to_json(F.struct(F.lit("Part").alias("@type"), F.col("format").alias("formatExtension"),
                               "compression", F.col("url").alias("downloadURL"),
                               F.col("length").alias("byteSize"), F.col("sha256").alias("sha256sum")))
    cvs = F.to_json(F.transform_keys("variants", lambda k, v: F.concat(F.lit("dcv:"), k)))
    merged = F.when(F.size("variants") > 0,
                    F.concat(F.regexp_replace(fixed, r"\}$", ""), F.lit(","),
                             F.regexp_replace(cvs, r"^\{", ""))).otherwise(fixed)
    return rows.select(*keys, merged.alias("part_json"))


def require_variants(parsed: DataFrame) -> DataFrame:
    """Releases with several files where some file has no content variant are rejected."""
    a = accepted(parsed)
    return a.groupBy("release_id").agg(
        F.count("*").alias("n_parts"),
        F.max((F.size("variants") == 0).cast("int")).alias("_empty")) \
        .select("release_id", "n_parts", ((F.col("n_parts") > 1) & (F.col("_empty") == 1)).alias("rejected"))


def duplicate_variants(parsed: DataFrame) -> DataFrame:
    """Releases where two files carry the same content variants (a report only)."""
    a = accepted(parsed).select("release_id", dist.variants_text("variants").alias("variants_text"))
    return a.groupBy("release_id", "variants_text").agg(F.count("*").alias("n")).where(F.col("n") > 1)


def first_faults(releases: DataFrame, parsed: DataFrame, validated: DataFrame) -> DataFrame:
    """One row per release with the first fault that keeps it from being published as a whole.

    ``reason`` is NULL for a sound release; ``pos`` is the place of the faulty file, if the fault
    is a file's. ``parsed`` are the distributions of classic releases, ``validated`` the entries
    of those in metadata mode. Faults of files are taken in file order.
    """
    def at(reason: Column) -> Column:
        return F.struct(F.col("seq").alias("pos"), "dist_id", reason.alias("reason"))

    bare = F.col("reason").isNull() & (F.size("variants") == 0)
    classic = parsed.groupBy("release_id").agg(
        F.count("*").alias("files"), F.min(F.when(F.col("reason").isNotNull(), at(F.col("reason")))).alias("unread"),
        F.min(F.when(bare, at(F.lit("missing_variant")))).alias("bare"))
    classic = classic.select("release_id", F.when(F.col("files") > 1, F.least("unread", "bare")).otherwise(F.col("unread")).alias("file"),
                             F.lit(True).alias("has_files"))
    entry = F.struct(F.col("entry_pos").alias("pos"), "reason")
    entries = validated.where("reason IS NOT NULL").groupBy("release_id").agg(F.min(entry).alias("entry"))
    named = releases.select("release_id", "mode", _version_id_is_valid().alias("named"))
    bad_id = F.when(~F.coalesce("named", F.lit(False)), "bad_version_id")
    of_release = F.when(F.col("has_files").isNull(), "no_files").otherwise(bad_id)
    is_classic = F.col("mode") == "classic"
    return (named.join(classic, "release_id", "left").join(entries, "release_id", "left").select(
        "release_id",
        F.when(is_classic, F.coalesce(of_release, "file.reason")).otherwise(F.coalesce("entry.reason", bad_id)).alias("reason"),
        F.when(is_classic, F.when(of_release.isNull(), F.col("file.pos"))).otherwise(F.col("entry.pos")).cast("int").alias("pos")))


# ---------------------------------------------------------------------------------------
# Metadata mode: JSON arrays of entries
# ---------------------------------------------------------------------------------------

ENTRY_FIELDS = ("checksum", "size", "url", "file_format", "compression")


def _as_text(v: Column) -> Column:
    """A JSON value as text: strings as they are, other values as JSON; NULL for null."""
    return F.when(jsonld.vtype(v) == "STRING", F.try_variant_get(v, "$", "string")) \
            .when(~F.is_variant_null(v), F.to_json(v))


def _present(x: Column) -> Column:
    return x.isNotNull() & ~F.is_variant_null(x)


def _entries(text: str) -> Column:
    """The items of a JSON array as ``ARRAY<VARIANT>``; NULL for any other text.

    VARIANT allows no repeated key. Should one entry have some, the entries are parsed one by
    one, and the last value of a repeated key counts.
    """
    def entry(item: Column) -> Column:
        last = F.from_json(item, ", ".join(f"{f} variant" for f in ENTRY_FIELDS), jsonld.STRICT)
        return F.coalesce(F.try_parse_json(item), F.try_parse_json(F.to_json(last)))

    one_by_one = F.when(jsonld.is_wellformed(text) & (jsonld.first_char(text) == "["),
                        F.transform(F.from_json(text, "array<string>", jsonld.STRICT), entry))
    whole = jsonld.parse(text)
    return F.when(whole.isNotNull(), jsonld.as_array(whole)).otherwise(one_by_one)


def validate_metadata(releases: DataFrame) -> DataFrame:
    """Every entry of metadata-mode submissions with the first failing rule, if any.

    ``checksum``, ``size`` and ``url`` must be present and not JSON null
    (``missing_field``); size a JSON integer > 0 (``bad_size``: strings, floats and
    booleans fail); checksum 64 hex digits in any case (``bad_checksum``). A text that
    is not a JSON array gives one row with ``entry_pos`` NULL and ``invalid_json``.
    """
    m = releases.where(F.col("mode") == "metadata").select("release_id", _entries("metadata_json").alias("entries"))
    entries = F.col("entries")
    bad = (m.where(entries.isNull())
            .select("release_id", F.lit(None).cast("int").alias("entry_pos"),
                    F.lit(None).cast("string").alias("checksum"), F.lit(None).cast("bigint").alias("size"),
                    F.lit(None).cast("string").alias("url"), F.lit("invalid_json").alias("reason")))
    e = m.where(entries.isNotNull()).select("release_id", F.posexplode(entries).alias("entry_pos", "e"))
    c, s, u = jsonld.field("e", "checksum"), jsonld.field("e", "size"), jsonld.field("e", "url")
    size_ok = jsonld.vtype(s).isin(*jsonld.INTEGER_TYPES) & (F.try_variant_get(s, "$", "bigint") > 0)
    checksum_text = _as_text(c)
    checksum_ok = (jsonld.vtype(c) == "STRING") & checksum_text.rlike(HEX64)
    reason = (F.when(~(_present(c) & _present(s) & _present(u)), "missing_field")
               .when(~F.coalesce(size_ok, F.lit(False)), "bad_size")
               .when(~F.coalesce(checksum_ok, F.lit(False)), "bad_checksum"))
    good = e.select("release_id", F.col("entry_pos").cast("int").alias("entry_pos"),
                    checksum_text.alias("checksum"),
                    F.when(size_ok, F.try_variant_get(s, "$", "bigint")).alias("size"),
                    _as_text(u).alias("url"), reason.alias("reason"),
                    jsonld.string_field("e", "file_format").alias("file_format"),
                    jsonld.string_field("e", "compression").alias("compression"))
    return good.unionByName(bad, allowMissingColumns=True)


VALIDATED_COLUMNS = ("release_id", "entry_pos", "checksum", "size", "url", "reason")


def number_entries(validated: DataFrame) -> DataFrame:
    """Valid entries numbered 0, 1, 2 ... per release in entry order; variant ``count=n``.
    Balanced however many entries one release has (see :mod:`vellum.operators.ranking`)."""
    ok = row_numbers(validated.where(F.col("reason").isNull()), ["release_id"], [F.col("entry_pos").asc()], "_rn")
    n = (F.col("_rn") - 1).cast("int")
    return ok.select("release_id", "entry_pos", n.alias("n"),
                     F.concat(F.lit("count="), n.cast("string")).alias("variant"),
                     *[c for c in ("url", "checksum", "size", "file_format", "compression") if c in ok.columns])


def publish_from_metadata(validated: DataFrame) -> DataFrame:
    """Valid metadata entries as typed distribution records ready for publishing."""
    numbered = number_entries(validated)
    derived = dist.name_extensions("url")
    return numbered.select(
        "release_id", "entry_pos", "url", F.lower("checksum").alias("sha256"), F.col("size").alias("length"),
        F.coalesce("file_format", derived["format"]).alias("format"),
        F.coalesce("compression", derived["compression"]).alias("compression"),
        "variant")


# ---------------------------------------------------------------------------------------
# Version ids and the version catalogue
# ---------------------------------------------------------------------------------------

def _normalised_id() -> Column:
    return F.regexp_replace("version_id", r"^/+|/+$", "")


def _version_id_is_valid() -> Column:
    vid = _normalised_id()
    return (F.length(vid) - F.length(F.replace(vid, F.lit("/"), F.lit("")))) >= 4


def validate_version_ids(releases: DataFrame) -> DataFrame:
    """Version ids naming account, group, artifact and version.

    The id, ``/`` removed at both ends (blanks kept), is valid when splitting it from
    the right on ``/`` at most four times gives five pieces, i.e. it has four ``/``.
    """
    vid, valid = _normalised_id(), _version_id_is_valid()
    artifact = F.regexp_replace(vid, r"/[^/]*$", "")
    group = F.regexp_replace(artifact, r"/[^/]*$", "")
    return releases.select(
        "release_id", valid.alias("valid"),
        F.when(valid, F.substring_index(vid, "/", -1)).alias("version"),
        F.when(valid, artifact).alias("artifact_id"),
        F.when(valid, group).alias("group_id"),
        F.when(valid, F.substring_index(vid, "/", 3)).alias("account_base"),
        vid.alias("normalised_id"))


CATALOGUE_COLUMNS = ("version_id", "release_id", "title", "license", "submitted_at")


def catalogue_candidates(releases: DataFrame) -> DataFrame:
    """Releases with a valid version id, keyed by the normalised id."""
    ids = validate_version_ids(releases).where(F.col("valid")).select("release_id", "normalised_id")
    return releases.join(ids, "release_id").select(
        F.col("normalised_id").alias("version_id"), "release_id", "title", "license", "submitted_at")


def merge_catalogue(catalogue: DataFrame | None, releases: DataFrame) -> DataFrame:
    """Upsert releases into the version catalogue: per version id the latest submission
    (ties: greatest release id) wins. Taking a maximum is associative and commutative,
    so merging again, in any order or in batches, gives the same table."""
    cand = catalogue_candidates(releases)
    if catalogue is not None:
        cand = cand.unionByName(catalogue.select(*CATALOGUE_COLUMNS))
    return (cand.groupBy("version_id")
                .agg(F.max_by(F.struct(*CATALOGUE_COLUMNS[1:]), F.struct("submitted_at", "release_id")).alias("w"))
                .select("version_id", *[F.col("w." + c).alias(c) for c in CATALOGUE_COLUMNS[1:]]))


def publish_summary(releases: DataFrame, parsed: DataFrame, validated: DataFrame) -> DataFrame:
    """Files published per kept version (the winning release, unless its distributions
    are rejected for missing content variants)."""
    kept = merge_catalogue(None, releases).select("version_id", "release_id")
    kept = kept.join(releases.select("release_id", "mode"), "release_id")
    rejected = require_variants(parsed).where(F.col("rejected")).select("release_id")
    kept = kept.join(rejected, "release_id", "left_anti")
    classic = accepted(parsed).groupBy("release_id").agg(F.count("*").alias("_n_classic"))
    meta = validated.where(F.col("reason").isNull()).groupBy("release_id").agg(F.count("*").alias("_n_meta"))
    j = kept.join(classic, "release_id", "left").join(meta, "release_id", "left")
    files = F.when(F.col("mode") == "metadata", F.coalesce("_n_meta", F.lit(0))) \
             .otherwise(F.coalesce("_n_classic", F.lit(0)))
    return j.select("version_id", "mode", files.cast("bigint").alias("files"))


# ---------------------------------------------------------------------------------------
# Datasets
# ---------------------------------------------------------------------------------------

def release_parts(releases: DataFrame, dists: DataFrame, blobs: DataFrame) -> DataFrame:
    """Publishable parts of every release: (release_id, seq, part_json).

    Classic releases: accepted distribution strings with missing stats filled from the
    landed bytes. Metadata releases: valid entries with their ``count`` variant.
    """
    parsed = accepted(parse_distributions(dists))
    filled = fill_file_stats(parsed, blobs)
    classic = part_json(filled.withColumn("seq", F.col("seq").cast("bigint")), ("release_id", "seq"))
    meta = publish_from_metadata(validate_metadata(releases))
    meta_rows = meta.select("release_id", F.col("entry_pos").cast("bigint").alias("seq"), "url",
                            "format", "compression", "sha256", "length",
                            F.create_map(F.lit("count"), F.regexp_extract("variant", "=(.*)$", 1)).alias("variants"))
    return classic.unionByName(part_json(meta_rows, ("release_id", "seq")))


DOCUMENT_FOOTER = "]}]}"  # closes the distribution list, the Version node, the graph and the document


def dataset_frames(releases: DataFrame, dists: DataFrame, blobs: DataFrame,
                   context: str = DEFAULT_CONTEXT) -> tuple[DataFrame, DataFrame]:
    """The two halves of every release's dataset document.

    ``frames``: one row per release with a valid version id whose parts pass the
    content-variant rule: release_id, version_id, account, submitted_at, header. The header holds an
    optional Group node (only when its title, abstract and description are all set),
    the Artifact node and the Version node up to its distribution list.
    ``parts``: release_id, seq, part_json of those releases' distributions.

    A document is header + the part texts joined by commas in ``seq`` order +
    :data:`DOCUMENT_FOOTER`.
    """
    ids = validate_version_ids(releases).where(F.col("valid"))
    parsed = parse_distributions(dists)
    rejected = require_variants(parsed).where(F.col("rejected")).select("release_id")
    rel = releases.join(ids, "release_id").join(rejected, "release_id", "left_anti")
    parts = release_parts(releases, dists, blobs).join(rel.select("release_id"), "release_id", "left_semi")
    group = F.when(F.col("group_title").isNotNull() & F.col("group_abstract").isNotNull()
                   & F.col("group_description").isNotNull(),
                   F.to_json(F.struct(F.col("group_id").alias("@id"), F.lit("Group").alias("@type"),
                                      F.col("group_title").alias("title"),
                                      F.col("group_abstract").alias("abstract"),
                                      F.col("group_description").alias("description"))))
    artifact = F.to_json(F.struct(F.col("artifact_id").alias("@id"), F.lit("Artifact").alias("@type"),
                                  "title", "abstract", "description"))
    version_fixed = F.to_json(F.struct(
        F.array(F.lit("Version"), F.lit("Dataset")).alias("@type"), F.col("normalised_id").alias("@id"),
        F.col("version").alias("hasVersion"), "title", "abstract", "description", "license",
        "attribution", F.col("derived_from").alias("wasDerivedFrom")))
    version_open = F.concat(F.regexp_replace(version_fixed, r"\}$", ""), F.lit(',"distribution":['))
    header = F.concat(F.lit('{"@context":' + json.dumps(context) + ',"@graph":['),
                      F.concat_ws(",", group, artifact, version_open))
    account = F.regexp_extract(F.col("normalised_id"), r"^[^:/]+://[^/]+/([^/]+)", 1)
    frames = rel.select("release_id", F.col("normalised_id").alias("version_id"), account.alias("account"),
                        "submitted_at", header.alias("header"))
    return frames, parts.select("release_id", "seq", "part_json")


def build_datasets(releases: DataFrame, dists: DataFrame, blobs: DataFrame,
                   context: str = DEFAULT_CONTEXT) -> DataFrame:
    """One JSON-LD dataset document per release (see :func:`dataset_frames`).
    Columns: release_id, version_id, account, parts, document.

    The document is a single value, so each release's parts are gathered into one row;
    :func:`write_dataset_files` writes documents to files without gathering them.
    """
    frames, parts = dataset_frames(releases, dists, blobs, context)
    grouped = (parts.groupBy("release_id")
                    .agg(F.sort_array(F.collect_list(F.struct("seq", "part_json"))).alias("_p")))
    d = frames.join(grouped, "release_id", "left")
    body = F.coalesce(F.array_join(F.transform("_p", lambda p: p["part_json"]), ","), F.lit(""))
    doc = F.concat(F.col("header"), body, F.lit(DOCUMENT_FOOTER))
    return d.select("release_id", "version_id", "account",
                    F.coalesce(F.size("_p"), F.lit(0)).alias("parts"), doc.alias("document"))


CHUNK_SCHEMA = ("path string, piece int, seq long, chunk string, bytes long, begins int, ends int, "
                "version_id string, account string")


def _write_chunks(root: str):
    """Write the rows of a task (path, piece, seq, text ...), which are in order, one chunk for each document.

    Piece 0 is the header of a document, 1 a part, 2 the footer. Memory holds one row at a time.
    """
    def run(batches):
        store, chunk = Store(root), None
        with ExitStack() as writing:
            for pdf in batches:
                done = []
                for path, piece, seq, text, version_id, account in pdf.itertuples(index=False):
                    if chunk is None or chunk["path"] != path:
                        writing.close()
                        if chunk is not None:
                            done.append(chunk)
                        name = uuid.uuid4().hex
                        file = writing.enter_context(store.create(name))
                        chunk = {"path": path, "piece": piece, "seq": seq, "chunk": name, "bytes": 0, "begins": piece, "ends": None,
                                 "version_id": version_id, "account": account}
                    data = b"," * (chunk["ends"] == piece == 1) + text.encode("utf-8")
                    file.write(data)
                    chunk["bytes"] += len(data)
                    chunk["ends"] = piece
                yield pd.DataFrame(done, columns=CHUNK_COLUMNS)
            writing.close()
            yield pd.DataFrame([] if chunk is None else [chunk], columns=CHUNK_COLUMNS)
    return run


CHUNK_COLUMNS = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]


def _join_chunks(chunk_root: str, root: str):
    """Put the chunks of each document together, block by block. They stay, as a lost task may need them again."""
    def run(batches):
        written, store = Store(chunk_root), Store(root)
        for pdf in batches:
            done = []
            for path, chunks, version_id, account in pdf.itertuples(index=False):
                size, before = 0, None
                with store.create(path) as file:
                    for c in chunks:
                        if before == c["begins"] == 1:
                            size += file.write(b",")
                        for block in written.blocks(c["chunk"]):
                            size += file.write(block)
                        before = c["ends"]
                done.append((version_id, account, f"{root}/{path}", size))
            yield pd.DataFrame(done, columns=["version_id", "account", "path", "bytes"])
    return run


def write_dataset_files(frames: DataFrame, parts: DataFrame, root: str, path: F.Column, partitions: int) -> DataFrame:
    """Write one document file per row of ``frames`` at ``path`` (a column over frames) below ``root``.

    All rows of all documents are sorted into ranges, and each task writes its range: a release with
    most of the files spreads over many tasks. The chunks of a document are then joined
    by copying blocks, so no document is ever built in memory. Returns version_id, account,
    path, bytes of every file written (computed when read: callers write it out).
    """
    # one writer per file: when several releases land on one path, the latest submission wins
    latest = Window.partitionBy("path").orderBy(F.col("submitted_at").desc(), F.col("release_id").desc())
    f = (frames.select("release_id", "version_id", "account", "submitted_at", path.alias("path"), "header")
               .withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn"))
    heads = f.select("path", F.lit(0).alias("piece"), F.lit(0).cast("bigint").alias("seq"),
                     F.col("header").alias("text"), "version_id", "account")
    feet = f.select("path", F.lit(2).alias("piece"), F.lit(0).cast("bigint").alias("seq"),
                    F.lit(DOCUMENT_FOOTER).alias("text"), "version_id", "account")
    body = parts.join(f.select("release_id", "path", "version_id", "account"), "release_id").select(
        "path", F.lit(1).alias("piece"), F.col("seq").cast("bigint").alias("seq"),
        F.col("part_json").alias("text"), "version_id", "account")
    rows = heads.unionByName(body).unionByName(feet)
    order, chunk_root = ["path", "piece", "seq"], job_folder(frames.sparkSession, "dataset-chunks")
    chunks = materialize(rows.select(*order, "text", "version_id", "account").repartitionByRange(partitions, *order)
                         .sortWithinPartitions(*order).mapInPandas(_write_chunks(chunk_root), CHUNK_SCHEMA), "dataset-chunk-index")
    documents = chunks.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("piece", "seq", "chunk", "begins", "ends"))).alias("chunks"),
        F.first("version_id").alias("version_id"), F.first("account").alias("account"))
    return documents.mapInPandas(_join_chunks(chunk_root, root), "version_id string, account string, path string, bytes long")
