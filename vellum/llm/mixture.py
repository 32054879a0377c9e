"""Mix documents of several sources to target weights, in shards that are shuffled alike.

Each source's documents are put in an order drawn by hash and cut into blocks of equal numbers
of words, and a target becomes a quota of blocks. How many blocks of each source a shard gets is
drawn without moving data: a tree halves the shards again and again, and at each node the
quotas are split as if that many blocks had been drawn from one urn (a multivariate
hypergeometric draw). Shards then take disjoint blocks of each source in a permuted order.
Everything is drawn by hashes, so reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.batches import lookup
from vellum.session import materialize

#: Separates words; the complement is a word's characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a slice of a source's order, on average, and blocks in a shard.
SLICE, BLOCKS = 2_000, 64
#: A prime above any number of blocks of a source: multiplying by it permutes them.
PRIME = 2_147_483_647


def word_count(text: Column) -> Column:
    """Number of words of a text, null for none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words to take of each.

    Targets share ``share`` times all words by weight, but no source is repeated more than
    ``repeats`` times: what it cannot give is shared among the others in the same way. So
    sources that reach their limit are those with the least limit for their weight, and one ordered pass finds
    the common level of the rest. Weights are above 0. There is one row for each source, which one task can order.
    """
    limit = F.lit(float(repeats)) * F.col("source_size")
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("weight"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    levels = (sources.withColumn("limit", limit)
              .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(after))
              .withColumn("all", F.lit(share) * F.sum("source_size").over(Window.partitionBy()))
              .withColumn("level", (F.col("all") - F.col("full")) / F.col("open")))
    # From the first source whose limit is above the level on, all take that level.
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
                   ).over(Window.partitionBy())["level"]
    return (levels.withColumn("common", common)
            .withColumn("target", F.coalesce(F.least("limit", F.col("common") * F.col("weight")), "limit"))
            .select(*sources.columns, "target"))


def ordered_documents(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` (key, source, size, mark) with ``start``, the words of its source before it.

    The order of a source is drawn by hash. It is summed up in slices, so that a source of
    any size spreads over many tasks. ``twin`` numbers rows that are equal in all columns.
    """
    rows = docs.groupBy("key", "source", "size", "mark").agg(F.count("*").alias("twins"))
    slices = docs.groupBy("source").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    same = F.col("source").eqNullSafe(F.col("of"))
    placed = (rows.join(lookup(materialize(slices.withColumnRenamed("source", "of"), "slices")), same).drop("of")
              .withColumn("place", F.xxhash64("key", "mark", F.lit(seed)))
              .withColumn("slice", F.pmod(F.shiftrightunsigned("place", 20), "slices")).drop("slices"))
    placed = materialize(placed, "places")
    sums = placed.groupBy("source", "slice").agg(F.sum(F.col("size") * F.col("twins")).alias("words"))
    first = sums.select(F.col("source").alias("of"), F.col("slice").alias("part"), (F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")) - F.col("words")).alias("first"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "key", "mark", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("start", F.coalesce(F.sum(F.col("size") * F.col("twins")).over(inside), F.lit(0)))
    return (summed.join(lookup(materialize(first, "slice-starts")), same & (F.col("slice") == F.col("part")))
            .withColumn("twin", F.explode(F.sequence(F.lit(0), (F.col("twins") - 1).cast("int"))))
            .withColumn("start", F.col("first") + F.col("start") + F.col("twin") * F.col("size"))
            .select("key", "source", "size", "mark", "twin", "start"))


#: How many of the ``wanted`` blocks that are drawn from an urn of ``total`` are among the ``own`` ones
#: of a source. Outcomes within 12 standard deviations are weighed one after the other, each by its ratio to
#: the one before, and each replaces the one kept with the probability of its share so far.
DRAW = """
aggregate(
  sequence(greatest(0L, {wanted} + {own} - {total}, {mean} - {reach}), least({own}, {wanted}, {mean} + {reach})),
  named_struct('weight', 1D, 'sum', 0D, 'drawn', 0L),
  (s, k) -> named_struct(
    'weight', s.weight * ({own} - k) * ({wanted} - k) / ((k + 1D) * ({total} - {own} - {wanted} + k + 1D)),
    'sum', s.sum + s.weight,
    'drawn', if(pmod(xxhash64({seed}, shard, shards, b.source_no, k), 1073741824L) / 1073741824D * (s.sum + s.weight) < s.weight,
                k, s.drawn)),
  s -> s.drawn)"""
#: The draws of all sources of a node, one after the other from what is left in the urn.
DRAWS = """
aggregate(
  quotas, named_struct('total', total, 'wanted', wanted, 'drawn', cast(array() AS array<bigint>)),
  (a, b) -> transform(array({draw}), d -> named_struct(
    'total', a.total - b.quota, 'wanted', a.wanted - d, 'drawn', concat(a.drawn, array(d))))[0],
  a -> a.drawn)"""


def _draws(seed: int) -> Column:
    own, total, wanted = "b.quota", "a.total", "a.wanted"
    part = f"({own} / greatest({total}, 1))"
    mean = f"({wanted} * {own} div greatest({total}, 1))"
    reach = f"cast(12 * sqrt({wanted} * {part} * (1 - {part})) + 2 AS bigint)"
    return F.expr(DRAWS.format(draw=DRAW.format(own=own, total=total, wanted=wanted, mean=mean, reach=reach, seed=seed)))


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``shard``, ``source_no`` and ``quota``: the blocks of (source_no, quota) dealt to equal shards.

    A node of the tree holds the quotas of all sources, one number each.
    """
    nodes = quotas.where("quota > 0").agg(F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias("quotas")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("shards"), "quotas")
    for level in range((shards - 1).bit_length()):
        if level % 6 == 5:
            nodes = nodes.repartition("shard")
        half = (nodes.withColumn("left", F.expr("shards div 2").cast("int"))
                .withColumn("total", F.expr("aggregate(quotas, 0L, (n, q) -> n + q.quota)"))
                .withColumn("wanted", F.expr("cast(round(total * (left / shards)) AS bigint)"))
                .withColumn("drawn", F.when(F.col("left") > 0, _draws(seed))))
        kept = "filter(zip_with(quotas, drawn, (q, d) -> named_struct('source_no', q.source_no, 'quota', {})), q -> q.quota > 0)"
        nodes = half.select(F.explode(F.expr(f"""if(left = 0, array(named_struct('shard', shard, 'shards', shards, 'quotas', quotas)), array(
            named_struct('shard', shard, 'shards', left, 'quotas', {kept.format('d')}),
            named_struct('shard', shard + left, 'shards', shards - left, 'quotas', {kept.format('q.quota - d')})))""")).alias("node")).select("node.*")
    return nodes.select("shard", F.explode("quotas").alias("q")).select("shard", "q.*")


def place_documents(docs: DataFrame, sources: DataFrame, share: float = 1.5, repeats: int = 2,
                    shard_words: int = 10_000_000, seed: int = 0) -> DataFrame:
    """For each row of ``docs`` (key, source, size, mark) the shards that take it.

    ``sources`` has the weight of each source; see ``source_targets``. A document is taken
    whole or not at all, up to ``repeats`` times, and a source's taken words differ from its target by
    half a document at most. Returns the rows with ``source_size``, ``target`` and ``shards``, an array with one item
    for each time that the document is taken. Documents without words are not taken. A null source is a
    source, keys may be null or repeated, rows equal in all columns are separate documents,
    and an empty table gives no rows. ``mark`` tells documents with one key apart.
    """
    targets = materialize(source_targets(sources, share, repeats).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumnRenamed("source", "of"), "targets")
    words = targets.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(words / shard_words))
    block = max(1.0, words / (shards * BLOCKS))
    quotas = targets.withColumn("blocks", F.ceil(F.col("target") / block)).drop("source_size", "weight")
    dealt = split_quotas(quotas.select("source_no", F.col("blocks").alias("quota")), shards, seed)
    until = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    turns = dealt.withColumn("until", until).select("source_no", "shard", F.explode(F.sequence(
        F.col("until") - F.col("quota"), F.col("until") - 1)).alias("turn"))

    at = F.col("copy") * F.col("source_size") + F.col("start")
    row = ["key", "source", "size", "mark", "twin", "source_size", "target"]
    copies = (ordered_documents(docs, seed).join(lookup(targets.drop("weight")), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("at", at)
              .withColumn("blocks", F.ceil(F.col("target") / block))
              .withColumn("block", F.least(F.floor(F.col("at") / block), F.col("blocks") - 1))
              .withColumn("turn", F.when((F.col("size") > 0) & (F.col("at") + F.col("size") / 2 < F.col("target")),
                                         F.expr(f"(block * {PRIME} + source_no + {seed}) % blocks"))))
    return (copies.join(lookup(materialize(turns, "turns")), ["source_no", "turn"], "left")
            .groupBy(row).agg(F.sort_array(F.collect_list("shard")).alias("shards")).drop("twin"))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``source``, ``size`` in words and ``mark``, a digest of the text, of each document."""
    return materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                                   F.xxhash64(text).alias("mark")), "sizes")


def mixed_texts(docs: DataFrame, placed: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 0) -> DataFrame:
    """The mix: ``shard``, key, source and text of each time that a document is taken.

    Each shard lies in one partition, in an order drawn by hash.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), F.col(source).alias("source"), F.col(text).alias("text"))
    texts = texts.groupBy("key", "mark", "source").agg(F.first("text").alias("text"))  # equal rows are placed one by one
    taken = placed.select(F.col("key").alias("k"), F.col("mark").alias("m"), F.col("source").alias("s"), F.posexplode("shards").alias("copy", "shard"))
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("mark") == F.col("m")) & F.col("source").eqNullSafe(F.col("s"))
    return (texts.join(taken, same).withColumn("place", F.xxhash64("key", "mark", "copy", F.lit(seed + 1)))
            .repartition("shard").sortWithinPartitions("shard", "place")
            .select("shard", F.col("key").alias(key), F.col("source").alias(source), F.col("text").alias(text)))
