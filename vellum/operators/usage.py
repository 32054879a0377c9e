"""How the catalogue is used: what successful downloads say about datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.ranking import row_numbers
from vellum.session import materialize

#: Related artifacts that are named for each.
MOST_RELATED = 10
#: Sets of artifacts whose pairs a task counts.
SETS = 5_000


def fetched_versions(facts: DataFrame, parts: DataFrame) -> DataFrame:
    """The successful download attempts with ``version_uri``, null for files that the catalogue does not list.

    A file that several versions list counts for the greatest of them. The lookup has one row for
    each URL, so a file with very many downloads repeats no rows.
    """
    listed = parts.where("download_url IS NOT NULL").groupBy("download_url").agg(F.max("version_uri").alias("version_uri"))
    return facts.where("outcome = 'fetched'").join(listed, F.col("start_url") == F.col("download_url"), "left")


def _above(levels: int) -> Column:
    return F.regexp_replace("version_uri", rf"(/[^/]*){{{levels}}}$", "")


def usage_report(fetched: DataFrame) -> DataFrame:
    """``downloads``, ``runs`` and ``bytes`` a month of each version, artifact, group and account.

    Downloads of files that the catalogue does not list have a null ``uri``.
    """
    levels = F.when(F.col("version_uri").isNotNull(), F.array("version_uri", _above(1), _above(2), _above(3))).otherwise(
        F.array(F.lit(None).cast("string")))
    return (fetched.select(F.date_format("first_started_at", "yyyy-MM").alias("month"), F.explode(levels).alias("uri"), "run_id", "final_length")
            .groupBy("month", "uri").agg(F.count("*").alias("downloads"), F.countDistinct("run_id").alias("runs"),
                                         F.sum(F.coalesce("final_length", F.lit(0))).alias("bytes")))


def fetched_together(sets: DataFrame) -> DataFrame:
    """``together``, the number of ``runs`` with both, of each pair ``a``, ``b`` in the sorted ``artifacts`` of sets.

    Sets with the same first artifacts come to one task, which sums most of their pairs.
    """
    dealt = sets.repartitionByRange(sets.count() // SETS + 1, "artifacts")
    first = dealt.select("runs", "artifacts", F.posexplode("artifacts").alias("i", "a"))
    return first.select("a", "runs", F.explode(F.expr("slice(artifacts, i + 2, size(artifacts))")).alias("b")).groupBy("a", "b").agg(
        F.sum("runs").alias("together"))


def related_artifacts(fetched: DataFrame, most: int = MOST_RELATED) -> DataFrame:
    """For each artifact the others that the same runs fetched, the most similar first.

    ``similarity`` is the share of runs with both among those with either. Runs that fetched the same
    set of artifacts are counted as one set, and pairs are summed before they are shuffled. Pairs are of
    numbers in the order of the URIs, which are many times as long.
    """
    visits = materialize(fetched.where("version_uri IS NOT NULL").select("run_id", _above(1).alias("uri")).distinct(), "visits")
    names = materialize(row_numbers(visits.select("uri").distinct(), [], [F.col("uri")], "id"), "artifacts")
    runs = visits.join(names, "uri").groupBy("run_id").agg(F.sort_array(F.collect_list("id")).alias("artifacts"))
    sets = materialize(runs.groupBy("artifacts").agg(F.count("*").alias("runs")), "sets")
    alone = materialize(sets.select("runs", F.explode("artifacts").alias("a")).groupBy("a").agg(F.sum("runs").alias("n")), "runs")
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = fetched_together(sets).select("together", F.inline(ways))
    share = F.col("together") / (F.col("n") + F.col("m") - F.col("together"))
    alike = both.join(alone, "a").join(alone.select(F.col("a").alias("b"), F.col("n").alias("m")), "b").withColumn("similarity", share)
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("together"), "b")
    best = alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(names.select(F.col("id").alias("a"), F.col("uri").alias("artifact_uri")), "a").join(
        names.select(F.col("id").alias("b"), F.col("uri").alias("related_uri")), "b").select(
        "artifact_uri", "rank", "related_uri", "together", "similarity")
