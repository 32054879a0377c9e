"""Find benchmark items in documents, also with other numbers, names or units.

Numbers, names and units of all texts become typed placeholders, so a question and its
re-parameterised copy have the same template. Windows of words are joined by hash, both as
they are and as templates. Where only the templates match, the values behind the placeholders
must correspond: one value of the item always stands for one value of the document. Windows that hold other values are
left out, the rest of the copy counts.
Everything is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import materialize

#: Words in a window, and how many of them must not be placeholders for its template to tell anything.
WINDOW, LEAST_WORDS = 8, 5
#: Windows in a row that are a leak however long the item is: twenty words.
PASSAGE = 13
#: Windows of the benchmark that are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 500_000

# Placeholders and marks are control characters, which texts do not use as words.
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
UNITS = ("mm|cm|m|km|in|ft|yd|mi|mg|g|kg|t|oz|lb|lbs|ml|l|s|min|h|hr|hrs|ms|hz|w|kw|v|a|j|kj|n|pa|k|c|f|"
         "meters?|metres?|miles?|inches|feet|grams?|kilograms?|pounds?|liters?|litres?|seconds?|minutes?|hours?|days?|"
         "weeks?|months?|years?|dollars?|euros?|cents?|percent")
DIGITS = r"\p{N}+(?:[.,]\p{N}+)*"


def marked_words(text: Column) -> Column:
    """The words of a text in lower case, with a mark before each number, name and unit.

    A name is a capitalised word within a sentence; a unit is one of a fixed list after a number.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), NUMBER + NAME + UNIT, "   ")
    names = F.regexp_replace(plain, r"(\p{Lu}(?<=[\p{Ll}\p{N},;:]\s\p{Lu})\p{Ll}+)(?!\p{L})", f"{NAME}$1")
    units = F.regexp_replace(names, rf"(\p{{N}}\s?)((?i:{UNITS}))(?![\p{{L}}\p{{N}}])", f"$1{UNIT}$2")
    numbers = F.regexp_replace(units, f"({DIGITS})", f"{NUMBER}$1")
    return F.regexp_extract_all(F.lower(numbers), F.lit(rf"({NUMBER}{DIGITS}|[{NAME}{UNIT}]?\p{{L}}+)"), 1)


def is_slot(word: Column) -> Column:
    """Whether a marked word is a number, name or unit."""
    return word < "\x04"


def real(word: Column) -> Column:
    """A marked word without its mark."""
    return F.when(is_slot(word), F.substring(word, 2, 1_000_000)).otherwise(word)


def _hashed(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``words``, and the hash of each word as it is (``plain``) and in the template (``shape``)."""
    words = rows.select(*keys, marked_words(F.col("text")).alias("words"))
    return words.select(*keys, "words", F.transform("words", lambda w: F.xxhash64(real(w))).alias("plain"),
                        F.transform("words", lambda w: F.xxhash64(F.when(is_slot(w), F.substring(w, 1, 1)).otherwise(w))).alias("shape"))


def _part(words: str) -> Column:
    """The words of the window at ``place``."""
    return F.slice(words, F.col("place") + 1, F.col("length"))


def _places() -> Column:
    """The places of all windows of ``length`` words."""
    return F.explode(F.when(F.size("words") >= F.col("length"), F.sequence(F.lit(0), F.size("words") - F.col("length"))))


def item_windows(items: DataFrame) -> DataFrame:
    """Each window of each item, with the hashes under which documents may hold it.

    An item with fewer words than a window is one window. ``window`` is the hash of the words as
    they are, ``slots`` holds the values behind placeholders and null for other words, and
    ``telling`` windows have enough other words to be known by their template. The template of a
    short item without enough of them stands only for whole texts.
    """
    sized = _hashed(items, "item").withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0")
    windows = sized.select("*", _places().alias("place")).select(
        "item", "length", F.col("place").alias("at"), F.xxhash64(_part("plain")).alias("window"), F.xxhash64(_part("shape")).alias("shape"),
        F.transform(_part("words"), lambda w: F.when(is_slot(w), real(w))).alias("slots"))
    telling = F.size(F.filter("slots", lambda v: v.isNull())) >= LEAST_WORDS
    return windows.select("item", "length", "at", "window", "slots", telling.alias("telling"), F.array_distinct(F.array_compact(F.array(
        "window", F.when(telling, F.col("shape")).when(F.col("length") < WINDOW, F.xxhash64("shape", F.lit("whole")))))).alias("hashes"))


def document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc``, ``copy``, ``place``, ``hash`` and ``real`` (the hash of the words as they are) for windows of all ``lengths``."""
    sized = _hashed(docs, "doc", "copy").withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    windows = sized.select("*", _places().alias("place")).select(
        "*", F.xxhash64(_part("plain")).alias("real"), F.xxhash64(_part("shape")).alias("form"))
    hashes = F.when(F.size("words") < WINDOW, F.array("real", "form", F.when(F.size("words") == F.col("length"), F.xxhash64("form", F.lit("whole")))))
    return windows.withColumn("hash", F.explode(hashes.otherwise(F.array("real", "form"))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", least: float = 0.25, passage: int = PASSAGE) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns: ``key``, ``item``, ``n_windows`` (distinct windows of the item that were found), ``n_words``
    (words that so many overlapping windows have), ``covered`` and ``altered`` (values in them differ from the item's). ``covered`` is the share
    found of all windows, or of those with five words besides placeholders if that is more. It is
    at least ``least``, unless ``passage`` windows in a row were found. Windows with fewer such words are found only word for word. An item of
    fewer than eight words is found wherever a text holds all of it, even if it is a single word.
    Null and empty texts contain nothing and are found nowhere. Rows with the same key count as
    one document.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("copy"))
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))

    asked = materialize(item_windows(items), "item-windows")
    totals = asked.groupBy("item").agg(F.countDistinct("window").alias("windows"), F.max("length").alias("length"),
                                       F.countDistinct(F.when(F.col("telling"), F.col("window"))).alias("telling_windows"))
    lengths = sorted({WINDOW} | {r["length"] for r in asked.select("length").distinct().collect()})
    known = asked.select("item", "at", "window", "telling", F.explode("hashes").alias("hash"))
    lookup = F.broadcast(known) if known.count() <= MOST_BROADCAST else known
    changed = F.col("real") != F.col("window")
    found = materialize(document_windows(docs, lengths).join(lookup, "hash").where((F.col("hash") == F.col("window")) | changed)
                        .select("doc", "copy", "item", (F.col("place") - F.col("at")).alias("shift"), "at", "window", "telling",
                                changed.alias("changed"), _part("words").alias("there")), "found-windows")

    # A run is one copy of an item in a text: windows with the same shift between the two.
    run = ["copy", "item", "shift"]
    doubtful = found.where("changed").select(*run).distinct()
    values = (found.drop("doc", "window", "telling").distinct().join(doubtful, run, "left_semi").join(asked.select("item", "at", "slots"), ["item", "at"])
              .select(*run, "at", "changed", F.explode(F.arrays_zip(F.col("slots").alias("here"), "there")).alias("v"))
              .select(*run, "at", "changed", F.col("v.here").alias("here"), real(F.col("v.there")).alias("there")).where("here IS NOT NULL"))
    mixed = values.groupBy(*run, "here").agg(F.min("there").alias("low"), F.max("there").alias("high")).where("low <> high")
    rejected = values.where("changed").join(mixed.select(*run, "here"), [*run, "here"], "left_semi").select(*run, "at").distinct()
    kept = found.join(rejected, [*run, "at"], "left_anti")
    ends = kept.select("copy", "item", "shift", "at").distinct().groupBy(*run).agg(F.sort_array(F.collect_list("at")).alias("ats"))
    # In sorted places without gaps, the one ``passage`` - 1 further on is that much larger.
    long_runs = ends.where(F.exists(F.arrays_zip("ats", F.slice("ats", passage, F.size("ats")).alias("later")),
                                    lambda p: p["later"] - p["ats"] == passage - 1)).select("copy", "item").distinct()
    passages = long_runs.withColumn("passage", F.lit(True))
    return (kept.join(passages, ["copy", "item"], "left")
            .groupBy("doc", "item", "window", "telling").agg(F.bool_or("changed").alias("changed"), F.bool_or("passage").alias("passage"))
            .groupBy("doc", "item").agg(F.count("*").alias("n_windows"), F.count_if("telling").alias("n_telling"),
                                        F.bool_or("changed").alias("altered"), F.bool_or("passage").alias("passage"))
            .join(totals, "item")
            .withColumn("covered", F.greatest(F.col("n_windows") / F.col("windows"),
                                              F.try_divide(F.col("n_telling"), F.col("telling_windows"))))
            .where((F.col("covered") >= least) | F.col("passage"))
            .select(F.col("doc").alias(key), F.col("item").alias(item), "n_windows",
                    (F.col("length") + F.col("n_windows") - 1).alias("n_words"), "covered", "altered"))
