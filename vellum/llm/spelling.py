"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

The vocabulary is an acceptor, a minimal automaton of its words. Composed with a transducer
that changes exactly one letter, and with the acceptor again, it accepts the pairs of near
words. One edit leaves one half of a word as it was. So the composition is cut by its initial
states: the states that words with an equal first half have reached, and in the reversed
acceptor those with an equal last half. Each is enumerated on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.batches import lookup
from vellum.session import materialize

#: A run of letters, the Latin ones up to U+00FF.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it sends them on.
HELD = 250_000
#: Words from which an initial state is split again. One with a single free letter is never
#: split and has at most the square of the alphabet.
CROWD = 2_000


def lower_ascii(word: str) -> str:
    """A word with A-Z, and no other letters, in lower case."""
    return word.lower() if word.isascii() else word.encode().lower().decode()


def count_words(docs: DataFrame, text: str = "text", letters: int = 5, count: int = 3) -> DataFrame:
    """``word`` and ``n`` of every word with enough letters and occurrences in whole texts."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def send() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(LETTERS.findall(value or ""))
                if len(counts) > HELD:
                    yield send()
                    counts.clear()
        yield send()

    def lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(lower_ascii, batch.column(0).to_pylist()), pa.string()),
                                              batch.column(1)], names=["word", "n"])

    found = docs.select(text).mapInArrow(words, "word string, n long").where(F.length("word") >= letters)
    return (found.mapInArrow(lowered, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= count))


class Acceptor:
    """The minimal deterministic automaton of sorted distinct words; state 0 is the initial one."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final = [words[:1] == [""]]
        self._tails: dict[tuple[int, int], list[str]] = {}
        known: dict[tuple, int] = {}
        path, last = [0], ""
        for word in [*words, ""]:
            same = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                same += 1
            while len(path) > same + 1:  # these states are complete: an equal one may exist
                state = path.pop()
                self.arcs[path[-1]][last[len(path) - 1]] = known.setdefault((self.final[state], *self.arcs[state].items()), state)
            for _ in word[same:]:
                path.append(len(self.arcs))
                self.arcs.append({})
                self.final.append(False)
            if word:
                self.final[path[-1]] = True
            last = word

    def shared(self, x: int, y: int) -> list[str]:
        """The strings that lead from both states to a final state."""
        if (x, y) not in self._tails:
            found, open_pairs = [], [(x, y, "")]
            while open_pairs:
                p, q, tail = open_pairs.pop()
                if self.final[p] and self.final[q]:
                    found.append(tail)
                left, right = self.arcs[p], self.arcs[q]
                open_pairs += [(left[c], right[c], tail + c) for c in left if c in right]
            self._tails[x, y] = found
        return self._tails[x, y]

    def one_edit(self, before: int) -> Iterator[tuple[str, str]]:
        """Pairs of words that the composition with the one-edit transducer accepts, each once.

        The transducer copies letters, then replaces or inserts one, then copies the rest. An
        inserted letter differs from the next one, so that no pair has two paths. The edit is
        among the first ``before`` letters. Where a letter is inserted, the shorter word is first.
        """
        copying = [(0, "")]
        while copying:
            state, path = copying.pop()
            if len(path) >= before:
                continue
            arcs = list(self.arcs[state].items())
            if len(arcs) > 1 or self.final[state]:
                for i, (a, x) in enumerate(arcs):
                    for b, y in arcs[i + 1:]:
                        for tail in self.shared(x, y):
                            yield path + a + tail, path + b + tail
                    for tail in self.shared(state, x):
                        if tail[:1] != a:
                            yield path + tail, path + a + tail
            copying += [(x, path + a) for a, x in arcs]


def near_in_state(words: dict[str, int], shorter: int, before: int) -> dict[str, list]:
    """For the rest of each word: how many others are near, the count and the rest of the best one.

    Pairs of which no word has ``shorter`` letters belong to another initial state.
    """
    found: dict[str, list] = {}
    for a, b in Acceptor(sorted(words)).one_edit(before):
        if len(a) == shorter or len(b) == shorter:
            for word, other in ((a, b), (b, a)):
                rank = (-words[other], other)
                if word not in found:
                    found[word] = [1, rank]
                else:
                    found[word][0] += 1
                    found[word][1] = min(found[word][1], rank)
    return found


#: An initial state: letters of the shorter word of its pairs, the equal first and last letters,
#: and the number of letters among which the edit is. ``free`` is the rest of a word.
STATE = ["letters", "head", "tail", "before"]


def _cut(rows: DataFrame) -> DataFrame:
    """Split initial states in two: the edit is in the second or in the first half of the rest."""
    spare = F.col("letters") - F.length("head") - F.length("tail")
    half = F.floor(spare / 2).cast("int")
    second = F.struct(F.concat("head", F.expr("left(free, half)")).alias("head"), F.col("tail"),
                      (F.col("before") - F.col("half")).alias("before"), F.expr("substring(free, half + 1)").alias("free"))
    first = F.struct(F.col("head"), F.concat(F.expr("right(free, spare - half)"), F.col("tail")).alias("tail"),
                     F.least("before", "half").alias("before"), F.expr("left(free, length(free) - spare + half)").alias("free"))
    return (rows.withColumn("spare", spare).withColumn("half", half)
            .select("letters", "n", F.explode(F.array(second, first)).alias("part"))
            .select("letters", "part.*", "n").where("before > 0"))


def initial_states(vocabulary: DataFrame) -> DataFrame:
    """Each word of (word, n) in the initial states where its near words are, too.

    States are split until none is crowded, so that a common half cannot fill a task.
    """
    whole = vocabulary.select(F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("letters"), F.lit("").alias("head"),
                              F.lit("").alias("tail"), (F.length("word") + 1).alias("before"), F.col("word").alias("free"), "n")
    # Both words of a pair must name the same limit.
    opened = materialize(_cut(whole.withColumn("before", F.col("letters") + 1)), "initial-states")
    done = []
    while True:
        crowded = materialize(opened.where(F.length("head") + F.length("tail") + 1 < F.col("letters"))
                              .groupBy(STATE).count().where(F.col("count") > CROWD).drop("count"), "crowded")
        if crowded.isEmpty():
            break
        done.append(opened.join(lookup(crowded), STATE, "left_anti"))
        opened = materialize(_cut(opened.join(lookup(crowded), STATE)), "initial-states")
    for part in done:
        opened = opened.unionByName(part)
    return opened


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (count and word of the most frequent near word, the first
    in code-point order of several) for the words of (word, n) that have near words."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*STATE, "free", "n"))))
        out: list[tuple] = []
        for (letters, head, tail, before), members in groupby(rows, lambda r: r[:4]):
            words = {r[4]: r[5] for r in members}
            free = letters - len(head) - len(tail)
            if len(words) > 1 and any(len(w) == free for w in words):
                found = near_in_state(words, free, before)
                out += [(head + w + tail, k, -n, head + other + tail) for w, (k, (n, other)) in found.items()]
            if len(out) > 50_000:
                yield packed(out)
                out = []
        yield packed(out)

    def packed(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                          names=["word", "k", "near_n", "near"])

    states = initial_states(vocabulary).select(*STATE, "free", "n").repartition(*STATE).sortWithinPartitions(*STATE)
    found = states.mapInArrow(search, "word string, k long, near_n long, near string").groupBy("word").agg(
        F.sum("k").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.col1")).alias("n"), F.col("best.near").alias("word")).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word of the chain of forms, for the rows of (word, form).

    Chains have no loops. Each pass follows pointers twice as far. Words that have arrived are
    looked up but not joined again, so the root of very many words is no hot key.
    """
    known = going = materialize(forms.select("word", F.col("form").alias("root"), F.lit(False).alias("arrived")), "roots")
    while not going.isEmpty():
        after = known.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("arrived").alias("there"))
        step = materialize(going.drop("arrived").join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.coalesce("there", F.lit(True)).alias("arrived")), "roots")
        known = known.where("arrived").union(step)
        going = step.where("NOT arrived")
    return known.select("word", "root")


def group_spellings(docs: DataFrame, text: str = "text", letters: int = 5, count: int = 3, times: int = 2) -> DataFrame:
    """For each word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of letters with A-Z in lower case, of at least ``letters`` letters and
    ``count`` occurrences in all texts. Two are near if they differ by exactly one inserted,
    deleted or replaced letter. The form of a word is its most frequent near word (of several the first in
    code-point order), if that one occurs at least ``times`` as often; else it is null. ``root``
    is where the forms lead in the end, the word itself without a form.

    Null and empty texts have no words, repeated rows count each time, words may have any length,
    and an empty table gives no rows. Other columns do not matter.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often, or chains of forms could be loops")
    vocabulary = materialize(count_words(docs, text, letters, count), "vocabulary")
    better = F.col("best.n") >= times * F.col("n")
    known = materialize(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.word")).alias("form"), F.when(better, F.col("best.n")).alias("form_n")), "near-words")
    roots = follow_forms(known.where("form IS NOT NULL").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
