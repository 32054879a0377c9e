"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text is built; it recognises every
substring of that text. A new text is read through it and cut wherever the longest match
ends. The language whose text needs the fewest phrases for it, weighted by what it costs to
name a phrase, describes the text best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Letters are read in segments of this length, many segments side by side.
SEGMENT = 512
#: Phrases of a text that may be as short as they like.
FREE_PHRASES = 4
SPACE, OTHER = 0, 1  # codes of runs without letters, and of letters that no language uses
LETTERS = np.fromiter((OTHER if chr(i).isalpha() else SPACE for i in range(0x110000)), np.uint16, 0x110000)


def suffix_automaton(codes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(from, code, to) of all transitions and the number of states; state 0 is the start.

    States are numbered by the length of their longest string, so the busy ones lie together.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in following[state]:
            following[state][code] = new
            state = link[state]
        if state >= 0:
            target = following[state][code]
            if length[target] != length[state] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and following[state].get(code) == target:
                    following[state][code] = copy
                    state = link[state]
                link[target], target = copy, copy
            link[new] = target
        last = new
    place = np.empty(len(length), np.int64)
    place[np.argsort(length, kind="stable")] = np.arange(len(length))
    source = np.repeat(place, [len(f) for f in following])
    code = np.fromiter((c for f in following for c in f), np.int64, len(source))
    target = place[np.fromiter((t for f in following for t in f.values()), np.int64, len(source))]
    return source, code, target, len(length)


class Transitions:
    """A hash table from state and code to the next state; the memory follows the number of transitions."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray):
        bits = max(4, (3 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.targets = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32)
        place = self.place(keys)
        while len(keys):
            free = self.keys[place] < 0
            self.keys[place[free]] = keys[free]  # of several the last stays
            stored = self.keys[place] == keys
            self.targets[place[stored]] = targets[stored]
            keys, targets, place = keys[~stored], targets[~stored], (place[~stored] + 1) & self.last

    def place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def step(self, keys: np.ndarray) -> np.ndarray:
        """The next states, 0 where there is none."""
        place = self.place(keys)
        there = self.keys[place]
        found = np.where(there == keys, self.targets[place], 0)
        moved = np.flatnonzero((there != keys) & (there >= 0))
        while len(moved):
            place[moved] = (place[moved] + 1) & self.last
            there = self.keys[place[moved]]
            same = there == keys[moved]
            found[moved[same]] = self.targets[place[moved[same]]]
            moved = moved[~same & (there >= 0)]
        return found


class Parser:
    """The automata of all languages in one transition table."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        alphabet = sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})
        self.codes = LETTERS.copy()
        self.codes[[ord(c) for c in alphabet]] = np.arange(len(alphabet)) + 2
        self.width = len(alphabet) + 2
        #: State 0 of the joined table has no transitions: a phrase begins after it.
        first, keys, targets = [1], [], []
        self.start = np.zeros((len(self.languages), self.width), np.int32)
        for k, language in enumerate(self.languages):
            source, code, target, states = suffix_automaton(self.read(samples[language]).tolist())
            keys.append((source + first[-1]) * self.width + code)
            targets.append(target + first[-1])
            self.start[k, code[source == 0]] = targets[-1][source == 0]
            first.append(first[-1] + states)
        self.table = Transitions(np.concatenate([*keys, []]).astype(np.int64), np.concatenate([*targets, []]).astype(np.int32))
        #: Bits that name a phrase: a place in the labelled text.
        self.bits = np.log2(np.maximum(2, np.diff(first)))

    def read(self, text: str) -> np.ndarray:
        """Codes of a text: its letters in lower case, one space for each run of other characters."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        repeated = np.zeros(len(codes), bool)
        repeated[1:] = (codes[1:] == SPACE) & (codes[:-1] == SPACE)
        return codes[~repeated]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each language (column) needs for each text (row), segment by segment."""
        lengths = np.array([len(t) for t in texts])
        counts = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), counts)
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        if not len(owner):
            return out
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        size = np.minimum(lengths[owner] - within * SEGMENT, SEGMENT)
        begin = np.repeat(np.cumsum(lengths) - lengths, counts) + within * SEGMENT
        order = np.argsort(-size, kind="stable")  # the segments that go on are then in front
        size, begin, owner = size[order], begin[order], owner[order]
        codes = np.concatenate(texts).astype(np.int32)
        going = np.searchsorted(-size, -np.arange(size[0]), side="left")
        state = np.zeros((len(self.languages), len(size)), np.int32)
        found = np.zeros_like(state)
        for i in range(size[0]):
            n = going[i]
            code = codes[begin[:n] + i]
            now = self.table.step((state[:, :n].astype(np.int64) * self.width + code).ravel()).reshape(-1, n)
            ended = now == 0
            found[:, :n] += ended
            state[:, :n] = np.where(ended, self.start.take(code, 1), now)
        for k, row in enumerate(found):
            out[:, k] = np.bincount(owner, row, len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """The language of each text, its probability among the learned ones, and the bits a letter it takes.

        The first phrases are not counted for the bits, so that short texts do not seem strange.
        """
        codes = [self.read(t or "") for t in texts]
        known = np.array([bool(c.any()) for c in codes], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        bits = self.phrases(codes) * self.bits
        chance = np.exp2(bits.min(1, keepdims=True) - bits)
        best = bits.argmin(1)
        score = 1 / chance.sum(1)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, score, 0.0).tolist(),
                [max(0.0, b.min() - FREE_PHRASES * self.bits.max()) / max(1, len(c)) for b, c in zip(bits, codes)])


PARSERS: dict[int, Parser] = {}


def learn_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", texts: int = 200,
                    letters: int = 60_000) -> dict[str, str]:
    """Text of each language for its automaton: whole texts with ``letters`` characters together.

    Different texts are drawn by their hash, so the sample is the same in each run, and copies count
    once. Its size is bounded: at most ``texts`` texts, none longer than ``letters``.
    Rows without language or text teach nothing.
    """
    drawn = F.xxhash64(text)
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).cast("string").alias("lang"), F.length(text).alias("size"), drawn.alias("drawn"))
    order = Window.partitionBy("lang").orderBy("drawn")
    first = (rows.where(F.col("size") <= letters).distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
             .withColumn("before", F.sum("size").over(order) - F.col("size")).where(F.col("before") < letters))
    known = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), drawn.alias("drawn"))
    sample: dict[str, dict[int, str]] = {}
    for row in known.join(F.broadcast(first.select("lang", "drawn")), ["lang", "drawn"]).dropDuplicates(["lang", "drawn"]).collect():
        sample.setdefault(row["lang"], {})[row["drawn"]] = row["text"]
    return {k: "\n".join(v[i] for i in sorted(v)) for k, v in sorted(sample.items())}


def usual_bits(samples: dict[str, str]) -> float:
    """The most bits a letter that text of a learned language takes, with a margin of half as much.

    Each sample is read by what its first half taught, in pieces of a few hundred letters. A phrase
    for every four letters is always usual.
    """
    halves = {k: (v[:len(v) // 2], v[len(v) // 2:]) for k, v in samples.items()}
    parser = Parser({k: first for k, (first, _) in halves.items()})
    pieces = [second[i:i + 400] for _, second in halves.values() for i in range(0, len(second), 400)]
    return float(max([0.0, *(1.5 * b for b in parser.predict(pieces)[2]), *(parser.bits / 4)]))


def identify_languages(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score``, the probability of that language, and ``bits``.

    ``bits`` is what a letter of the text takes in that language; text of none of the learned
    languages takes more than ``usual_bits``. Equal texts have equal results, and texts may be of any length.

    Every whole text is read. A text that is null or has no letter gets "und" and 0; so does
    every text when nothing was learned. Of equally good languages the first by name wins.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    kept = docs.drop("lang_pred", "score", "bits")
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        mark = hash(tuple(sorted(learned.items())))
        if mark not in PARSERS:
            PARSERS.clear()
            PARSERS[mark] = Parser(learned)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                names, scores, bits = PARSERS[mark].predict(batch.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(bits, pa.float64())],
                    names=[*batch.schema.names, "lang_pred", "score", "bits"])

    schema = kept.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).withColumn("bits", F.lit(0.0)).schema
    return kept.mapInArrow(identify, schema)
