"""A text quality classifier learned without labels.

Several simple heuristics each vote for or against a document, or abstain. Expectation-
maximisation over the counted vote patterns estimates how accurate each heuristic is, and
with that the probability that a document with given votes is good. These probabilities
are the labels of a linear scorer over hashed trigrams of character kinds, which judges every text. Letters
count by kind only, so the scorer learns how texts look and not their language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = "g", "-", "b"
FEATURES = 1 << 12
REPEATED = b"\x01\x01\x01"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123)) + bytes(range(128, 256))  # letters beyond ASCII are mostly small ones
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~"
#: Letters as "a" or "A" and digits as "0"; other ASCII characters stay.
KINDS = bytes(ord("A" if b in UPPER else "a" if b in LOWER else "0" if 48 <= b <= 57 else chr(b)) for b in range(256))
SHORT = 20  # bytes besides white space, of texts too short for an opinion
WORD_ENDS = frozenset(UPPER + LOWER + b"0123456789.,;:?)\"'")


def _vote(value: float, good: float, bad: float) -> str:
    """Good up to ``good``, bad from ``bad``, no opinion between."""
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


def votes(text: str | None) -> str:
    """One letter for each heuristic. A text without words is voted bad by all."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return BAD * 7

    def share(chars: bytes, of: int) -> float:
        return (len(data) - len(data.translate(None, chars))) / max(1, of)

    printed = sum(map(len, words))
    if printed < SHORT:
        return ABSTAIN * 7
    lines = [line for line in data.split(b"\n") if len(line) > 20]
    upper, lower = share(UPPER, 1), share(LOWER, 1)
    triples = len(words) - 2
    return "".join((
        _vote(share(SYMBOLS, printed), 0.01, 0.06),
        _vote(upper / max(1.0, upper + lower), 0.15, 0.5),
        _vote(share(b"!", len(words)), 0.05, 0.3),
        _vote(share(b"|", len(words)), 0.01, 0.2),
        _vote(1 - sum(w[-1] in WORD_ENDS for w in words) / len(words), 0.05, 0.3),
        _vote(1 - (upper + lower) / printed, 0.12, 0.3),
        ABSTAIN if triples < 30 else _vote(1 - len(set(zip(words, words[1:], words[2:]))) / triples, 0.1, 0.5)
        if len(lines) < 4 or len(set(lines)) > len(lines) / 2 else BAD,
    ))


def weigh_patterns(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a document is good, for each vote pattern.

    Expectation-maximisation over one class of good documents and one kind of bad documents
    for each heuristic, which is where its votes against a document count at first. For every
    class it estimates how often each heuristic votes for or against; abstaining tells nothing.
    """
    names = sorted(patterns)
    if not names:
        return {}
    weight = np.array([patterns[p] for p in names], float)
    cast = np.array([[(v == x) for x in (GOOD, BAD)] for p in names for v in p], float).reshape(len(names), -1, 2)
    against = cast[:, :, 1].T
    member = np.vstack([~against.any(0), against / np.maximum(1, against.sum(0))])
    for _ in range(rounds):
        classes = member * weight
        share = (classes.sum(1) + 1) / (weight.sum() + len(classes))
        told = np.einsum("cp,phv->chv", classes, cast) + 0.5
        told /= told.sum(2, keepdims=True)
        logs = np.log(share)[:, None] + np.einsum("phv,chv->cp", cast, np.log(told))
        member = np.exp(logs - logs.max(0))
        member /= member.sum(0)
    return dict(zip(names, member[0].tolist()))


def trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed feature at each position of some bytes, from it and the two bytes that follow."""
    x = data.astype(np.uint32)
    h = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA6B) + x[2:] * np.uint32(0xC2B2AE35)
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - 12)


def _padded(text: str | None) -> bytes:
    """The kinds of a text's bytes, and a mark for each word that repeats the one before, which trigrams cannot see."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    return b"\n" + data.translate(KINDS) + b"\n" + REPEATED * sum(map(eq, words, words[1:])) + b"\n\n"


@dataclass
class Scorer:
    """Weights of the hashed trigrams and a bias; the mean weight of a text is its score."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good, from all of its characters."""
        data = [_padded(t) for t in texts]
        sizes = np.array([len(d) for d in data])
        joined = np.frombuffer(b"".join(data) + b"\n\n", np.uint8)
        sums = np.add.reduceat(self.weights[trigrams(joined)], np.cumsum(sizes) - sizes, dtype=np.float64)
        return 1 / (1 + np.exp(-np.clip(sums / sizes + self.bias, -50, 50)))


def train(counts: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.05) -> Scorer:
    """Logistic regression on the shares of hashed trigrams.

    Both classes weigh the same while the weights are fitted; the bias then gets their real shares back.
    ``counts`` are single-precision numbers and scaled in place, so there is one such table in memory.
    """
    squares = np.zeros(counts.shape[1], np.float32)
    for row in counts:
        squares += row ** 2
    scale = np.sqrt(len(counts)) / np.sqrt(squares + 1e-6)
    x = np.multiply(counts, scale, out=counts, casting="same_kind")
    labels = labels.astype(np.float32)
    balance = labels / max(labels.sum(), 1e-9) + (1 - labels) / max((1 - labels).sum(), 1e-9)
    balance /= balance.sum()
    w, bias = np.zeros(x.shape[1], np.float32), 0.0
    moments = np.zeros((2, x.shape[1] + 1))
    for i in range(1, rounds + 1):
        miss = (balance * (1 / (1 + np.exp(-np.clip(x @ w + bias, -50, 50))) - labels)).astype(np.float32)
        slope = np.append(miss @ x + 1e-5 * w, miss.sum())
        moments = np.stack([0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope ** 2])
        step = rate * (moments[0] / (1 - 0.9 ** i)) / (np.sqrt(moments[1] / (1 - 0.999 ** i)) + 1e-8)
        w, bias = w - step[:-1].astype(np.float32), bias - step[-1]
    odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
    return Scorer((w * scale).astype(np.float32), float(bias + np.log(odds)))


def learn_quality(docs: DataFrame, text: str = "text", sample: int = 4000) -> Scorer | None:
    """Learn a scorer from ``docs``; None if there are no documents.

    The votes of all documents are counted. The scorer itself is fitted on about ``sample``
    documents, drawn by the hash of their text, of which only trigram counts reach the driver.
    """
    texts = docs.select(F.col(text).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(t) for t in batch.column(0).to_pylist()], pa.string())],
                                             names=["pattern"])

    counted = texts.mapInArrow(vote, "pattern string").groupBy("pattern").count().collect()
    patterns = {r["pattern"]: r["count"] for r in counted}
    if not patterns:
        return None
    believed = weigh_patterns(patterns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_pylist()
            found = [np.unique(trigrams(np.frombuffer(_padded(t), np.uint8)), return_counts=True) for t in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([votes(t) for t in rows], pa.string()),
                 pa.array([places.astype(np.uint16).tobytes() for places, _ in found], pa.binary()),
                 pa.array([(n / n.sum()).astype(np.float32).tobytes() for _, n in found], pa.binary())],
                names=["pattern", "places", "shares"])

    spread = 1_000_000
    part = min(spread, -(-sample * spread // sum(patterns.values())))
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(spread)) < part)
    # Copies of one text are drawn together; one of each is enough, and the limit keeps the bound.
    rows = drawn.distinct().limit(2 * sample).mapInArrow(count, "pattern string, places binary, shares binary").collect()
    if not rows:
        return Scorer(np.zeros(FEATURES, np.float32), 0.0)
    shares = np.zeros((len(rows), FEATURES), np.float32)
    for own, r in zip(shares, rows):
        own[np.frombuffer(r["places"], np.uint16)] = np.frombuffer(r["shares"], np.float32)
    return train(shares, np.array([believed[r["pattern"]] for r in rows]))


def judge_quality(docs: DataFrame, scorer: Scorer | None, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` plus ``quality_score`` (0 to 1) and ``accepted``, true from ``least`` on.

    A text that is null or has no words scores 0. Columns with the new names are replaced.
    """
    kept = docs.drop("quality_score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = batch.column(text).to_pylist()
                scores = shared.value.score(texts)
                scores[[not (t and t.strip()) for t in texts]] = 0
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(scores, pa.float64()), pa.array(scores >= least)],
                    names=[*batch.schema.names, "quality_score", "accepted"])

    schema = kept.withColumn("quality_score", F.lit(0.0)).withColumn("accepted", F.lit(True)).schema
    return kept.mapInArrow(judge, schema)
