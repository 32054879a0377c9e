"""Byte-pair encoding of texts to token ids and back, from a published tokenizer file.

Every word keeps its parts and the merge ranks of adjacent parts in two short arrays. The
lowest rank is looked up, the boundary behind it deleted and the ranks beside it refreshed,
until no adjacent parts merge. Words repeat, so their ids are remembered within a task.

Token ids are stored packed: little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.batches import Remembered

#: A merge is one number: its rank, which orders it, and in the lowest bits the id of the merged part.
BITS = 20
MASK = (1 << BITS) - 1
NO_MERGE = 1 << 60
#: Longer words are merged with a priority queue; scanning an array would take quadratic time.
LONG_WORD = 400
#: What separates words. str.split() is faster, but also cuts at the control characters U+001C to U+001F.
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in letters)
    letters |= {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordCodec:
    """Encoder and decoder for vocabularies of lower-case words with an end-of-word mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        steps = [s["type"] for s in settings["normalizer"]["normalizers"]]
        splits = settings["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"] \
                or settings["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError(f"{path} does not describe a lower-case word vocabulary")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.merges = {vocabulary[a] << BITS | vocabulary[b]: (i + 1) << BITS | vocabulary[a + b]
                       for i, (a, b) in enumerate(model["merges"])}
        letters = byte_letters()
        self.inner, self.last = [vocabulary[x] for x in letters], [vocabulary[x + end] for x in letters]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = [t for t, _ in sorted([*vocabulary.items(), *self.special.items()], key=lambda x: x[1])]
        self.words, self.parts = Remembered(self._word, 200_000), Remembered(self._part, 100_000)

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text. Special strings in the text become their own tokens."""
        if "<|" not in text:
            return self._plain(text)
        parts = self.specials.split(text)
        return b"".join(np.uint32(self.special[p]).tobytes() if i % 2 else self._plain(p)
                        for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The tokens, special ones included, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _plain(self, text: str) -> bytes:
        # Each capital sigma becomes the ordinary small one, also at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = WHITE_SPACE.split(text) if SEPARATOR_CONTROLS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def _word(self, word: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(word)))

    def _part(self, part: str) -> bytes:
        data = part.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        packed = array("I", self._merge_long(ids) if len(ids) > LONG_WORD else self._merge(ids))
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _merge(self, parts: list[int]) -> list[int]:
        """The parts of a word between the boundaries that are left when nothing more merges."""
        rank = self.merges.get
        ranks = [rank(a << BITS | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            i = ranks.index(lowest)
            parts[i] = lowest & MASK
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << BITS | parts[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << BITS | parts[i + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a very long word, its parts linked and its pairs in a queue."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        rank = self.merges.get
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a << BITS | b))]
        heapq.heapify(queue)
        while queue:
            merged, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = merged & MASK, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    a, b = parts[left], parts[after[left]]
                    if r := rank(a << BITS | b):
                        heapq.heappush(queue, (r, left, a, b))
        return [p for p in parts if p >= 0]


CODECS: dict[str, WordCodec] = {}


def codec(path: str) -> WordCodec:
    """The codec of a vocabulary file, read once in each Python worker."""
    if path not in CODECS:
        CODECS[path] = WordCodec(path)
    return CODECS[path]


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` plus the packed token ids of the whole ``text`` and their number, ``n_tokens``.

    A null text counts as an empty one, which has no tokens. Columns of ``docs`` with the
    names of the new ones are replaced. ``path`` must be readable on every machine.
    """
    kept = docs.drop(ids, "n_tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            packed = [own.encode(t) if t else b"" for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64())],
                names=[*batch.schema.names, ids, "n_tokens"])

    schema = kept.withColumn(ids, F.lit(b"")).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return kept.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` plus the text that its packed token ids stand for; null ids: an empty text."""
    kept = encoded.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            texts = [own.decode(p) if p else "" for p in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text])

    return kept.mapInArrow(decode, kept.withColumn(text, F.lit("")).schema)
