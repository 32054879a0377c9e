"""Metadata files: each a JSON array that describes the files of one release.

Values are kept as they are written, since a size ``12`` is valid and ``"12"`` or ``12.0`` is not.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.session import materialize
from vellum.sources.folders import read_folder

TEXT_FIELDS = ("url", "checksum", "file_format", "compression")
BLANKS = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


JSON = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


class Text:
    """Reads a JSON text piece by piece and tells how each value is written."""

    def __init__(self, text: str):
        self.text, self.at = text, BLANKS.match(text).end()

    def takes(self, mark: str) -> bool:
        """Whether ``mark`` comes next; if so it is passed, with the blanks after it."""
        if not self.text.startswith(mark, self.at):
            return False
        self.at = BLANKS.match(self.text, self.at + len(mark)).end()
        return True

    def needs(self, mark: str) -> None:
        if not self.takes(mark):
            raise ValueError(f"no {mark} at character {self.at}")

    def value(self) -> tuple[object, str]:
        """The next value, and its text."""
        start = self.at
        found, end = JSON.raw_decode(self.text, start)
        self.at = BLANKS.match(self.text, end).end()
        return found, self.text[start:end]

    def items(self, last: str) -> Iterator[None]:
        """One step for each item of a list that ``last`` closes; the caller reads the item."""
        if self.takes(last):
            return
        yield
        while self.takes(","):
            yield
        self.needs(last)


def entry(item: str) -> dict[str, str | None]:
    """The fields of one item: texts as they are, the size as it is written. The last of repeated keys counts."""
    found: dict[str, str | None] = {}
    text = Text(item)
    if text.takes("{"):
        for _ in text.items("}"):
            key, _ = text.value()
            text.needs(":")
            value, written = text.value()
            if key == "size":
                found[key] = None if value is None else written
            elif key in TEXT_FIELDS:
                found[key] = value if written.startswith('"') else None
    return found


def entries(content: bytes) -> list[dict[str, str | None]]:
    """The items of a metadata file; ValueError if it is not one JSON array."""
    text = Text(content.decode("utf-8"))
    text.needs("[")
    found = [entry(text.value()[1]) for _ in text.items("]")]
    if text.at < len(text.text):
        raise ValueError(f"text after the array at character {text.at}")
    return found


def _readable(value: str | None) -> str | None:
    """Escapes may name halves of characters, which no text can hold."""
    return value if value is None else value.encode("utf-8", "replace").decode()


def parse_files(files: DataFrame) -> DataFrame:
    """One row for each item of each file (path, content), and one with ``reason`` for a file that is no array."""
    names = ["url", "checksum", "file_format", "compression", "size"]
    fields = pa.schema([("path", pa.string()), ("entry_pos", pa.int32()), *((n, pa.string()) for n in names), ("reason", pa.string())])

    def rows(path: str, content: bytes) -> Iterator[dict]:
        try:
            for i, item in enumerate(entries(content)):
                yield {"path": path, "entry_pos": i} | {k: _readable(v) for k, v in item.items()}
        except (ValueError, RecursionError) as error:
            yield {"path": path, "reason": str(error)}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                yield pa.RecordBatch.from_pylist(list(rows(path, content)), schema=fields)

    return files.select("path", "content").mapInArrow(
        parse, "path string, entry_pos int, " + ", ".join(f"{n} string" for n in names) + ", reason string")


def read_entries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The entries of all metadata files in a folder, and the files that are no JSON array.

    A file is named ``RELEASE_ID.json``. Entries: ``release_id``, ``entry_pos`` (from 0), ``url``,
    ``checksum``, ``file_format`` and ``compression`` where they are strings, and ``size`` as it is
    written. Nothing is judged: an item that is no object has a row without fields. Files
    that are left out: ``path`` and ``reason``. Each file is read once.
    """
    parsed = materialize(parse_files(read_folder(spark, folder, content=True)), "metadata")
    release = F.expr(r"try_cast(regexp_extract(path, '([^/]+)[.]json$', 1) AS bigint)").alias("release_id")
    kept = parsed.where("reason IS NULL").select(release, "entry_pos", *TEXT_FIELDS, "size")
    return kept, parsed.where("reason IS NOT NULL").select("path", "reason")
