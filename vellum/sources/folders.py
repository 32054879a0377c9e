"""A folder of files as a Spark data source: every file at any depth, however it is named.

Spark's own file sources pass over empty files and names that start with a dot or an underscore.
This one lists the folder itself and deals the files to tasks by size. Tasks read files in blocks, so
a file may be larger than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vellum.sources.stores import Store

#: Bytes and files that one task reads, unless a single file is larger.
TASK_BYTES, TASK_FILES = 128 << 20, 5_000


@dataclass
class Files(InputPartition):
    """Files that one task reads: names, sizes and times of change."""

    listed: list[tuple[str, int, datetime]]


def deal(listed: list[tuple[str, int, datetime]]) -> list[Files]:
    """Files in order, as many to each task as its limits allow."""
    tasks, size = [Files([])], 0
    for name, length, changed in listed:
        if tasks[-1].listed and (size + length > TASK_BYTES or len(tasks[-1].listed) == TASK_FILES):
            tasks.append(Files([]))
            size = 0
        tasks[-1].listed.append((name, length, changed))
        size += length
    return tasks


class FolderReader(DataSourceReader):
    def __init__(self, path: str, content: bool):
        self.store, self.content = Store(path), content

    def partitions(self) -> list[Files]:
        return deal(self.store.list())

    def read(self, partition: Files) -> Iterator[tuple]:
        for listed, _, changed in partition.listed:
            name = listed or self.store.root.rsplit("/", 1)[-1]
            if self.content:
                content = b"".join(self.store.blocks(listed))
                yield name, len(content), hashlib.sha256(content).hexdigest(), changed, content
            else:
                length, digest = 0, hashlib.sha256()
                for block in self.store.blocks(listed):
                    length += len(block)
                    digest.update(block)
                yield name, length, digest.hexdigest(), changed


class FolderSource(DataSource):
    """Options: ``path``, and ``content`` = true for the bytes of each file."""

    @classmethod
    def name(cls) -> str:
        return "vellum-folder"

    def _content(self) -> bool:
        return self.options.get("content", "false") == "true"

    def schema(self) -> str:
        return "path string, byte_length long, sha256 string, modified_at timestamp" + ", content binary" * self._content()

    def reader(self, schema: object) -> FolderReader:
        return FolderReader(self.options["path"], self._content())


def read_folder(spark: SparkSession, path: str, content: bool = False) -> DataFrame:
    """``path``, ``byte_length``, ``sha256`` and ``modified_at`` of every file below a folder.

    With ``content`` also its bytes. Paths are relative to the folder and exactly as stored. Empty and
    hidden files count, folders do not. If ``path`` is a file, the result is one row with its
    name. An unknown scheme or a missing folder fails at once.
    """
    spark.dataSource.register(FolderSource)
    return spark.read.format(FolderSource.name()).option("content", str(content).lower()).load(path)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder as they would be published: ``path``, ``byte_length`` and ``sha256``."""
    return read_folder(spark, path).select("path", "byte_length", "sha256")
