"""Folder utilities for any Spark-supported file system: metadata, listings and atomic writes."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

COMMIT_METADATA_FILE = "_COMMITTED"


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self) -> None:
        self._fs.mkdirs(self._child(""))

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and a trailing slash."""
        return f"{self._fs.makeQualified(self._child('')).toString()}/"

    def names(self) -> list[str]:
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(""))
        )

    def sizes(self) -> dict[str, int]:
        """Return the size of each file in bytes, using a single listing call."""
        statuses = self._fs.listStatus(self._child(""))
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def size_of(self, name: str) -> int:
        """Return the size of the file or folder `name` in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        with self.publishing(name) as staging_path:
            stream = self._fs.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._child(""), "fs.capability.paths.concat")

    def concatenate(self, names: Sequence[str], target: str) -> None:
        """Concatenate non-empty files into a new file. Requires native concat support."""
        first, *rest = names
        if rest:
            source_paths = self._gateway.new_array(self._hadoop_path, len(rest))
            source_paths[:] = [self._child(name) for name in rest]
            self._fs.concat(self._child(first), source_paths)
        self.rename(first, target)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(f"cannot publish {self.path_of(new_name)}")
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {self.path_of(name)} to {new_name}")

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `name` if the block succeeds."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        yield self.path_of(staging_name)
        self.rename(staging_name, name)

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))


def require_disjoint_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise ValueError if an output path equals, is nested under or contains the input path."""
    source_uri = Folder(spark, source).uri()
    for output in outputs:
        output_uri = Folder(spark, output).uri()
        if source_uri.startswith(output_uri) or output_uri.startswith(source_uri):
            raise ValueError(f"writing to {output} would change the input {source}")


class ScratchFolder(Folder):
    """A folder that tracks the entries created through this instance and deletes only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._created: set[str] = set()

    def create(self, prefix: str) -> str:
        """Reserve an entry name that is unique across runs."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._created.add(name)
        return name

    def remove_created(self, except_for: set[str]) -> None:
        for name in self._created - except_for:
            self._fs.delete(self._child(name), True)
        self._created &= except_for


@dataclass(frozen=True)
class Version:
    number: int
    name: str
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class VersionStore:
    """Numbered version folders that become visible on commit. Assumes a single writer at a time.

    A version is committed by writing its metadata file last. Each attempt uses a unique folder, so
    partial output from an interrupted run is never read and cannot conflict with a retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = ScratchFolder(spark, path)

    def newest_first(self) -> Iterator[Version]:
        for name in reversed(self.folder.names()):
            match = re.fullmatch(r"v(\d+)-\w+", name)
            if match and self.folder.has(f"{name}/{COMMIT_METADATA_FILE}"):
                metadata = json.loads(
                    self.folder.read_text(f"{name}/{COMMIT_METADATA_FILE}")
                )
                yield Version(int(match[1]), name, self.folder.path_of(name), metadata)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    @contextmanager
    def adding(self) -> Iterator[Version]:
        """Yield the next version for writing files and metadata, and commit it on success."""
        latest = self.latest()
        version_number = latest.number + 1 if latest else 0
        name = self.folder.create(f"v{version_number:010d}")
        version = Version(version_number, name, self.folder.path_of(name))
        yield version
        self.folder.write_text(
            f"{name}/{COMMIT_METADATA_FILE}", json.dumps(version.notes)
        )
