"""Text output directories that are committed together, such as a factorization's atoms and codes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sparseatoms.sources.folders import Folder, ScratchFolder

# A part file has the same name in every output: its part number and a write attempt ID.
PART_FILE_PATTERN = re.compile(r"part-(\d+)(-\w+)?\.txt")

# Prefix that hides a part file from readers until it is published.
PENDING_PREFIX = "_pending-"

# Name of the file in a staging directory that is committed as the next part.
STAGED_PART_NAME = "joined"


class MisalignedOutputsError(ValueError):
    """The outputs were not written together, so their lines cannot be paired."""


class AtomicOutputGroup:
    """Appends a part file to each output in a single commit, even across file systems.

    All parts are first written under hidden names. Renaming the first output's part is the commit
    point. A failure before it leaves no visible changes; after it, the next caller recovers by
    publishing the remaining pending parts. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._spark = spark
        self._folders = [ScratchFolder(spark, path) for path in paths]

    def settle(self) -> None:
        """Publish parts that an interrupted run committed but left pending."""
        committed = _list_part_files(self._folders[0])
        for folder in self._folders[1:]:
            for name in set(committed).difference(_list_part_files(folder)):
                if folder.has(PENDING_PREFIX + name):
                    folder.rename(PENDING_PREFIX + name, name)

    def aligned_parts(self) -> list[str]:
        """Run `settle` and return the part file names, which must match across all outputs."""
        self.settle()
        expected, *other_listings = map(_list_part_files, self._folders)
        for folder, parts in zip(self._folders[1:], other_listings, strict=True):
            if parts != expected:
                raise MisalignedOutputsError(
                    f"{self._folders[0].path} and {folder.path} were not written together:"
                    f" only one has {min(set(expected).symmetric_difference(parts))}"
                )
        return expected

    @contextmanager
    def adding(self) -> Iterator[list[Folder]]:
        """Yield a staging directory per output and commit each `STAGED_PART_NAME` on success."""
        part_numbers = (
            int(PART_FILE_PATTERN.fullmatch(name)[1]) for name in self.aligned_parts()
        )
        name = (
            f"part-{max(part_numbers, default=-1) + 1:08d}-{uuid.uuid4().hex[:12]}.txt"
        )
        staging = {folder: folder.create("_work") for folder in self._folders}
        try:
            yield [
                Folder(self._spark, folder.path_of(subdir))
                for folder, subdir in staging.items()
            ]
            for folder, subdir in staging.items():
                folder.rename(f"{subdir}/{STAGED_PART_NAME}", PENDING_PREFIX + name)
            for folder in self._folders:
                folder.rename(PENDING_PREFIX + name, name)
        finally:
            for folder in self._folders:
                folder.remove_created(except_for=set())


def _list_part_files(folder: Folder) -> list[str]:
    return list(filter(PART_FILE_PATTERN.fullmatch, folder.names()))
