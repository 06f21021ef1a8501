"""Concatenate chunks written by many tasks into one file, without reading them on the driver.

* File systems with native concat support, such as HDFS, only relink the chunks' blocks.
* On a shared POSIX file system, the first chunk is renamed to the target and tasks copy the
  remaining chunks to their offsets in parallel.
* Object stores require one upload per file, so a single task streams the chunks to the target.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from sparseatoms.plans.arrow import Batches, map_batches, report_table
from sparseatoms.sources.folders import Folder

# Hadoop URI schemes that have a different name in Arrow.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

COPY_SCHEMA = (
    "folder string, names array<string>, ending string, target string, offset bigint"
)
COPY_BYTES = 4 << 20


class ConcatSpec(NamedTuple):
    """Spec for building `target` from the files `names` in `pieces`, followed by `ending`."""

    pieces: Folder
    names: Sequence[str]
    ending: str
    target: str


def concat_chunks(spark: SparkSession, joinings: Sequence[ConcatSpec]) -> None:
    """Build each target in its chunk folder, consuming the chunks. Runs at most one Spark job.

    Task retries are idempotent: they write the same bytes at the same offsets.
    """
    copy_tasks, expected_sizes = [], []
    for chunk_folder, names, suffix, target in joinings:
        sizes, uri = chunk_folder.sizes(), chunk_folder.uri()
        names = [name for name in names if sizes[name]]
        *offsets, end_offset = accumulate((sizes[name] for name in names), initial=0)
        expected_sizes.append(end_offset + len(suffix.encode()))
        if not names:
            chunk_folder.write_text(target, suffix)
        elif _is_posix(uri):
            folder = _resolve_uri(uri)[1]
            os.rename(f"{folder}/{names[0]}", f"{folder}/{target}")
            with _open_at_offset(f"{folder}/{target}", end_offset) as sink:
                sink.write(suffix.encode())
            chunk_offsets = zip(names[1:], offsets[1:], strict=True)
            copy_tasks += [
                (uri, [name], "", target, offset) for name, offset in chunk_offsets
            ]
        elif chunk_folder.can_concatenate():
            chunk_folder.write_text(f"{target}-ending", suffix)
            chunk_folder.concatenate([*names, f"{target}-ending"], target)
        else:
            copy_tasks.append((uri, names, suffix, target, None))
    if copy_tasks:
        map_batches(
            report_table(spark, copy_tasks, COPY_SCHEMA), _copy_chunks, "n_copies int"
        ).toArrow()
    for (chunk_folder, *_, target), expected_size in zip(
        joinings, expected_sizes, strict=True
    ):
        if chunk_folder.size_of(target) != expected_size:
            raise OSError(
                f"{chunk_folder.path_of(target)} does not have the {expected_size} bytes of its pieces"
            )


def _is_posix(uri: str) -> bool:
    return uri.startswith("file:")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.rstrip("/").partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _open_at_offset(path: str, offset: int) -> BinaryIO:
    sink = open(path, "r+b")
    sink.seek(offset)
    return sink


def _copy_chunks(batches: Batches) -> Batches:
    for batch in batches:
        for uri, names, suffix, target, offset in zip(
            *batch.to_pydict().values(), strict=True
        ):
            filesystem, folder = _resolve_uri(uri)
            if offset is None:
                sink = filesystem.open_output_stream(
                    f"{folder}/{target}", compression=None
                )
            else:
                sink = _open_at_offset(f"{folder}/{target}", offset)
            with sink:
                for name in names:
                    with filesystem.open_input_stream(
                        f"{folder}/{name}", compression=None
                    ) as source:
                        shutil.copyfileobj(source, sink, COPY_BYTES)
                sink.write(suffix.encode())
        yield pa.record_batch({"n_copies": pa.array([len(batch)], pa.int32())})
