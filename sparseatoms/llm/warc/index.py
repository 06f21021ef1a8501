"""The capture index: sorted lines in compressed blocks, with a sparse block directory.

Each line is a URL key and a JSON object, separated by a space. Each range partition of the sorted
lines becomes one shard: a file of blocks, and a directory file with each block's first key and byte
range. A lookup binary-searches the shard bounds, then the block directory, and reads only the
blocks that may contain its keys. The captures of one URL may span any number of blocks and shards.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from sparseatoms.llm.batches import Rows, map_rows
from sparseatoms.llm.warc.files import MemberReader, MemberWriter
from sparseatoms.llm.warc.keys import key_ranges

SHARD_SCHEMA = "first_key string, last_key string, blocks string, directory string, directory_bytes bigint"


def write_shards(entries: DataFrame, folder: str, lines_per_block: int) -> DataFrame:
    """Index `entries` (`key`, `fields`) in `folder` and return the shard manifest.

    The index files are written lazily, when the returned DataFrame is saved.
    """

    def write_shard(rows: Rows) -> Rows:
        block_writer, block_index = None, []
        for block in batched(rows, lines_per_block):
            block_writer = block_writer or MemberWriter(folder)
            lines = "".join(f"{entry['key']} {entry['fields']}\n" for entry in block)
            block_index.append((block[0]["key"], *block_writer.add(lines.encode())))
        if block_writer:
            directory_writer = MemberWriter(folder)
            directory_writer.add(
                "".join(
                    f"{key} {offset} {size}\n" for key, offset, size in block_index
                ).encode()
            )
            yield {
                "first_key": block_index[0][0],
                "last_key": block[-1]["key"],
                "blocks": block_writer.publish(".cdxj.gz"),
                "directory": directory_writer.publish(".idx.gz"),
                "directory_bytes": directory_writer.size,
            }

    sort_cols = ["key", "fields"]
    return map_rows(
        entries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        write_shard,
        SHARD_SCHEMA,
    )


def search(shards: DataFrame, folder: str, urls: DataFrame, scope: str) -> DataFrame:
    """Return `key` and `fields` of the entries that match each distinct `url` within `scope`."""
    # Small enough to collect: there is one row per task that wrote the index.
    manifest = sorted(
        shards.toArrow().to_pylist(), key=itemgetter("first_key", "last_key")
    )
    first_keys, last_keys = (
        [shard[column] for shard in manifest] for column in ("first_key", "last_key")
    )

    def route_to_shards(rows: Rows) -> Rows:
        for row in rows:
            for low, high in key_ranges(row["url"], scope):
                for shard_id in range(
                    bisect_left(last_keys, low), bisect_left(first_keys, high)
                ):
                    yield {"shard": shard_id, "low": low, "high": high}

    def scan_shards(requests: Rows) -> Rows:
        with closing(MemberReader(folder)) as reader:
            for shard_id, shard_requests in groupby(requests, itemgetter("shard")):
                shard = Shard(reader, manifest[shard_id])
                for request in shard_requests:
                    for key, fields in shard.entries(request["low"], request["high"]):
                        yield {"key": key, "fields": fields}

    requests = map_rows(
        urls.select("url"), route_to_shards, "shard int, low string, high string"
    ).distinct()
    sorted_requests = requests.repartitionByRange("shard", "low").sortWithinPartitions(
        "shard", "low"
    )
    return map_rows(sorted_requests, scan_shards, "key string, fields string")


class Shard:
    """Reads one shard, caching its block directory and the most recently read block."""

    def __init__(self, reader: MemberReader, shard: dict):
        self._reader, self._file = reader, shard["blocks"]
        raw_directory = reader.read(shard["directory"], 0, shard["directory_bytes"])
        self._directory = [
            line.split(" ") for line in raw_directory.decode().split("\n")[:-1]
        ]
        self._number, self._block = -1, []

    def entries(self, low: str, high: str) -> Iterator[list[str]]:
        """Yield `[key, fields]` for each entry with `low <= key < high`."""
        get_key = itemgetter(0)
        start, end = (
            bisect_left(self._directory, bound, key=get_key) for bound in (low, high)
        )
        for block_id in range(max(start - 1, 0), end):
            block = self._read(block_id)
            yield from block[
                bisect_left(block, low, key=get_key) : bisect_left(
                    block, high, key=get_key
                )
            ]

    def _read(self, block_id: int) -> list[list[str]]:
        if block_id != self._number:
            _, offset, length = self._directory[block_id]
            lines = (
                self._reader.read(self._file, int(offset), int(length))
                .decode()
                .split("\n")
            )
            self._number, self._block = block_id, [
                line.split(" ", 1) for line in lines[:-1]
            ]
        return self._block
