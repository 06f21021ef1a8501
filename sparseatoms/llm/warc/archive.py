"""Write pages to an indexed archive, look them up by URL, and read them back.

An archive is a directory. `records` holds the WARC files, with one gzip member per record, and
`index` holds the capture index files. The Parquet tables `written` and `shards` are their
manifests. Spark commits these tables, so orphan files from failed tasks are never read.
"""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    length,
    sha2,
    struct,
    to_json,
)

from sparseatoms.llm.batches import Rows, map_rows
from sparseatoms.llm.columns import sanitize_text
from sparseatoms.llm.warc import index
from sparseatoms.llm.warc.files import MemberReader, MemberWriter
from sparseatoms.llm.warc.keys import url_key
from sparseatoms.llm.warc.records import (
    Record,
    build_warcinfo_record,
    build_page_record,
)
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.sources.folders import Folder
from sparseatoms.sources.tables import save_tables

SCOPES = ("exact", "prefix", "host", "domain")
LOCATION_TYPE = "struct<file string, offset bigint, length bigint>"
PAGE_SCHEMA = "page_id bigint, url string"
CAPTURE_SCHEMA = (
    f"{PAGE_SCHEMA}, location {LOCATION_TYPE}, payload_location {LOCATION_TYPE}"
)
WRITE_RESULT_SCHEMA = f"key string, {PAGE_SCHEMA}, location {LOCATION_TYPE}, shared string, is_revisit boolean"
RECORD_SCHEMA = f"{PAGE_SCHEMA}, record_type string, refers_to bigint, payload binary"

# Roll over to a new file at either limit. The record limit bounds the locations a task buffers.
MAX_FILE_BYTES = 1 << 30
MAX_FILE_RECORDS = 100_000

# Records in the same byte range of this size within a file are read by the same task.
READ_RANGE_BYTES = 1 << 18


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    path: str

    def find(self, urls: DataFrame, scope: str = "exact") -> DataFrame:
        """Return the distinct captures of these `url`s: `key`, `page_id`, `url` and locations.

        URLs, including nulls, are matched by `url_key`. Scope "prefix" also matches URLs with that
        prefix, "host" matches any URL on the same host, and "domain" also includes subdomains.
        """
        if scope not in SCOPES:
            raise ValueError(f"the scope must be one of {SCOPES}")
        shards = self.spark.read.schema(index.SHARD_SCHEMA).parquet(
            f"{self.path}/shards"
        )
        matches = index.search(shards, self.uri_of("index"), urls, scope)
        matches = matches if scope == "exact" else matches.distinct()
        return matches.select("key", inline(array(from_json("fields", CAPTURE_SCHEMA))))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read `page_id`, `url`, `record_type`, `refers_to` and the full `payload` of each capture.

        Each record is read from its byte range and validated against its digests. A revisit's
        payload is read from the response that it refers to.
        """
        partition_keys = [
            col("location.file"),
            expr(f"location.offset div {READ_RANGE_BYTES}"),
        ]
        locations = captures.select("url", "location", "payload_location")
        partitioned = locations.repartition(
            shuffle_partitions(self.spark), *partition_keys
        )
        read_partition = partial(_read_records, folder=self.uri_of("records"))
        return map_rows(
            partitioned.sortWithinPartitions("location"), read_partition, RECORD_SCHEMA
        )

    def uri_of(self, name: str) -> str:
        """Return the URI that tasks use to access a subdirectory."""
        uri = re.sub("^s3a:", "s3:", Folder(self.spark, self.path).uri())
        return quote(uri, safe="/:@") + name


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    lines_per_block: int = 1000,
) -> Archive:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new, shared directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is
    stored as a response, and smaller ids become revisit records that refer to it. Records are
    timestamped with `captured_at`, which defaults to the current time.

    Null HTML becomes an empty payload, and a null URL is archived as `about:blank`. A row with a
    null id is always a response. Duplicate rows produce duplicate records, and other columns are
    ignored. Pages are never split or truncated. Empty input produces an empty, searchable archive.
    """
    archive = Archive(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("first"),
        )
        .where("first < original.page_id")
    )
    with_originals = lookup_join(pages, originals.drop("first"), ["digest"], "left")
    write_partition = partial(
        _write_records, folder=archive.uri_of("records"), date=date
    )
    manifest = save_tables(
        path, written=map_rows(with_originals, write_partition, WRITE_RESULT_SCHEMA)
    )["written"]

    payload_locations = manifest.where("shared IS NOT NULL AND NOT is_revisit").groupBy(
        "shared"
    )
    payload_locations = payload_locations.agg(
        F.min("location").alias("payload_location")
    )
    revisits = lookup_join(manifest.where("is_revisit"), payload_locations, ["shared"])
    captures = manifest.where("NOT is_revisit").unionByName(
        revisits, allowMissingColumns=True
    )
    fields = to_json(struct("page_id", "url", "location", "payload_location"))
    entries = captures.select("key", fields.alias("fields"))
    save_tables(
        path,
        shards=index.write_shards(entries, archive.uri_of("index"), lines_per_block),
    )
    return archive


def _write_records(pages: Rows, folder: str, date: str) -> Rows:
    def publish_file() -> Rows:
        file_name = writer.publish(".warc.gz")
        return (
            capture | {"location": (file_name, *capture["location"])}
            for capture in captures
        )

    writer, captures = None, []
    for row_index, page in enumerate(pages):
        if writer is None:
            writer = MemberWriter(folder)
            writer.add(
                build_warcinfo_record(
                    date, f"{TaskContext.get().partitionId()} {row_index}"
                ).to_bytes()
            )
        original = page["original"]
        is_revisit = original is not None and page["page_id"] not in (
            None,
            original["page_id"],
        )
        record = build_page_record(
            page, page["payload"], date, original if is_revisit else None
        )
        captures.append(
            {
                "key": url_key(page["url"]),
                "page_id": page["page_id"],
                "url": page["url"],
                "location": writer.add(record.to_bytes()),
                "shared": original and page["digest"],
                "is_revisit": is_revisit,
            }
        )
        if writer.size >= MAX_FILE_BYTES or len(captures) >= MAX_FILE_RECORDS:
            yield from publish_file()
            writer, captures = None, []
    if writer is not None:
        yield from publish_file()


def _read_records(captures: Rows, folder: str) -> Rows:
    with closing(MemberReader(folder)) as reader, closing(
        MemberReader(folder)
    ) as response_reader:
        read_response = lru_cache(maxsize=8)(
            lambda *location: Record.parse(response_reader.read(*location))
        )
        for capture in captures:
            record = response = Record.parse(reader.read(*capture["location"].values()))
            if record.headers["WARC-Type"] == "revisit":
                response = read_response(*capture["payload_location"].values())
                if (
                    response.headers["WARC-Record-ID"]
                    != record.headers["WARC-Refers-To"]
                ):
                    raise ValueError(
                        f"the index has the wrong response for {capture['url']}"
                    )
            yield {
                "page_id": record.number("Page-ID"),
                "url": capture["url"],
                "record_type": record.headers["WARC-Type"],
                "refers_to": record.number("Refers-To-Page-ID"),
                "payload": response.payload,
            }
