import gzip
from collections import Counter
from pathlib import Path

import pytest

from sparseatoms.llm.warc import url_key, write_archive
from sparseatoms.llm.warc.files import MemberReader, MemberWriter
from sparseatoms.llm.warc.index import Shard
from sparseatoms.llm.warc.keys import key_ranges
from sparseatoms.llm.warc.records import Record, build_page_record
from sparseatoms.plans.arrow import report_table
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import MANY_PARTITIONS, NO_BROADCASTS, to_spark_conf

SCHEMA = "page_id bigint, url string, html string"
SHARED, ALMOST = "é" * 500, "x" * 999

# Synthetic test pages. Some attempt to inject WARC headers and records.
PAGES = [
    (1, "https://www.Example.com/a?y=2&x=1#top", SHARED),
    (3, "http://blog.example.com/b", SHARED),
    (2, "http://example.com:8080/c", SHARED),
    (4, "http://examples.com/", ALMOST),
    (5, "http://example.com/ab", ALMOST),
    (6, None, None),
    (7, "http://bad.test/ é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "http://[broken", "long " * 400_000),
    (9, "", ""),
    (9, "", ""),
    (None, "http://nameless.test/", SHARED),
    *((100 + k, "http://hot.test/", f"visit {k}") for k in range(150)),
    *((300 + k, f"http://site{k}.test/", f"page {k}") for k in range(150)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    session = spark.newSession()
    for key, value in to_spark_conf(MANY_PARTITIONS | NO_BROADCASTS).items():
        session.conf.set(key, value)
    pages = with_conflicting_columns(
        report_table(session, PAGES, SCHEMA), "digest", "key", "payload"
    )
    return write_archive(
        pages, str(tmp_path_factory.mktemp("crawl") / "a 100%"), lines_per_block=7
    )


def find(archive, urls, scope="exact"):
    return archive.find(
        report_table(archive.spark, [[url] for url in urls], "url string"), scope
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.com:443/A?y=1&x=2#top", "com,example)/a?x=2&y=1"),
        ("http://a.b.example.org:81", "org,example,b,a:81)/"),
        ("http://10.0.0.1/ä b", "10.0.0.1)/%c3%a4%20b"),
        (None, ")/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_all_pages_round_trip_through_index(archive):
    revisits = {1: ("revisit", 3), 2: ("revisit", 3)}
    expected = [
        (
            page_id,
            url,
            *revisits.get(page_id, ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    assert_same_rows(
        archive.read(find(archive, [url for _, url, _ in PAGES])), expected
    )


@pytest.mark.parametrize(
    ("urls", "scope", "expected"),
    [
        (
            ["http://example.com/a?x=1&y=2", "http://example.com/a", "zzz.zz", "a.a"],
            "exact",
            [1],
        ),
        (["http://hot.test"], "exact", range(100, 250)),
        (["example.com/a", "example.com/ab"], "prefix", [1, 5]),
        (["example.com"], "host", [1, 5]),
        (["example.com"], "domain", [1, 2, 3, 5]),
    ],
)
def test_lookup_returns_pages_matching_scope(archive, urls, scope, expected):
    assert sorted(row.page_id for row in find(archive, urls, scope).collect()) == list(
        expected
    )


def test_lookup_reads_only_blocks_in_key_range(archive, monkeypatch):
    shards = archive.spark.read.parquet(f"{archive.path}/shards").collect()
    assert (
        sum(shard.first_key <= "test,hot)/" <= shard.last_key for shard in shards) > 1
    )
    last_shard = max(shards)
    reader = MemberReader(archive.uri_of("index"))
    reads = []
    shard = Shard(reader, last_shard.asDict())
    original_read = reader.read
    monkeypatch.setattr(
        reader,
        "read",
        lambda *location: reads.append(location) or original_read(*location),
    )
    assert len(list(shard.entries(*key_ranges("site90.test", "exact")[0]))) == 1
    assert len(reads) <= 2


def test_output_files_are_standard_gzipped_warc(archive):
    type_counts = Counter()
    for path in Path(archive.path, "records").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers = dict(line.strip().split(b": ", 1) for line in lines)
                block = stream.read(int(headers[b"Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers[b"WARC-Type"] != b"revisit" or len(block) < 100
                type_counts[headers[b"WARC-Type"]] += 1
    assert (type_counts[b"response"], type_counts[b"revisit"]) == (len(PAGES) - 2, 2)


def test_parse_rejects_corrupt_record():
    record = build_page_record(
        {"page_id": 1, "url": "a"}, b"payload", "2024-01-01T00:00:00Z", None
    )
    data = record.to_bytes()
    assert Record.parse(data).payload == b"payload"
    with pytest.raises(ValueError, match="damaged"):
        Record.parse(data.replace(b"\npayload", b"\nPayload"))


def test_task_retry_does_not_modify_published_file(tmp_path):
    names = []
    for content in (b"same", b"same", b"other"):
        writer = MemberWriter(tmp_path.as_uri())
        writer.add(content)
        names.append(writer.publish(".gz"))
    assert names[0] == names[1] != names[2] and len(list(tmp_path.iterdir())) == 2


def test_lookup_in_empty_archive_returns_no_rows(spark, tmp_path):
    archive = write_archive(report_table(spark, [], SCHEMA), str(tmp_path))
    assert archive.read(find(archive, ["example.com"])).isEmpty()
