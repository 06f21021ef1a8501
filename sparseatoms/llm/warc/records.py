"""Build, serialize and parse WARC 1.1 (ISO 28500) records for web pages."""

from __future__ import annotations

import base64
import hashlib
import uuid
from dataclasses import dataclass

from sparseatoms.llm.warc.keys import percent_encode_url

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse one complete record. Raise ValueError on a version, length or digest mismatch."""
        header_bytes, _, body = data.partition(BLANK_LINE)
        version, *lines = header_bytes.decode().split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name: value.strip() for name, _, value in fields}
        block = body.removesuffix(BLANK_LINE)
        expected = headers.pop("Content-Length", ""), headers.pop(
            "WARC-Block-Digest", ""
        )
        if version != VERSION or (str(len(block)), _digest(block)) != expected:
            raise ValueError(f"damaged WARC record {headers.get('WARC-Record-ID')}")
        return cls(headers, block)

    def to_bytes(self) -> bytes:
        block_headers = {
            "WARC-Block-Digest": _digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = [
            VERSION,
            *(
                f"{name}: {value}"
                for name, value in (self.headers | block_headers).items()
            ),
        ]
        return b"".join(
            ["\r\n".join(lines).encode(), BLANK_LINE, self.block, BLANK_LINE]
        )

    def number(self, header: str) -> int | None:
        return int(self.headers[header]) if header in self.headers else None

    @property
    def payload(self) -> bytes:
        return self.block.partition(BLANK_LINE)[2]


def build_warcinfo_record(date: str, file_label: str) -> Record:
    """Build the warcinfo record that starts a file. `file_label` makes its ID unique per file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_label),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return Record(headers, b"software: sparseatoms\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    page: dict, payload: bytes, date: str, original: dict | None
) -> Record:
    """Build a response record for a page (`page_id`, `url`), or a revisit if `original` is set."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], _target_uri(page), digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], _target_uri(original), digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = (
        HTTP_HEADER_TEMPLATE % len(payload)
        + BLANK_LINE
        + (b"" if original else payload)
    )
    return Record(
        {name: str(value) for name, value in headers.items() if value is not None},
        block,
    )


def _target_uri(page: dict) -> str:
    return percent_encode_url(page["url"] or "about:blank")


def _digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"
