"""Serialize and parse WARC records, with one gzip member per page."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
READABLE_VERSIONS = ("WARC/1.0", VERSION)
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_LABEL = "sha256:"
BLANK_LINE = b"\r\n\r\n"
GZIP_LEVEL = 4
SCAN_BYTES = 16 * 1024

# Extension headers store the exact id and URL as JSON, because a URI field cannot represent nulls or line breaks.
PAGE_FIELD = "Page"
ORIGINAL_FIELD = "Refers-To-Page"


class DamagedRecordError(ValueError):
    """Raised when a record's bytes are corrupt or truncated."""


class Record(NamedTuple):
    """A WARC record. A response contains its payload, while a revisit references the original page instead."""

    page_id: int | None
    url: str | None
    record_type: str
    digest: str
    payload: bytes | None
    refers_to: int | None
    refers_to_url: str | None


def encode(record: Record, date: str) -> bytes:
    """Serialize a record as a gzip member. Its id is derived from the page and payload so revisits can reference it."""
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.url, record.digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(record.url),
        "WARC-Payload-Digest": DIGEST_LABEL + record.digest,
        PAGE_FIELD: json.dumps([record.page_id, record.url]),
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if record.record_type == REVISIT:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                record.refers_to, record.refers_to_url, record.digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(record.refers_to_url),
            "WARC-Refers-To-Date": date,
            ORIGINAL_FIELD: json.dumps([record.refers_to, record.refers_to_url]),
        }
        block += BLANK_LINE
    else:
        block += (
            b"\r\nContent-Length: %d" % len(record.payload)
            + BLANK_LINE
            + record.payload
        )
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [VERSION, *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, mtime=0
    )


def decode(content: bytes) -> Record:
    """Parse a decompressed gzip member, validating the record's length and its payload digest, if present.

    Records from other crawlers have no page id and keep their original digest format, such as `sha1:` plus Base32,
    because their revisits reference them by that value. The payload is the HTTP body as transferred. Only response
    records have a payload.
    """
    headers, block = _split(content)
    record_type = headers["warc-type"]
    declared_digest = headers.get("warc-payload-digest")
    page = _parse_page_identity(headers, PAGE_FIELD, "warc-target-uri")
    digest = declared_digest and declared_digest.removeprefix(DIGEST_LABEL)
    if record_type != RESPONSE:
        return Record(
            *page,
            record_type,
            digest,
            None,
            *_parse_page_identity(headers, ORIGINAL_FIELD, "warc-refers-to-target-uri"),
        )
    payload = (
        _extract_http_body(block)
        if headers.get("content-type", "").startswith("application/http")
        else block
    )
    if declared_digest and not _matches_digest(payload, declared_digest):
        raise DamagedRecordError("the payload does not have its digest")
    return Record(
        *page,
        record_type,
        digest or hashlib.sha256(payload).hexdigest(),
        payload,
        None,
        None,
    )


def members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and decompressed content of each gzip member, holding one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(SCAN_BYTES):
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(SCAN_BYTES)):
                raise DamagedRecordError(
                    f"the file ends inside the record at byte {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split(content: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into headers, keyed by lowercase name, and its content block. Continuation lines are unfolded."""
    header_bytes, _, rest = content.partition(BLANK_LINE)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if (
        version not in READABLE_VERSIONS
        or rest[int(headers["content-length"]) :] != BLANK_LINE
    ):
        raise DamagedRecordError("not one whole WARC record")
    return headers, rest.removesuffix(BLANK_LINE)


def _parse_page_identity(
    headers: dict[str, str], extension_field: str, uri_field: str
) -> tuple[int | None, str | None]:
    if page_json := headers.get(extension_field.lower()):
        return tuple(json.loads(page_json))
    return None, headers.get(uri_field, "").removeprefix("<").removesuffix(">") or None


def _extract_http_body(block: bytes) -> bytes:
    """What follows the first empty line. Some servers end their lines without a carriage return."""
    separator = re.search(rb"\n\r?\n", block)
    return block[separator.end() :] if separator else b""


def _matches_digest(payload: bytes, declared_digest: str) -> bool:
    algorithm, expected = declared_digest.lower().split(":", 1)
    digest = hashlib.new(algorithm.replace("-", ""), payload).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([page_id, url, digest])).urn}>"
