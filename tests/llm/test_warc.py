"""Tests that pages round-trip through WARC files and that reads fetch only the selected records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import shutil

import pytest
from tieout.llm import warc
from tieout.llm.queries import warc_round_trip
from tieout.llm.queries_sql import WARC_ROUND_TRIP
from tieout.llm.warc import coalesce_ranges, index_archive, read_pages, write_archive
from tieout.llm.warc_records import DamagedRecordError, decode

pytestmark = pytest.mark.concurrent


def crawled(
    record_type: str,
    url: str,
    body: bytes = b"",
    digest_payload: bytes | None = None,
    *extra_fields: str,
) -> bytes:
    """Build a synthetic record in third-party crawler format: WARC 1.0, base32 SHA-1 digest and no page id."""
    block = b"HTTP/1.1 200 OK\nServer: test\n\n" + body
    fields = [
        f"warc-type:{record_type}",
        f"WARC-Target-URI:\r\n <{url}>",
        "Content-Type: application/http",
        *extra_fields,
    ]
    if digest_payload is not None:
        fields.append(
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(digest_payload).digest()).decode()}"
        )
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_highly_compressed_pages_are_read_in_bounded_batches(spark, tmp_path):
    pages_df = spark.range(200, numPartitions=1).selectExpr(
        "id page_id", "NULL url", "id || repeat('a', 2000000) html"
    )
    ranges = (
        write_archive(pages_df, str(tmp_path))
        .select("file", "offset", "length")
        .orderBy("offset")
        .toArrow()
    )
    assert sum(ranges["length"].to_pylist()) < warc.MAX_READ_BYTES
    batches = warc._read_ranges(
        (tmp_path / "records").as_uri(),
        0,
        warc._ddl_to_arrow_schema(warc.RECORD_SCHEMA),
        ranges.to_batches(),
    )
    row_counts, byte_sizes = zip(*((len(batch), batch.nbytes) for batch in batches))
    assert sum(row_counts) == 200 and max(byte_sizes) < warc.BATCH_BYTES + 2_001_000


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    long_body = random.Random(0).randbytes(100_000)
    short_body = b"one\r\n\r\ntwo"
    files = {
        "part 1%.warc.gz": [
            crawled("warcinfo", ""),
            crawled("request", "a:"),
            crawled("response", "a:", long_body, long_body),
        ],
        "part 2.warc.gz": [
            crawled("response", "b:", short_body),
            crawled("revisit", "c:", b"", long_body, "WARC-Refers-To-Target-URI: a:"),
            crawled("revisit", "d:", b"", b"from an earlier crawl"),
        ],
        "empty.warc.gz": [],
    }
    (tmp_path / "records").mkdir()
    for name, records in files.items():
        (tmp_path / "records" / name).write_bytes(b"".join(map(gzip.compress, records)))
    pages = (
        read_pages(index_archive(spark, str(tmp_path)), str(tmp_path))
        .orderBy("url")
        .collect()
    )
    expected = [
        ("a:", long_body, None),
        ("b:", short_body, None),
        ("c:", long_body, "a:"),
        ("d:", None, None),
    ]
    assert [(page.url, page.payload, page.refers_to_url) for page in pages] == expected


def test_truncated_file_and_digest_mismatch_raise_errors(spark, tmp_path):
    # Both records are intentionally corrupted.
    with pytest.raises(DamagedRecordError, match="digest"):
        decode(crawled("response", "a:", b"this", b"that"))
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "cut.warc.gz").write_bytes(
        gzip.compress(crawled("response", "a:"))[:-9]
    )
    with pytest.raises(
        Exception, match="cut.warc.gz: the file ends inside the record at byte 0"
    ):
        index_archive(spark, str(tmp_path))


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 300), (300, 301)]
    expected = [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]
    assert list(coalesce_ranges(ranges, gap_bytes=5, read_bytes=100)) == expected
