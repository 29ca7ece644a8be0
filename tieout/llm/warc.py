"""Indexed WARC archives with byte-range reads.

Tasks stream pages into `.warc.gz` files and emit each record's file, offset, length, URL and digest, which Spark
commits as a Parquet index. Readers filter the index like any table. The selected ranges are sorted and nearby ones are
coalesced into single reads, so the rest of the archive is never fetched. Archives from other crawlers can be indexed
the same way in one streaming pass.

Each task attempt writes its own files and only committed attempts are indexed, so executor loss cannot corrupt or
duplicate a record. The folder must be on a file system that PyArrow can open.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.llm.warc_records import (
    RESPONSE,
    REVISIT,
    DamagedRecordError,
    Record,
    decode,
    encode,
    members,
)
from tieout.llm.words import limit_arrow_batch_size
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, new_scratch_path
from tieout.session import get_parallelism
from tieout.sources.files import locate

INDEX_SCHEMA = "page_id long, url string, record_type string, digest string, file string, offset long, length long"
RECORD_SCHEMA = "page_id long, url string, record_type string, digest string, payload binary, refers_to long, refers_to_url string"

# Files roll over at the conventional 1 GB. A payload under 100 bytes is smaller than a reference to it.
TARGET_FILE_BYTES = 10**9
MIN_REVISIT_BYTES = 100

# Ranges at most MAX_GAP_BYTES apart are coalesced into reads of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 4 * 1024 * 1024

INDEX_BATCH_ROWS = 10_000

# Flush a batch to Spark once its decompressed payloads reach this size, regardless of compression ratio.
BATCH_BYTES = 8 * 1024 * 1024


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per page under `folder` and return the index. The folder must not already contain an archive.

    The payload is the UTF-8 encoded html, or empty if html is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id is written as a response and the rest as revisits. Null ids sort last,
    and rows tied for the smallest id are all responses. Null ids and URLs round-trip as null.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        _records_uri(spark, folder),
        date,
        file_bytes,
        _ddl_to_arrow_schema(INDEX_SCHEMA),
    )
    _pages_to_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the index of the `.warc.gz` files in `<folder>/records`. The index must not already exist.

    The files may come from any crawler that uses standard per-record gzip compression. Only responses and revisits
    are indexed. Each file is streamed by one task, and a corrupt file raises `DamagedRecordError`.
    """
    files = spark.read.load(
        f"{folder}/records", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    scan_partition = partial(
        _scan_files, _records_uri(spark, folder), _ddl_to_arrow_schema(INDEX_SCHEMA)
    )
    files.select("_metadata.file_name").mapInArrow(
        scan_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, with one row per record: page_id, url, record_type, payload `digest`, file, offset and length."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame, folder: str, gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records listed in `index_df` as stored, leaving revisit payloads null.

    A range that does not contain a valid record raises `DamagedRecordError`.
    """
    spark = index_df.sparkSession
    ranges = index_df.select("file", "offset", "length").repartitionByRange(
        get_parallelism(spark), "file", "offset"
    )
    read_partition = partial(
        _read_ranges,
        _records_uri(spark, folder),
        gap_bytes,
        _ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Like `read_records`, but resolve each revisit to its response's payload, even if that is not in `index_df`.

    The payload stays null if the response is in another archive.
    """
    spark = index_df.sparkSession
    is_revisit = F.col("record_type") == REVISIT
    revisits = materialize(
        read_records(index_df.where(is_revisit), folder).drop("payload")
    )
    responses = read_index(spark, folder).where(~is_revisit)
    referenced = join_lookup(
        responses, materialize(revisits.select("digest").distinct()), ["digest"], "semi"
    )
    payloads = read_records(
        first_n_per_key(referenced, ["digest"], ["file", "offset"]), folder
    ).select("digest", "payload")
    # Write uncompressed so that highly compressible pages are not mistaken for a table small enough to broadcast.
    payloads.write.parquet(
        path := new_scratch_path(spark, "payloads"), compression="none"
    )
    resolved = join_lookup(
        revisits, spark.read.schema(payloads.schema).parquet(path), ["digest"], "left"
    )
    return union_by_name(read_records(index_df.where(~is_revisit), folder), resolved)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    gap_bytes: int = MAX_GAP_BYTES,
    read_bytes: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) ranges into single reads. A range larger than `read_bytes` gets its own group."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > gap_bytes or end - group[0][0] > read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _pages_to_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each page's record fields. Group by digest rather than payload, and join back only the duplicates."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias(
        "first"
    )
    groups = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page, F.count("*").alias("n"))
    )
    duplicates = materialize(groups.where("n > 1").select("digest", "first"))
    is_revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first.page_id")
    )
    fields = {
        "record_type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "payload": F.when(~is_revisit, F.col("payload")),
        "refers_to": F.when(is_revisit, F.col("first.page_id")),
        "refers_to_url": F.when(is_revisit, F.col("first.url")),
    }
    return (
        join_lookup(df, duplicates, ["digest"], "left")
        .withColumns(fields)
        .select(*Record._fields)
    )


def _records_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the records directory, using the scheme Spark resolves for it."""
    fs, path = locate(spark, f"{folder}/records")
    return fs.makeQualified(path).toUri().toASCIIString()


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _write_files(
    uri: str,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records and yield their index rows. Files have an `.open` suffix until complete."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    records = map(Record._make, _rows(batches))

    def write_records() -> Iterator[tuple]:
        for first_record in records:
            name, offset = f"{uuid4().hex}.warc.gz", 0
            with fs.open_output_stream(
                f"{folder}/{name}.open", compression=None, buffer_size=MAX_READ_BYTES
            ) as file:
                for record in chain([first_record], records):
                    length = file.write(encode(record, date))
                    yield record.page_id, record.url, record.record_type, record.digest, name, offset, length
                    offset += length
                    if offset >= file_bytes:
                        break
            fs.move(f"{folder}/{name}.open", f"{folder}/{name}")

    for index_rows in batched(write_records(), INDEX_BATCH_ROWS):
        yield _to_record_batch(index_rows, schema)


def _scan_files(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)

    def scan_file(name: str) -> Iterator[tuple]:
        with fs.open_input_stream(
            f"{folder}/{name}", compression=None, buffer_size=MAX_READ_BYTES
        ) as file:
            for offset, length, content in members(file):
                if (record := decode(content)).record_type in (RESPONSE, REVISIT):
                    yield record.page_id, record.url, record.record_type, record.digest, name, offset, length

    for name in (unquote(encoded_name) for (encoded_name,) in _rows(batches)):
        with _wrap_record_errors(name):
            yield from (
                _to_record_batch(index_rows, schema)
                for index_rows in batched(scan_file(name), INDEX_BATCH_ROWS)
            )


def _read_ranges(
    uri: str, gap_bytes: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for name, entries in groupby(_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{folder}/{name}") as file:
            for group in coalesce_ranges(
                ((offset, offset + length) for _, offset, length in entries), gap_bytes
            ):
                read_start, read_end = group[0][0], group[-1][1]
                buffer = file.read_at(read_end - read_start, read_start)
                with _wrap_record_errors(f"{name}, bytes {read_start} to {read_end}"):
                    records = (
                        decode(
                            gzip.decompress(
                                buffer[start - read_start : end - read_start]
                            )
                        )
                        for start, end in group
                    )
                    yield from (
                        _to_record_batch(batch, schema)
                        for batch in _batch_records(records)
                    )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, payload_bytes = [], 0
    for record in records:
        batch.append(record)
        payload_bytes += len(record.payload or b"")
        if payload_bytes >= BATCH_BYTES:
            yield batch
            batch, payload_bytes = [], 0
    if batch:
        yield batch


@contextmanager
def _wrap_record_errors(place: str) -> Iterator[None]:
    """Re-raise decompression and parsing errors as `DamagedRecordError`, prefixed with the location `place`."""
    try:
        yield
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise DamagedRecordError(f"{place}: {error}") from error
