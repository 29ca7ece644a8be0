"""Parse and validate uploaded pairs of raw CSV files.

An upload is a row with `upload_id`, `account_id`, `uploaded_at` and the full file contents in `bank_csv` and
`register_csv`. Headers can differ between files, which Spark's CSV reader does not support. Files are therefore split
into records first; Spark then parses each record's fields, which are mapped to the file's header by position.

Each file is parsed by the task that reads it. Only records from oversized files are shuffled, to parallelize parsing.
A materialized scan reads the uploads once: the same write stores regular files' records and stages oversized files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import parse_day
from tieout.functions.money import parse_money
from tieout.operators.date_formats import with_inferred_dates
from tieout.operators.frames import union_by_name
from tieout.operators.ledgers import BANK, REGISTER, on_side
from tieout.operators.sieve import bloom_prefilter
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, materialize_with_count
from tieout.session import get_parallelism
from tieout.sources.file_order import with_row_number, with_line_position
from tieout.sources.large_csv import (
    MAX_WHOLE_FILE_BYTES,
    is_small_file,
    read_large_records,
)

ACCEPTED = "accepted"
UPLOAD_COLUMNS = ("upload_id", "account_id", "uploaded_at")
FILE_KEYS = ("upload_id", "side")

# The CSV header name for each ledger column, the required header names, and the strings treated as null.
HEADER_NAMES = {
    "transaction_id": "transaction_id",
    "txn_date": "date",
    "description": "description",
    "amount": "amount",
    "txn_type": "type",
    "balance": "balance",
    "category": "category",
    "notes": "notes",
}
REQUIRED_HEADER = ("transaction_id", "date", "description", "amount")
MISSING_VALUES = ("", "N/A", "NULL", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\ufeff)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)

# `from_csv` needs a fixed schema, so wider records are parsed in chunks of this many fields.
_FIELDS_PER_CHUNK = 12
_FIELD_CHUNK_PATTERN = (
    rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{_FIELDS_PER_CHUNK - 1}}}+),?"
)

# Parsing fields costs far more than splitting records, so files over this size are repartitioned in record chunks.
OVERSIZED_BYTES = 1024 * 1024
_RECORDS_PER_CHUNK = 500


class UploadFiles(NamedTuple):
    """File-backed uploads: a `listing` with paths instead of the CSV contents, and the files' `lines`."""

    listing: DataFrame
    lines: DataFrame


Uploads = DataFrame | UploadFiles


class ScannedUploads:
    """The parsed records and validation status of each upload.

    Args:
        store: Materialize the parsed records for reuse.
        without: A DataFrame of `upload_id`s to exclude.
        columns: The record columns to return: any of the `HEADER_NAMES`, the unparsed `date_text` and `amount_text`,
            and `extra` (see `extra_fields`).
        date_formats: Candidate date formats. Each file is parsed with its best match instead of `yyyy-MM-dd`.
    """

    def __init__(
        self,
        uploads: Uploads,
        store: bool = True,
        without: DataFrame | None = None,
        columns: Sequence[str] = tuple(HEADER_NAMES),
        date_formats: Sequence[str] = (),
    ):
        def drop_excluded(df: DataFrame) -> DataFrame:
            return (
                df
                if without is None
                else join_lookup(df, without, ["upload_id"], "anti")
            )

        uploads = (
            UploadFiles(*map(drop_excluded, uploads))
            if isinstance(uploads, UploadFiles)
            else drop_excluded(uploads)
        )
        self._uploads = uploads.listing if isinstance(uploads, UploadFiles) else uploads
        if date_formats:
            self._rows = _scan_with_date_formats(uploads, columns, date_formats)
        else:
            self._rows = (
                _materialize_scan(uploads, columns)
                if store
                else _scan(_extract_data_lines(uploads), columns)
            )

    @cached_property
    def statuses(self) -> DataFrame:
        """One row per upload, with its `status` and record counts."""
        return materialize(_validate_uploads(self._rows))

    @property
    def records(self) -> DataFrame:
        """All records from readable files, each with its `record_no` and any validation error in `problem`."""
        return self._rows.filter(F.col("record_no").isNotNull()).drop("file_problem")

    @property
    def accepted(self) -> DataFrame:
        return self.statuses.filter(F.col("status") == ACCEPTED)

    @property
    def rejected(self) -> DataFrame:
        """Invalid uploads, unchanged, with their `status`. A Bloom filter avoids shuffling accepted CSV contents."""
        rejections = self.statuses.filter(F.col("status") != ACCEPTED).select(
            "upload_id", "status"
        )
        return bloom_prefilter(self._uploads, rejections, ["upload_id"]).join(
            rejections, "upload_id"
        )

    def records_of(self, uploads: DataFrame) -> DataFrame:
        return join_lookup(self.records, uploads, ["upload_id"], "semi")


def read_upload_dir(
    spark: SparkSession, upload_dir: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> UploadFiles:
    """Uploads from `<folder>/account_id=<id>/upload_id=<id>/bank.csv` and `register.csv`, dated by the files.

    The files are streamed record by record, so they may be of any size, and those of over `whole_bytes` are read in
    parallel splits. A file of no bytes counts as missing, and a rejected upload is listed by its paths.
    """
    id_cols = [
        F.col(name).cast("bigint").alias(name) for name in ("upload_id", "account_id")
    ]
    side, file_glob = (
        F.substring_index("_metadata.file_name", ".", 1),
        f"{{{BANK},{REGISTER}}}.csv",
    )
    path_cols = (
        F.max(F.when(side == name, F.col("path"))).alias(f"{name}_csv")
        for name in (BANK, REGISTER)
    )
    files = spark.read.load(upload_dir, "binaryFile", pathGlobFilter=file_glob).groupBy(
        *id_cols
    )
    listing = materialize(
        files.agg(
            F.max("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
            *path_cols,
        )
    )

    # With a single-column schema, the reader returns the raw text of any wider record in the corrupt record column.
    options = {
        "multiLine": True,
        "escape": '"',
        "columnNameOfCorruptRecord": "raw",
        "pathGlobFilter": file_glob,
    }
    is_empty = F.col("raw").isNull() & F.col("sole").eqNullSafe("\r")
    raw_df = spark.read.csv(upload_dir, "sole string, raw string", **options).filter(
        is_small_file(whole_bytes) & ~is_empty
    )
    requoted = F.format_string(
        '"%s"', F.replace(F.nvl(F.col("sole"), F.lit("")), F.lit('"'), F.lit('""'))
    )
    line = F.get(_records(F.coalesce("raw", requoted)), 0).alias("line")
    records = raw_df.select(
        id_cols[0],
        side.alias("side"),
        line,
        F.monotonically_increasing_id().alias("place"),
    )
    if (
        large_df := read_large_records(
            spark, upload_dir, whole_bytes, pathGlobFilter=file_glob
        )
    ) is not None:
        numbered_df = with_row_number(with_line_position(large_df), "number")
        side, line = F.regexp_extract("file", r"(\w+)\.csv\z", 1), F.regexp_replace(
            "record", r"\r\z", ""
        )
        records = records.union(numbered_df.select(id_cols[0], side, line, "number"))

    records = materialize(records)
    file_keys = list(FILE_KEYS)
    first_lines = records.groupBy(*file_keys).agg(
        F.min_by("line", "place").alias("head"), F.min("place").alias("start")
    )
    headers = materialize(
        _with_header(
            _files(listing).join(first_lines, file_keys, "left"), F.col("head")
        )
    )
    data_rows = join_lookup(records, headers, file_keys).filter(
        "place > start AND file_problem IS NULL"
    )
    return UploadFiles(
        listing,
        union_by_name(
            data_rows.withColumn("index", F.expr("int(place - start - 1)")), headers
        ),
    )


def null_if_missing(field: Column) -> Column:
    """Replace any of the `MISSING_VALUES` with null."""
    return F.when(~field.isin(*MISSING_VALUES), field)


def extra_fields(header: Column, fields: Column) -> Column:
    """Return an array of (`name`, `value`) structs for the columns not in `REQUIRED_HEADER`, in header order."""

    def to_struct(name: Column, index: Column) -> Column:
        return F.struct(
            F.nvl(name, F.lit("")).alias("name"),
            null_if_missing(F.get(fields, index)).alias("value"),
        )

    return F.filter(
        F.transform(header, to_struct),
        lambda field: ~field["name"].isin(*REQUIRED_HEADER),
    )


def _files(uploads: DataFrame) -> DataFrame:
    file_pair = F.array(
        *(
            F.struct(F.lit(side), F.col(f"{side}_csv").alias("content"))
            for side in (BANK, REGISTER)
        )
    )
    return uploads.select(*UPLOAD_COLUMNS, F.inline(file_pair).alias("side", "content"))


def _records(text: Column) -> Column:
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")


def _with_header(files: DataFrame, first_line: Column) -> DataFrame:
    """Add each file's parsed `header`, column count (`width`), known column indices (`at`) and `file_problem`."""
    has_required = F.size(F.array_except(F.lit(list(REQUIRED_HEADER)), "header")) == 0
    error = (
        F.when(F.col("content").isNull(), "missing_file")
        .when(has_required, None)
        .otherwise("missing_column")
    )
    indices = F.array(
        *(
            F.array_position("header", name).cast("int") - 1
            for name in HEADER_NAMES.values()
        )
    )
    files_with_header = files.withColumn("header", _fields(first_line))
    return files_with_header.withColumns(
        {"width": F.size("header"), "file_problem": error, "at": indices}
    )


def _extract_data_lines(uploads: Uploads) -> DataFrame:
    """Return each `line` after a valid header, with its `index`. A file without one yields a row with both null."""
    if isinstance(uploads, UploadFiles):
        return uploads.lines
    files = _files(uploads)
    if files.filter(_is_oversized()).isEmpty():
        return _explode_lines(files)
    return _explode_lines(files.filter(~_is_oversized())).union(
        _explode_and_repartition(files.filter(_is_oversized()))
    )


def _is_oversized() -> Column:
    return F.expr(f"nvl(octet_length(content), 0) > {OVERSIZED_BYTES}")


def _explode_and_repartition(files: DataFrame) -> DataFrame:
    return _explode_lines(files).repartition(
        get_parallelism(files.sparkSession),
        *FILE_KEYS,
        F.floor(F.col("index") / _RECORDS_PER_CHUNK),
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    files = _with_header(
        files.withColumn("lines", _records(F.col("content"))), F.get("lines", 0)
    )
    body_df = files.withColumn(
        "lines",
        F.when(F.col("file_problem").isNull(), F.slice("lines", 2, F.size("lines"))),
    )
    # Explode in a separate projection, since expressions selected with a generator are re-evaluated for every record.
    return body_df.select("*", F.posexplode_outer("lines").alias("index", "line"))


def _scan(
    lines: DataFrame, columns: Sequence[str], iso_dates: bool = True
) -> DataFrame:
    """Parse each line into a typed record. File-level placeholder rows have a null `record_no`."""
    raw_cols = {
        name: null_if_missing(F.get("fields", F.col("at")[index]))
        for index, name in enumerate(HEADER_NAMES)
    }
    parsers = {"txn_date": parse_day, "amount": parse_money, "balance": parse_money}
    aux_cols = {"date_text": raw_cols["txn_date"], "amount_text": raw_cols["amount"]}
    if "extra" in columns:
        aux_cols["extra"] = extra_fields(F.col("header"), F.col("fields"))
    error = (
        F.when(F.size("fields") > F.col("width"), "surplus_fields")
        .when(_has_bad_date() & F.lit(iso_dates), "bad_date")
        .when(F.col("amount_text").isNotNull() & F.col("amount").isNull(), "bad_amount")
    )
    return (
        lines.withColumn("fields", _fields(F.col("line")))
        .withColumns(
            {
                **raw_cols,
                **{name: parse(raw_cols[name]) for name, parse in parsers.items()},
                **aux_cols,
            }
        )
        .withColumns({"record_no": F.col("index") + 1, "problem": error})
        .select(
            *UPLOAD_COLUMNS, "side", "record_no", *columns, "problem", "file_problem"
        )
    )


def _materialize_scan(
    uploads: Uploads, columns: Sequence[str], iso_dates: bool = True
) -> DataFrame:
    """Materialize `_scan` in one pass over the uploads. Oversized files are staged as single rows and parsed later."""
    if isinstance(uploads, UploadFiles):
        return materialize(_scan(uploads.lines, columns, iso_dates))
    content = F.col("content")
    is_oversized = _is_oversized()
    staging_cols = {"waits": is_oversized, "unparsed": F.when(is_oversized, content)}
    files = _files(uploads).withColumns(
        {**staging_cols, "content": F.when(~is_oversized, content)}
    )
    staged_df, oversized_count = materialize_with_count(
        _scan(_explode_lines(files), [*columns, *staging_cols], iso_dates), "waits"
    )
    if not oversized_count:
        return staged_df.drop(*staging_cols)
    oversized_df = staged_df.filter("waits").selectExpr(
        *UPLOAD_COLUMNS, "side", "unparsed AS content"
    )
    return (
        staged_df.filter("NOT waits")
        .drop(*staging_cols)
        .union(
            materialize(
                _scan(_explode_and_repartition(oversized_df), columns, iso_dates)
            )
        )
    )


def _scan_with_date_formats(
    uploads: Uploads, columns: Sequence[str], date_formats: Sequence[str]
) -> DataFrame:
    non_date_cols = [name for name in columns if name not in ("txn_date", "date_text")]
    df = with_inferred_dates(
        _materialize_scan(uploads, [*non_date_cols, "date_text"], iso_dates=False),
        FILE_KEYS,
        date_formats,
    )
    is_date_error = _has_bad_date() & ~F.col("problem").eqNullSafe("surplus_fields")
    return df.withColumn(
        "problem", F.when(is_date_error, "bad_date").otherwise(F.col("problem"))
    )


def _has_bad_date() -> Column:
    return F.col("date_text").isNotNull() & F.col("txn_date").isNull()


def _fields(line: Column) -> Column:
    """Split a record into fields. A sentinel marks the end, as `from_csv` reads empty and absent fields as null."""
    field_names = [f"field_{index}" for index in range(_FIELDS_PER_CHUNK)]

    def parse_chunk(chunk: Column) -> Column:
        return F.from_csv(
            chunk, ", ".join(f"{name} string" for name in field_names), {"escape": '"'}
        )

    def append_chunk(acc: Column, chunk: Column) -> Column:
        return F.concat(acc, F.array(*(chunk[name] for name in field_names)))

    def trim_at_sentinel(fields: Column) -> Column:
        return F.slice(
            fields,
            1,
            F.size(fields) - F.array_position(F.reverse(fields), "end").cast("int"),
        )

    chunks = F.array_remove(
        F.regexp_extract_all(
            F.concat(line, F.lit(",end")), F.lit(_FIELD_CHUNK_PATTERN)
        ),
        "",
    )
    parsed = F.aggregate(
        F.transform(chunks, parse_chunk),
        F.array().cast("array<string>"),
        append_chunk,
        trim_at_sentinel,
    )
    return F.when(line.contains('"'), parsed).otherwise(F.split(line, ","))


def _validate_uploads(scanned_df: DataFrame) -> DataFrame:
    file_problem = F.col("file_problem")
    status = (
        F.when(F.bool_or(file_problem == "missing_file"), "missing_file")
        .when(F.bool_or(file_problem == "missing_column"), "missing_column")
        .when(F.count("problem") > 0, "bad_records")
        .otherwise(ACCEPTED)
    )
    return scanned_df.groupBy(*UPLOAD_COLUMNS).agg(
        status.alias("status"),
        *(
            F.count(F.when(on_side(side), F.col("record_no"))).alias(f"{side}_records")
            for side in (BANK, REGISTER)
        ),
        F.count("problem").alias("bad_records"),
    )
