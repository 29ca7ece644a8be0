"""Batch and streaming readers for a directory of Parquet tables, and a plain Parquet writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.clustered import cluster_by_keys, parquet_lookup_options
from tieout.sources.files import check_replaceable

MATCH_FIELDS_SCHEMA = "txn_date date, description string, amount decimal(18,2)"
ENTRY_SCHEMA = f"transaction_id string, {MATCH_FIELDS_SCHEMA}, txn_type string"

FEED_SCHEMAS = {
    "bank_statements": f"line_id bigint, account_id bigint, {ENTRY_SCHEMA}, balance decimal(18,2)",
    "check_register": f"entry_id bigint, account_id bigint, {ENTRY_SCHEMA}, category string, notes string",
    "ledger_uploads": (
        "upload_id bigint, account_id bigint, uploaded_at timestamp_ntz, bank_csv string, register_csv string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its own schema, so missing columns are detected."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `<data_dir>/<name>.parquet` with its declared schema. Files added to a directory arrive as new rows."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob, which unlike a plain path may match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: bool
) -> DataFrame:
    """Read zero or more Parquet directories. With no paths, the optimizer knows that the result is empty."""
    df = spark.read.schema(schema).parquet(*paths, **options)
    return df if paths else df.limit(0)


def save_table(df: DataFrame, path: str, lookup_keys: Sequence[str] = ()) -> DataFrame:
    """Write `df` to `path` as Parquet, overwriting any existing table, and read it back.

    If `lookup_keys` are given, the table is clustered by them to enable data skipping, at the cost of a shuffle.
    """
    check_replaceable(df.sparkSession, path)
    writer = (
        cluster_by_keys(df, lookup_keys).write.options(
            **parquet_lookup_options(lookup_keys)
        )
        if lookup_keys
        else df.write
    )
    writer.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
