"""Parse, validate and reconcile uploaded pairs of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.uploads import (
    ReviewStore,
    UploadedLedgers,
    quarantine,
    reconcile_uploads,
    seed_uploads,
)
from tieout.plans import inputs
from tieout.sources.uploads import HEADER_NAMES, ScannedUploads


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded file into typed records, numbered in file order, and flag malformed ones."""
    records = ScannedUploads(inputs.uploads(spark, data_dir), store=False).records
    return records.select(
        "upload_id", "side", "record_no", "account_id", *HEADER_NAMES, "problem"
    )


def upload_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected uploads and return each upload's validation status, including any rejection reason."""
    scanned = ScannedUploads(inputs.uploads(spark, data_dir), store=False)
    quarantine(scanned.rejected, inputs.resolve_output_dir(spark, output_dir))
    return scanned.statuses.drop("uploaded_at")


def seed_csv_files(spark: SparkSession, data_dir: str, decimals: int = 6) -> DataFrame:
    """Return each accepted upload's seed matches and residual rows, with sub-cent precision and all extra columns."""
    return seed_uploads(inputs.uploads(spark, data_dir), decimals)


def reconcile_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each accepted upload's pair of files independently and write a CSV audit report."""
    model = inputs.load_word_vector_model(spark, data_dir)
    return reconcile_uploads(
        inputs.uploads(spark, data_dir),
        model,
        inputs.resolve_output_dir(spark, output_dir),
    )


def review_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the matches of each account's latest accepted upload."""
    store = ReviewStore(spark, inputs.resolve_output_dir(spark, output_dir))
    store.update(
        inputs.uploads(spark, data_dir), inputs.load_word_vector_model(spark, data_dir)
    )
    return store.matches()


def merge_uploaded_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert repeated and corrected uploads into one current ledger per account and side."""
    ledgers = UploadedLedgers(spark, inputs.resolve_output_dir(spark, output_dir))
    ledgers.merge(inputs.uploads(spark, data_dir))
    return ledgers.read()
