"""Streaming jobs that run until all available input in `data_dir` has been processed.

When rerun with the same `output_dir`, a job processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.lags import learn_lags
from tieout.plans import inputs
from tieout.sources.tables import read_table, stream_table
from tieout.streaming.controls import DailyTotalsStream, UnclearedEntryStream
from tieout.streaming.feeds import LineDeduplicationStream, EmbeddingStream
from tieout.streaming.matching import ProposalStream, ReportStream, UploadStream
from tieout.streaming.seeds import LagModelStream, SeedStream


def stream_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each account's matches and anomalies as new rows arrive."""
    job = ReportStream(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        inputs.load_word_vector_model(spark, data_dir),
    )
    return job.catch_up(inputs.read_ledger_stream(spark, data_dir))


def stream_reconcile_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each incoming upload exactly once and return its status and metrics."""
    job = UploadStream(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        inputs.load_word_vector_model(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "ledger_uploads"))


def stream_scored_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose a match for each incoming bank line, using a static register and lag model."""
    ledgers = inputs.ledgers(spark, data_dir)
    model = inputs.load_word_vector_model(spark, data_dir)
    lags = learn_lags(inputs.get_seed_matches(ledgers), ledgers.scope)
    job = ProposalStream(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        ledgers.register,
        lags,
        model,
    )
    return job.catch_up(stream_table(spark, data_dir, "bank_statements"))


def stream_unique_amount_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current seed matches, retracting a match as soon as its amount is no longer unique."""
    return SeedStream(spark, inputs.resolve_output_dir(spark, output_dir)).catch_up(
        inputs.read_ledger_stream(spark, data_dir)
    )


def stream_lag_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Continuously update each bank's lag model from the current seed matches."""
    job = LagModelStream(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "accounts"),
    )
    return job.catch_up(inputs.read_ledger_stream(spark, data_dir))


def stream_uncleared_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return open alerts for register entries not cleared by a bank line within five days."""
    job = UnclearedEntryStream(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(inputs.read_ledger_stream(spark, data_dir))


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the daily control totals of both ledgers, side by side."""
    job = DailyTotalsStream(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(inputs.read_ledger_stream(spark, data_dir))


def stream_dedup_bank_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the bank feed, since redelivered lines would prevent unique-amount matching."""
    job = LineDeduplicationStream(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "bank_statements"))


def stream_embedding_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an embedding once for each distinct description in the bank feed."""
    job = EmbeddingStream(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        inputs.load_word_vector_model(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "bank_statements"))
