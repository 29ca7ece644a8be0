"""Queries for amount-based matching and clearing lag estimation. None of them requires a text model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import month_start
from tieout.jobs.reconcile import report_lags
from tieout.operators.ambiguity import find_ambiguity_groups
from tieout.operators.lags import count_lags, measure_drift, summarize_lags
from tieout.operators.reports import PAIR_TEXTS, SEED_EXTRAS
from tieout.operators.seeding import (
    explain_residual,
    find_windowed_seeds,
    count_by_amount,
)
from tieout.plans import inputs
from tieout.scratch import materialize


def unique_amount_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seed matches: pairs of rows whose amount occurs exactly once in each of the account's ledgers."""
    seeds_df = inputs.get_detailed_seed_matches(inputs.ledgers(spark, data_dir))
    return seeds_df.select(
        "account_id",
        "line_id",
        "entry_id",
        "amount",
        *PAIR_TEXTS,
        *SEED_EXTRAS,
        "lag_days",
    )


def residual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from both ledgers that could not be matched by amount, with the reason for each."""
    residual_df = explain_residual(inputs.ledgers(spark, data_dir))
    return residual_df.select(
        "side",
        "row_id",
        "account_id",
        "transaction_id",
        "txn_date",
        "description",
        "amount",
        "reason",
    )


def amount_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each amount per account and ledger, and flag the amounts that produce a seed match."""
    amount_counts_df = count_by_amount(
        inputs.ledgers(spark, data_dir).stacked(), ["account_id"]
    )
    return amount_counts_df.select(
        "account_id", "amount", "bank_count", "register_count", "shared_unique"
    )


def windowed_seed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match residual rows whose amount repeats over the year but is unique within a clearing window."""
    return find_windowed_seeds(
        inputs.get_residual_rows(inputs.ledgers(spark, data_dir)), ["account_id"]
    )


def ambiguity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group residual rows with similar amounts and dates so that one accountant can resolve them together."""
    residual_df = inputs.get_residual_rows(inputs.ledgers(spark, data_dir))
    materialized_df = materialize(
        residual_df.select("account_id", "side", "row_id", "txn_date", "amount")
    )
    return find_ambiguity_groups(materialized_df, ["account_id"])


def lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of clearing lags, in days, for each account's seed matches."""
    return report_lags(inputs.ledgers(spark, data_dir))


def lag_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clearing lags by bank and spending category."""
    lag_counts_df = count_lags(
        inputs.get_detailed_seed_matches(inputs.ledgers(spark, data_dir)),
        ["account_id", "category"],
    )
    return summarize_lags(
        inputs.with_bank_code(spark, data_dir, lag_counts_df), ["bank_code", "category"]
    )


def lag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each bank's lag distribution. A large drift indicates a stale lag model."""
    seeds_df = count_by_amount(
        inputs.ledgers(spark, data_dir).stacked(), ["account_id"]
    ).filter("shared_unique")
    monthly_seeds_df = seeds_df.withColumn(
        "month_start", month_start(F.col("date_bank"))
    )
    lag_counts_df = count_lags(monthly_seeds_df, ["account_id", "month_start"])
    return measure_drift(
        inputs.with_bank_code(spark, data_dir, lag_counts_df), ["bank_code"]
    )
