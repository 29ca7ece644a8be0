"""Data profiling and quality checks to run on the ledgers before reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import profiling
from tieout.operators.accounting import find_balance_breaks
from tieout.plans import inputs
from tieout.sources.tables import read_table


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, duplicates and the share of amounts eligible for seeding, per account and ledger."""
    return profiling.profile_ledgers(
        inputs.ledgers(spark, data_dir).stacked(), ["account_id"]
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and classify each as a repeated row or a reused ID."""
    return profiling.find_duplicate_ids(
        inputs.ledgers(spark, data_dir).stacked(), ["account_id"]
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement lines that differ from the expected running balance, suggesting missing or duplicate lines."""
    return find_balance_breaks(
        read_table(spark, data_dir, "bank_statements"),
        read_table(spark, data_dir, "accounts"),
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly cardinality of amounts and descriptions to predict amount collisions and embedding cost."""
    return profiling.estimate_distinct_values(inputs.ledgers(spark, data_dir).stacked())


def dominant_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent (account, amount) pairs. These fixed-amount payments can never be seed matches."""
    return profiling.most_frequent_amounts(
        read_table(spark, data_dir, "bank_statements"), ["account_id"]
    )
