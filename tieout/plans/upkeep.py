"""Incremental updates to stored results from register edits, review decisions and monthly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.decisions import ReviewedMatches
from tieout.jobs.edits import (
    StoredRegister,
    StoredReport,
    find_changed_matches,
    apply_edits,
    get_affected_accounts,
)
from tieout.jobs.monthly import MonthlyClose, MonthlyReports
from tieout.operators.ledgers import Ledgers
from tieout.plans import inputs
from tieout.sources.tables import read_table


def apply_register_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored check register and return the result."""
    register = StoredRegister(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/register"
    )
    register.initialize(read_table(spark, data_dir, "check_register"))
    register.merge(read_table(spark, data_dir, "register_edits"))
    return register.read()


def incremental_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored report after register edits, recomputing only the affected accounts."""
    ledgers = inputs.ledgers(spark, data_dir)
    edits = read_table(spark, data_dir, "register_edits")
    base_dir = inputs.resolve_output_dir(spark, output_dir)
    report = StoredReport(
        spark, f"{base_dir}/report", inputs.load_word_vector_model(spark, data_dir)
    )
    report.initialize(ledgers)
    edited_ledgers = Ledgers(ledgers.bank, apply_edits(ledgers.register, edits))
    report.refresh(edited_ledgers, get_affected_accounts(ledgers.register, edits))
    return report.read()


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank rows whose match changed because the register was edited."""
    edits = read_table(spark, data_dir, "register_edits")
    return find_changed_matches(
        inputs.ledgers(spark, data_dir),
        edits,
        inputs.load_word_vector_model(spark, data_dir),
    )


def apply_review_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge accountants' confirmations and rejections into the stored matches and return the result."""
    run = inputs.reconciliation(spark, data_dir)
    matches = ReviewedMatches(spark, inputs.resolve_output_dir(spark, output_dir))
    matches.initialize(run)
    matches.merge(read_table(spark, data_dir, "review_decisions"), run.ledgers)
    return matches.read()


def reconcile_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each calendar month independently, writing one report partition per month."""
    reports = MonthlyReports(spark, inputs.resolve_output_dir(spark, output_dir))
    reports.catch_up(
        inputs.ledgers(spark, data_dir), inputs.load_word_vector_model(spark, data_dir)
    )
    return reports.read()


def carry_forward_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close each month in order, carrying open rows and lags forward, and return each bank row's status."""
    ledgers = inputs.ledgers(spark, data_dir)
    monthly_close = MonthlyClose(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        inputs.load_word_vector_model(spark, data_dir),
    )
    monthly_close.run(ledgers)
    return monthly_close.statuses(ledgers)
