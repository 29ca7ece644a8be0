"""End-to-end reconciliation queries and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.reconcile import (
    PublishedReview,
    export_ordered_csv,
    publish_report,
    publish_review_table,
)
from tieout.operators import accounting, reports
from tieout.operators.ledgers import DETAIL_COLUMNS, ID
from tieout.plans import inputs
from tieout.sources.tables import read_table


def reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile every account, write the audit report and its summary, and return the report."""
    return publish_report(
        audit_report(spark, data_dir),
        ["account_id"],
        inputs.resolve_output_dir(spark, output_dir),
    )


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds, scored matches and both ledgers' anomalies in one table."""
    return reports.audit_report(inputs.reconciliation(spark, data_dir, ID))


def csv_report_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the audit report as sorted CSV for auditors, and return the rows of the written files."""
    csv_dir = f"{inputs.resolve_output_dir(spark, output_dir)}/audit_report_csv"
    return export_ordered_csv(inputs.reconciliation(spark, data_dir, ID), csv_dir)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of report rows for manual review, stratified by account and match type."""
    reconciliation = inputs.reconciliation(spark, data_dir)
    return reports.sample_report(
        reports.with_match_type(reconciliation.outcomes), reconciliation.scope
    )


def phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's rows, matches per phase and anomalies per side."""
    return reports.count_phases(inputs.reconciliation(spark, data_dir))


def review_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all matches, each with its confidence score and both amounts."""
    reconciliation = inputs.reconciliation(spark, data_dir, *DETAIL_COLUMNS)
    return publish_review_table(
        reconciliation, inputs.resolve_output_dir(spark, output_dir)
    )


def inspect_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every register row with a display label and either its first match or an anomaly flag."""
    return reports.inspect_run(inputs.reconciliation(spark, data_dir, ID))


def lookup_by_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the match for each requested register transaction ID.

    Uses the published review table if available, otherwise reconciles only the requested accounts.
    """
    requests_df = read_table(spark, data_dir, "lookup_requests")
    if output_dir and (published_review := PublishedReview(spark, output_dir)).exists():
        return published_review.answer(
            requests_df, read_table(spark, data_dir, "check_register")
        )
    reconciliation = inputs.reconciliation(spark, data_dir, ID).restricted_to(
        requests_df
    )
    return reports.look_up_requests(
        requests_df,
        reconciliation.ledgers.register,
        reports.build_review_rows(reconciliation),
        reconciliation.scope,
    )


def anomaly_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of each account's unmatched items by aging bucket."""
    return accounting.age_anomalies(inputs.reconciliation(spark, data_dir))


def reconciliation_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each account's bank and register totals by cause."""
    return accounting.reconcile_totals(inputs.reconciliation(spark, data_dir))


def month_end_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's outstanding payments and deposits in transit at the end of every statement month."""
    return accounting.outstanding_at_month_ends(inputs.reconciliation(spark, data_dir))
