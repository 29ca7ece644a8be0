"""Reconcile files exported by other systems, with unknown date formats, any decimal scale and extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.functions.money import (
    HIGH_PRECISION_DECIMALS,
    money_type_with_scale,
    parse_money,
)
from tieout.jobs.uploads import restore_record_numbers, quarantine, reconcile_records
from tieout.operators.date_formats import EXPORT_FORMATS, with_inferred_dates
from tieout.operators.ledgers import EXTRA_COLUMN
from tieout.operators.reconciliation import SCORED
from tieout.operators.reports import AUDIT_LABELS, audit_report
from tieout.session import run_concurrently
from tieout.sources.report_csv import write_report_csv
from tieout.sources.tables import save_table
from tieout.sources.uploads import FILE_KEYS, ScannedUploads, Uploads
from tieout.text.model import TextModel

EXPORT_COLUMNS = (
    "transaction_id",
    "date_text",
    "description",
    "amount_text",
    EXTRA_COLUMN,
)

_EXTRA_COLUMNS = ("extra_bank", "extra_check")


def reconcile_exports(
    uploads: Uploads,
    model: TextModel,
    output_dir: str,
    decimals: int = HIGH_PRECISION_DECIMALS,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconcile each upload independently, inferring the date format per file, and return the saved reports.

    An upload is quarantined if a file is missing, lacks a column, or has a record that fails to parse in its format.
    """
    scanned = ScannedUploads(
        uploads, columns=(*EXPORT_COLUMNS, "txn_date"), date_formats=EXPORT_FORMATS
    )
    return publish_exports(
        scanned.records_of(scanned.accepted),
        scanned.rejected,
        model,
        output_dir,
        decimals,
        config,
    )


def publish_exports(
    records: DataFrame,
    rejected: DataFrame,
    model: TextModel,
    output_dir: str,
    decimals: int = HIGH_PRECISION_DECIMALS,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconcile records with the `EXPORT_COLUMNS`, inferring each file's date format unless `txn_date` is present.

    Amounts are compared to `decimals` places. Extra source columns never affect matching; they are reported as
    `extra_bank` and `extra_check` for seed matches and anomalies. Overwrites three outputs in `output_dir`:
    `audit_report`, `audit_report_csv` (without those two columns) and `quarantine` (the `rejected` uploads).
    """
    with_dates = (
        records
        if "txn_date" in records.columns
        else with_inferred_dates(records, FILE_KEYS)
    )
    parsed = with_dates.withColumn(
        "amount", parse_money(F.col("amount_text"), money_type_with_scale(decimals))
    )
    report = restore_record_numbers(
        audit_report(reconcile_records(parsed, model, config), EXTRA_COLUMN)
    )
    is_unscored = F.col("match_type") != AUDIT_LABELS[SCORED]
    masked_report = report.withColumns(
        {name: F.when(is_unscored, F.col(name)) for name in _EXTRA_COLUMNS}
    )
    saved_report = save_table(masked_report, f"{output_dir}/audit_report")
    run_concurrently(
        saved_report.sparkSession,
        lambda: write_report_csv(
            saved_report.drop(*_EXTRA_COLUMNS), f"{output_dir}/audit_report_csv"
        ),
        lambda: quarantine(rejected, output_dir),
    )
    return saved_report
