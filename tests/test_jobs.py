"""Tests for persisted job output, idempotent reruns and recovery after interruption."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_account, count_lags, split_seeds, top_pairs
from tests.compare import assert_equals_sql, assert_same_rows
from tests.conditions import stopped_before
from tieout import Ledgers, audit_report
from tieout.jobs.decisions import ReviewedMatches
from tieout.jobs.edits import StoredRegister
from tieout.jobs.monthly import MonthlyClose, MonthlyReports
from tieout.jobs.reconcile import publish_report, report_lags
from tieout.jobs.uploads import ReviewStore, UploadedLedgers
from tieout.plans import upkeep_sql, uploads_sql
from tieout.plans.streams_sql import STREAM_RECONCILE_UPLOADS
from tieout.plans.upkeep import incremental_reconcile
from tieout.plans.uploads import reconcile_csv_files
from tieout.sources.tables import read_table


def make_out_of_order_batches(df, time_column):
    """Split a DataFrame into two batches by time, returning the newer batch first."""
    return [df.filter(f"{time_column} {op} '2025-03-01'") for op in (">=", "<")]


def test_rerun_overwrites_published_report(spark, odd_run, tmp_path, caplog):
    report = audit_report(odd_run)
    publish_report(report.limit(5), odd_run.scope, str(tmp_path))
    with caplog.at_level(logging.INFO, "tieout"):
        assert_same_rows(publish_report(report, odd_run.scope, str(tmp_path)), report)
    exported = spark.read.csv(
        str(tmp_path / "audit_report_csv"), header=True, multiLine=True, escape='"'
    )
    assert (exported.columns, exported.count()) == (report.columns, report.count())
    assert (
        f"{odd_run.seeds.count()} seeds and {odd_run.scored.count()} scored matches"
        in caplog.text
    )
    assert "precision" in caplog.text


@pytest.mark.concurrent
def test_lags_are_sorted_ascending_per_account(odd_run):
    for rows in group_by_account(report_lags(odd_run.ledgers).collect()).values():
        assert rows == sorted(rows)


@pytest.mark.concurrent
def test_summarizes_uploads_and_quarantines_rejects_unchanged(spark, odd_dir, tmp_path):
    reconcile_csv_files(spark, odd_dir, str(tmp_path))
    assert_equals_sql(
        spark.read.parquet(str(tmp_path / "summary")), odd_dir, STREAM_RECONCILE_UPLOADS
    )
    status_sql = f"SELECT u.*, status FROM ledger_uploads u JOIN ({uploads_sql.UPLOAD_VALIDATION}) USING (upload_id)"
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_equals_sql(quarantine, odd_dir, f"{status_sql} WHERE status <> 'accepted'")


@pytest.mark.concurrent
def test_review_store_keeps_latest_accepted_upload(spark, odd_dir, odd_run, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    uploads = read_table(spark, odd_dir, "ledger_uploads")
    store.update(uploads.filter("upload_id % 2 = 0"), odd_run.model)
    with stopped_before(tmp_path / "current"):
        store.update(uploads.filter("upload_id % 2 = 1"), odd_run.model)
    store.update(uploads.filter("upload_id % 2 = 1"), odd_run.model)
    assert store.update(uploads, odd_run.model) == 0
    assert_equals_sql(store.matches(), odd_dir, uploads_sql.REVIEW_UPLOADS)
    matched = store.inspect().filter("NOT is_anomaly").select("upload_id", "entry_id")
    assert_same_rows(
        matched, store.matches().select("upload_id", "register_record_no").distinct()
    )


@pytest.mark.concurrent
def test_upload_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    ledgers = UploadedLedgers(spark, str(tmp_path))
    uploads = read_table(spark, odd_dir, "ledger_uploads")
    newer, older = make_out_of_order_batches(uploads, "uploaded_at")
    with stopped_before(tmp_path / "ledger"):
        ledgers.merge(older)
    for batch in (newer, older, uploads):
        ledgers.merge(batch)
    assert_equals_sql(ledgers.read(), odd_dir, uploads_sql.MERGE_UPLOADED_LEDGERS)
    records_sql = (
        "SELECT upload_id, side, record_no FROM records JOIN accepted USING (upload_id)"
    )
    missing_id_df = ledgers.without_id.read().select("upload_id", "side", "record_no")
    assert_equals_sql(
        missing_id_df,
        odd_dir,
        f"{uploads_sql.UPLOAD_SCAN_CTES} {records_sql} WHERE transaction_id IS NULL",
    )


@pytest.mark.concurrent
def test_late_arriving_edit_does_not_overwrite_newer_edit(spark, odd_dir, tmp_path):
    register = StoredRegister(spark, str(tmp_path))
    newer, older = make_out_of_order_batches(
        read_table(spark, odd_dir, "register_edits"), "edited_at"
    )
    for batch in (newer, older, older):
        register.initialize(read_table(spark, odd_dir, "check_register"))
        register.merge(batch)
    assert_equals_sql(register.read(), odd_dir, upkeep_sql.APPLY_REGISTER_EDITS)


@pytest.mark.concurrent
def test_incremental_refresh_resumes_and_writes_only_affected_accounts(
    spark, odd_dir, tmp_path
):
    with stopped_before(tmp_path / "report/accounts/batch=1"):
        incremental_reconcile(spark, odd_dir, str(tmp_path))
    report = incremental_reconcile(spark, odd_dir, str(tmp_path))
    assert_equals_sql(report, odd_dir, upkeep_sql.INCREMENTAL_RECONCILE)
    written = spark.read.parquet(str(tmp_path / "report/outcomes/batch=1"))
    unchanged = report.filter("NOT refreshed")
    assert not unchanged.isEmpty() and written.join(unchanged, "account_id").isEmpty()


@pytest.mark.concurrent
def test_decision_merge_is_idempotent_and_order_independent(
    spark, odd_dir, odd_run, tmp_path
):
    matches = ReviewedMatches(spark, str(tmp_path))
    matches.initialize(odd_run)
    newer, older = make_out_of_order_batches(
        read_table(spark, odd_dir, "review_decisions"), "decided_at"
    )
    with stopped_before(tmp_path / "matches"):
        matches.merge(newer, odd_run.ledgers)
    for batch in (newer, older):
        matches.merge(batch, odd_run.ledgers)
    assert_equals_sql(matches.read(), odd_dir, upkeep_sql.APPLY_REVIEW_DECISIONS)


@pytest.mark.concurrent
def test_month_partitions_are_written_and_overwritten_independently(
    spark, odd_dir, odd_run, tmp_path
):
    def list_report_files():
        return set(tmp_path.glob("report/*/*.parquet"))

    reports = MonthlyReports(spark, str(tmp_path))
    ledgers = odd_run.ledgers
    reports.rerun(ledgers, odd_run.model, ["2025-01"])
    january_files = list_report_files()
    reports.catch_up(ledgers, odd_run.model)
    assert january_files < list_report_files()
    assert_equals_sql(reports.read(), odd_dir, upkeep_sql.RECONCILE_BY_MONTH)

    files_before = list_report_files()
    dated_ledgers = Ledgers(
        *(
            ledger.dropna(subset="txn_date")
            for ledger in (ledgers.bank, ledgers.register)
        )
    )
    reports.rerun(dated_ledgers, odd_run.model, ["2025-02", "undated"])
    assert {file.parent.name for file in files_before ^ list_report_files()} == {
        "period=2025-02",
        "period=undated",
    }
    assert_equals_sql(
        reports.read(),
        odd_dir,
        f"FROM ({upkeep_sql.RECONCILE_BY_MONTH}) WHERE month_start IS NOT NULL",
    )


def compute_expected_close(reference):
    def get_month_start(row):
        return row["txn_date"] and row["txn_date"].replace(day=1)

    closed, registers = {}, group_by_account(reference.register)
    for account, bank in group_by_account(reference.bank).items():
        lines, entries, lags = [], [], Counter()
        for month in sorted(
            {get_month_start(row) for row in bank + registers[account]} - {None}
        ):
            lines += [row for row in bank if get_month_start(row) == month]
            entries += [
                row for row in registers[account] if get_month_start(row) == month
            ]
            seeds, lines, entries = split_seeds(lines, entries)
            lags += count_lags(seeds)
            scored = top_pairs(reference.pairs(lines, entries, lags), floor=0.5)
            closed |= {
                line["line_id"]: ("seed", entry["entry_id"], month, None)
                for line, entry in seeds
            }
            closed |= {
                line_id: ("scored", entry_id, month, score)
                for _, line_id, entry_id, score, _ in scored
            }
            lines = [row for row in lines if row["line_id"] not in closed]
            entries = [
                row
                for row in entries
                if row["entry_id"] not in {pair[2] for pair in scored}
            ]
    open_status = ("open", None, None, None)
    return [
        (row["account_id"], row["line_id"], *closed.get(row["line_id"], open_status))
        for row in reference.bank
    ]


@pytest.mark.concurrent
def test_monthly_close_resumes_after_last_closed_month(
    spark, odd_run, odd_truth, tmp_path
):
    close = MonthlyClose(spark, str(tmp_path), odd_run.model)
    ledgers = odd_run.ledgers
    assert close.statuses(ledgers).filter(F.col("status") != "open").isEmpty()
    with stopped_before(tmp_path / "months/2025-02-01/open_rows"):
        close.run(ledgers)
    assert close.closed_months[-1] == date(2025, 1, 1)
    january_files = set(tmp_path.glob("months/2025-01-01/*/*.parquet"))
    close.run(ledgers)
    assert january_files == set(tmp_path.glob("months/2025-01-01/*/*.parquet"))
    assert_same_rows(close.statuses(ledgers), compute_expected_close(odd_truth))
