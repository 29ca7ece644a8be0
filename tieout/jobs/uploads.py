"""Jobs that process uploaded CSV files. Rejected uploads are quarantined with their status and never block others."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.functions.money import (
    HIGH_PRECISION_DECIMALS,
    money_type_with_scale,
    parse_money,
)
from tieout.jobs.reconcile import publish_summary, report_seeds
from tieout.operators.evaluation import PAIR_COUNTS, RATIOS, summarize_report
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.ledgers import (
    BANK,
    SHARED_COLUMNS,
    EXTRA_COLUMN,
    REGISTER,
    REQUIRED_COLUMNS,
    on_side,
    select_side,
)
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.reports import (
    PHASE_COUNTS,
    audit_report,
    inspect_register,
    build_review_rows,
)
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize
from tieout.session import run_concurrently
from tieout.sources.report_csv import write_report_csv
from tieout.sources.stored import BatchTable, VersionedTable
from tieout.sources.tables import ENTRY_SCHEMA, FEED_SCHEMAS, save_table
from tieout.sources.uploads import ACCEPTED, UPLOAD_COLUMNS, ScannedUploads, Uploads
from tieout.text.model import TextModel

log = logging.getLogger(__name__)

UPLOAD_SCOPE = ("upload_id", "account_id")
RECORD_NUMBERS = {"line_id": "bank_record_no", "entry_id": "register_record_no"}
ROW_IDS = {record_no: row_id for row_id, record_no in RECORD_NUMBERS.items()}

PAIR_SCHEMA = (
    "transaction_id_bank string, transaction_id_check string, date_bank date, date_check date, "
    "description_bank string, description_check string, amount_bank decimal(18,2), amount_check decimal(18,2)"
)
REJECTED_SCHEMA = f"{FEED_SCHEMAS['ledger_uploads']}, status string"


def reconcile_records(
    records: DataFrame, model: TextModel, config: MatchConfig = DEFAULT_CONFIG
) -> Reconciliation:
    """Reconcile each upload independently, using record numbers as row ids."""
    columns = (
        name for name in records.columns if name in (*REQUIRED_COLUMNS, EXTRA_COLUMN)
    )
    stacked_df = records.selectExpr(
        *UPLOAD_SCOPE, "side", "record_no AS row_id", *columns
    )
    return Reconciliation(
        select_side(stacked_df, BANK),
        select_side(stacked_df, REGISTER),
        model,
        replace(config, scope=UPLOAD_SCOPE),
    )


def build_upload_reports(
    scanned: ScannedUploads, model: TextModel, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the audit report for every accepted upload."""
    return restore_record_numbers(
        audit_report(
            reconcile_records(scanned.records_of(scanned.accepted), model, config)
        )
    )


def restore_record_numbers(pairs: DataFrame) -> DataFrame:
    """Convert row ids back to record numbers."""
    int_casts = {name: F.col(name).cast("int") for name in ROW_IDS}
    return pairs.withColumnsRenamed(RECORD_NUMBERS).withColumns(int_casts)


def seed_uploads(
    uploads: Uploads, decimals: int = HIGH_PRECISION_DECIMALS
) -> DataFrame:
    """Split every accepted upload into unique-amount pairs and residual rows, and log the number of pairs.

    Amounts are compared to `decimals` places, and extra input columns are preserved. No text model is needed.
    """
    scanned = ScannedUploads(uploads, columns=("txn_date", "amount_text", EXTRA_COLUMN))
    derived_columns = {
        "row_id": F.col("record_no"),
        "amount": parse_money(F.col("amount_text"), money_type_with_scale(decimals)),
    }
    stacked_df = scanned.records_of(scanned.accepted).withColumns(derived_columns)
    return report_seeds(stacked_df, UPLOAD_SCOPE).withColumnsRenamed(RECORD_NUMBERS)


def summarize_uploads(scanned: ScannedUploads, reports: DataFrame) -> DataFrame:
    """Return each upload's `status`, plus match and pair counts, precision, recall and F1 for accepted uploads."""
    summary = summarize_report(reports.withColumnsRenamed(ROW_IDS), UPLOAD_SCOPE)
    is_accepted = F.col("status") == ACCEPTED
    metric_names = (*PHASE_COUNTS.values(), *PAIR_COUNTS, *RATIOS)
    metrics = (
        F.when(is_accepted, F.nvl(F.col(name), F.lit(0))).alias(name)
        for name in metric_names
    )
    return scanned.statuses.join(summary, list(UPLOAD_SCOPE), "left").select(
        *UPLOAD_SCOPE, "status", *metrics
    )


def quarantine(rejected: DataFrame, output_dir: str) -> DataFrame:
    """Write the rejected uploads, unchanged and with their status, to `quarantine` in `output_dir`."""
    return save_table(rejected, f"{output_dir}/quarantine")


def reconcile_uploads(
    uploads: Uploads,
    model: TextModel,
    output_dir: str,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconcile every upload and return the saved reports.

    Writes `audit_report`, `audit_report_csv`, `summary` and `quarantine` to `output_dir`, overwriting existing output.
    """
    scanned = ScannedUploads(uploads, columns=REQUIRED_COLUMNS)
    reports = save_table(
        build_upload_reports(scanned, model, config), f"{output_dir}/audit_report"
    )
    run_concurrently(
        reports.sparkSession,
        lambda: write_report_csv(reports, f"{output_dir}/audit_report_csv"),
        lambda: publish_summary(
            summarize_uploads(scanned, reports), output_dir, without=PAIR_COUNTS
        ),
        lambda: quarantine(scanned.rejected, output_dir),
    )
    return reports


class ReviewStore:
    """Store the matches from each account's latest accepted upload in `base_dir` for accountants to review.

    Upload results are appended, and the small `current` table points to each account's latest upload.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        key_schema = "account_id bigint, upload_id bigint"
        match_schema = f"bank_record_no int, register_record_no int, match_type string, confidence_score double, {PAIR_SCHEMA}"
        record_schema = f"record_no int, {ENTRY_SCHEMA}, category string, notes string"
        self._matches = BatchTable(
            spark, f"{base_dir}/matches", f"{key_schema}, {match_schema}"
        )
        self._register = BatchTable(
            spark, f"{base_dir}/register", f"{key_schema}, {record_schema}"
        )
        self._current = VersionedTable(
            spark, f"{base_dir}/current", f"{key_schema}, uploaded_at timestamp_ntz"
        )
        self.rejected = BatchTable(spark, f"{base_dir}/rejected", REJECTED_SCHEMA)

    def update(
        self, uploads: Uploads, model: TextModel, config: MatchConfig = DEFAULT_CONFIG
    ) -> int:
        """Replace the results for accounts with a newer accepted upload and return the number of matches."""
        scanned = ScannedUploads(uploads)
        current_uploads = self._current.read()
        generation = self._current.next_generation
        candidate_uploads = union_by_name(
            current_uploads, scanned.accepted.select(*UPLOAD_COLUMNS)
        )
        latest_uploads = materialize(
            first_n_per_key(
                candidate_uploads,
                ["account_id"],
                [F.desc("uploaded_at"), F.desc("upload_id")],
            )
        )
        records = scanned.records_of(
            materialize(latest_uploads.join(current_uploads, "upload_id", "anti"))
        )
        match_obs = Observation()
        missing_file_obs = Observation()
        matches = build_review_rows(reconcile_records(records, model, config)).observe(
            match_obs, F.expr("count(*) AS n")
        )
        rejected = _filter_new_uploads(self.rejected.read(generation), scanned.rejected)
        rejected = rejected.observe(
            missing_file_obs, F.expr("count_if(status = 'missing_file') AS n")
        )
        run_concurrently(
            self._spark,
            lambda: self._matches.append(restore_record_numbers(matches), generation),
            lambda: self._register.append(
                records.filter(on_side(REGISTER)), generation
            ),
            lambda: self.rejected.append(rejected, generation),
        )
        # Commit last: if the job stops before this write, the next update reuses the same generation.
        self._current.write(latest_uploads)
        log.info(
            "%d transactions matched; %d uploads lack a file",
            match_obs.get["n"],
            missing_file_obs.get["n"],
        )
        return match_obs.get["n"]

    def matches(self) -> DataFrame:
        return self._of_current_uploads(self._matches)

    def inspect(self) -> DataFrame:
        """Return every stored register record with its first match. `entry_id` and `line_id` are record numbers."""
        register = self._of_current_uploads(self._register).withColumnRenamed(
            "record_no", "entry_id"
        )
        return inspect_register(
            register, self.matches().withColumnsRenamed(ROW_IDS), UPLOAD_SCOPE
        )

    def _of_current_uploads(self, table: BatchTable) -> DataFrame:
        return join_lookup(
            table.read(), self._current.read(), ["account_id", "upload_id"], "semi"
        )


class UploadedLedgers:
    """Store the latest record per account, side and transaction id in `base_dir`, upserted from accepted uploads."""

    _KEYS = ("account_id", "side", "transaction_id")
    _VALUES = ("txn_date", "description", "amount", "txn_type")
    _RECENCY = ("uploaded_at", "upload_id", "record_no")

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        record_schema = (
            f"account_id bigint, side string, {ENTRY_SCHEMA}, upload_id bigint"
        )
        metadata_schema = "times_seen bigint, uploaded_at timestamp_ntz, record_no int"
        self._ledger = VersionedTable(
            spark, f"{base_dir}/ledger", f"{record_schema}, {metadata_schema}"
        )
        self._merged = BatchTable(spark, f"{base_dir}/merged", "upload_id bigint")
        self.rejected = BatchTable(spark, f"{base_dir}/rejected", REJECTED_SCHEMA)
        self.without_id = BatchTable(
            spark, f"{base_dir}/without_id", f"{record_schema}, record_no int"
        )

    def merge(self, uploads: Uploads) -> None:
        """Upsert records from uploads not yet merged, keeping the latest record per id regardless of merge order."""
        generation = self._ledger.next_generation
        scanned = ScannedUploads(
            uploads, without=self._merged.read(generation), columns=SHARED_COLUMNS
        )
        records = scanned.records_of(scanned.accepted)
        has_id = F.col("transaction_id").isNotNull()
        incoming_df = records.filter(has_id).withColumn("times_seen", F.lit(1))
        latest_record = F.max_by(
            F.struct(*self._VALUES, *self._RECENCY), F.struct(*self._RECENCY)
        )
        upserts = (
            union_by_name(
                incoming_df,
                self._ledger.read().join(
                    incoming_df.select(*self._KEYS).distinct(), list(self._KEYS), "semi"
                ),
            )
            .groupBy(*self._KEYS)
            .agg(latest_record.alias("latest"), F.sum("times_seen").alias("times_seen"))
            .select(*self._KEYS, "latest.*", "times_seen")
        )
        # Uploads are recorded under the next ledger generation and only count as merged once it is committed.
        run_concurrently(
            self._spark,
            lambda: self._merged.append(scanned.accepted, generation),
            lambda: self.rejected.append(
                _filter_new_uploads(self.rejected.read(generation), scanned.rejected),
                generation,
            ),
            lambda: self.without_id.append(records.filter(~has_id), generation),
        )
        self._ledger.upsert(materialize(upserts), self._KEYS)

    def read(self) -> DataFrame:
        return self._ledger.read().drop("uploaded_at", "record_no")


def _filter_new_uploads(existing_df: DataFrame, uploads: DataFrame) -> DataFrame:
    return uploads.join(existing_df.select("upload_id"), "upload_id", "anti")
