"""Streaming jobs that match ledger rows and uploads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.jobs.edits import StoredReport
from tieout.jobs.uploads import (
    PAIR_SCHEMA,
    REJECTED_SCHEMA,
    summarize_uploads,
    build_upload_reports,
)
from tieout.operators.ledgers import (
    BANK,
    MATCHING_COLUMNS,
    REGISTER,
    REQUIRED_COLUMNS,
    Ledgers,
    as_stacked,
)
from tieout.operators.search import PartnerSearch
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, new_scratch_path, inline_or_materialize
from tieout.session import run_concurrently
from tieout.sources.clustered import apply_pushdown_filters
from tieout.sources.files import is_write_complete
from tieout.sources.stored import BatchTable
from tieout.sources.tables import MATCH_FIELDS_SCHEMA, save_table
from tieout.sources.uploads import ScannedUploads
from tieout.streaming.job import StreamJob
from tieout.text.model import TextModel


class ReportStream(StreamJob):
    """Incrementally maintains each account's reconciliation results. The input is stacked ledger rows.

    New rows are appended to a ledger table, sorted by account, and the affected accounts are reconciled again. The
    account filter is pushed down to the scan, so a small micro-batch reads only a small part of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TextModel,
        config: MatchConfig = DEFAULT_CONFIG,
    ):
        super().__init__(spark, folder)
        schema = f"account_id bigint, side string, row_id bigint, {MATCH_FIELDS_SCHEMA}"
        self._rows = BatchTable(spark, f"{folder}/ledger_rows", schema, ["account_id"])
        self._report = StoredReport(spark, f"{folder}/report", model, config)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("account_id", "side", "row_id", *MATCHING_COLUMNS)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        _, account_ids = run_concurrently(
            self.spark,
            lambda: self._rows.append(batch_df, batch_id),
            lambda: inline_or_materialize(batch_df.select("account_id").distinct()),
        )
        ledger_rows = apply_pushdown_filters(self._rows.read(), account_ids)
        self._report.refresh(
            Ledgers.from_stacked(ledger_rows, ["account_id"]), account_ids
        )

    def result(self) -> DataFrame:
        return self._report.read().drop("refreshed")


class ProposalStream(StreamJob):
    """Proposes a register entry for each bank line on arrival. The input is the bank feed.

    Amount uniqueness is not known yet, so seeding is skipped and the account's entire register is searched. The lag
    model is persisted on the first run and never updated. The register (rewritten once per run) and the lag model
    are sorted by account, so a micro-batch reads only the Parquet pages for its accounts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register: DataFrame,
        lags: DataFrame,
        model: TextModel,
        config: MatchConfig = DEFAULT_CONFIG,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._config = config
        scope = ["account_id"]
        entries = as_stacked(register, REGISTER, scope, MATCHING_COLUMNS)
        self._register = save_table(entries, new_scratch_path(spark, "register"), scope)
        if not is_write_complete(spark, f"{folder}/lags"):
            save_table(
                lags.select(*scope, "lag_days", "p_date"), f"{folder}/lags", scope
            )
        self._lags = spark.read.parquet(f"{folder}/lags")
        schema = "account_id bigint, line_id bigint, entry_id bigint, confidence_score double, is_anomaly boolean"
        self._proposals = BatchTable(spark, f"{folder}/proposals", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return as_stacked(stream, BANK, ["account_id"], MATCHING_COLUMNS)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        account_ids = inline_or_materialize(batch_df.select("account_id").distinct())
        entries = join_lookup(
            apply_pushdown_filters(self._register, account_ids),
            account_ids,
            ["account_id"],
            "semi",
        )
        ledgers = Ledgers.from_stacked(batch_df.unionByName(entries), ["account_id"])
        matches = PartnerSearch(ledgers.stacked(), self._model, self._config).matches(
            apply_pushdown_filters(self._lags, account_ids)
        )
        proposals = ledgers.per_bank_row(matches, "entry_id", "confidence_score")
        self._proposals.append(
            proposals.withColumn("is_anomaly", F.col("entry_id").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self._proposals.read()


class UploadStream(StreamJob):
    """Reconciles each upload as it arrives, appending to `reports`, `summaries` and `rejected` exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TextModel,
        config: MatchConfig = DEFAULT_CONFIG,
    ):
        super().__init__(spark, folder)
        self._model, self._config = model, config
        self.reports = BatchTable(
            spark,
            f"{folder}/reports",
            "upload_id bigint, account_id bigint, bank_record_no int, register_record_no int, match_type string, "
            f"confidence_score double, amount decimal(18,2), {PAIR_SCHEMA}",
        )
        self.summaries = BatchTable(
            spark,
            f"{folder}/summaries",
            "upload_id bigint, account_id bigint, status string, seeds bigint, scored_matches bigint, "
            "bank_anomalies bigint, register_anomalies bigint, precision double, recall double, f1 double",
        )
        self.rejected = BatchTable(spark, f"{folder}/rejected", REJECTED_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads = ScannedUploads(batch_df, columns=REQUIRED_COLUMNS)
        reports = materialize(build_upload_reports(uploads, self._model, self._config))
        run_concurrently(
            self.spark,
            lambda: self.reports.append(reports, batch_id),
            lambda: self.summaries.append(
                summarize_uploads(uploads, reports), batch_id
            ),
            lambda: self.rejected.append(uploads.rejected, batch_id),
        )

    def result(self) -> DataFrame:
        return self.summaries.read()
