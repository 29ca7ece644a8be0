"""Publish reconciliation outputs: the audit report, its summary and the review table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.operators.date_formats import with_parsed_dates
from tieout.operators.evaluation import PAIR_COUNTS, summarize_report, with_ratio_texts
from tieout.operators.frames import count_of
from tieout.operators.lags import learn_lags
from tieout.operators.ledgers import (
    BANK,
    ID,
    REGISTER,
    Ledgers,
    normalize_ledger_schema,
    require_columns,
)
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.reports import (
    PHASE_COUNTS,
    look_up_requests,
    audit_report,
    inspect_register,
    number_report,
    review_table,
)
from tieout.operators.seeding import find_seeds, seeds_and_residual
from tieout.scratch import materialize, materialize_with_count
from tieout.session import run_concurrently
from tieout.sources.clustered import apply_pushdown_filters
from tieout.sources.files import is_write_complete
from tieout.sources.report_csv import read_report_csv, write_report_csv
from tieout.sources.tables import save_table
from tieout.text.model import TextModel

log = logging.getLogger(__name__)


def reconcile_with_string_dates(
    bank: DataFrame,
    register: DataFrame,
    model: TextModel,
    bank_format: str | None = None,
    register_format: str | None = None,
    config: MatchConfig = DEFAULT_CONFIG,
) -> Reconciliation:
    """Reconcile two ledgers whose `txn_date` is a string. Each ledger's date format is inferred unless specified.

    Timestamps are parsed without a time zone, and lags are measured in whole elapsed days. A value that does not
    match the format fails the run with an error that includes the value.
    """

    def parse_dates(ledger: DataFrame, side: str, date_format: str | None) -> DataFrame:
        require_columns(ledger, ["txn_date"], f"the {side} ledger")
        return with_parsed_dates(ledger, f"the {side} ledger", date_format)

    return Reconciliation(
        parse_dates(bank, BANK, bank_format),
        parse_dates(register, REGISTER, register_format),
        model,
        config,
    )


def publish_report(
    report: DataFrame, scope: Sequence[str], output_dir: str, ordered: bool = False
) -> DataFrame:
    """Write an audit report, overwriting any existing one, and return the saved rows.

    Writes `audit_report` (Parquet), `audit_report_csv` and `summary` to `output_dir`, and logs the totals. The
    summary holds match counts, precision, recall and F1 per scope. If `ordered` is set, the CSV rows are numbered
    and sorted for readability, which costs two extra shuffles.
    """
    saved_df = save_table(report, f"{output_dir}/audit_report")
    export_df = _sort_report(saved_df, scope) if ordered else saved_df
    run_concurrently(
        report.sparkSession,
        lambda: write_report_csv(export_df, f"{output_dir}/audit_report_csv"),
        lambda: publish_summary(summarize_report(saved_df, scope), output_dir),
    )
    return saved_df


def publish_summary(
    summary: DataFrame, output_dir: str, without: Sequence[str] = ()
) -> None:
    """Write a summary, dropping the columns in `without`, and log the totals observed during the write."""
    observation = Observation()
    total_exprs = (
        count_of(name).alias(name) for name in (*PHASE_COUNTS.values(), *PAIR_COUNTS)
    )
    save_table(
        summary.observe(observation, *total_exprs).drop(*without),
        f"{output_dir}/summary",
    )
    if log.isEnabledFor(logging.INFO):
        # The optimizer evaluates a row of literals locally, so formatting does not trigger a Spark job either.
        totals_df = summary.sparkSession.sql("VALUES 0").withColumns(
            {name: F.lit(n) for name, n in observation.get.items()}
        )
        totals = with_ratio_texts(totals_df).first().asDict()
        log.info(
            "%(seeds)d seeds and %(scored_matches)d scored matches for %(expected)d bank rows",
            totals,
        )
        log.info(
            "%(bank_anomalies)d bank anomalies and %(register_anomalies)d register anomalies",
            totals,
        )
        log.info(
            "precision %(precision_text)s, recall %(recall_text)s, F1 %(f1_text)s",
            totals,
        )


def export_ordered_csv(run: Reconciliation, output_dir: str) -> DataFrame:
    """Write the audit report as CSV, sorted by scope and `position`, and return the rows read back from the files."""
    sorted_df = _sort_report(materialize(audit_report(run)), run.scope)
    write_report_csv(sorted_df, output_dir)
    return read_report_csv(run.spark, output_dir, sorted_df.schema)


def publish_review_table(run: Reconciliation, output_dir: str) -> DataFrame:
    """Write `review_table` to `output_dir`, clustered for lookups by scope and register id."""
    return save_table(
        review_table(run),
        f"{output_dir}/review_table",
        [*run.scope, "transaction_id_check"],
    )


class PublishedReview:
    """Query the review table published to `output_dir`.

    Lookups do not rerun matching. Scope and id filters are pushed down to the scan, which skips irrelevant files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        scope: Sequence[str] = DEFAULT_CONFIG.scope,
    ):
        self._spark = spark
        self._path = f"{output_dir}/review_table"
        self._scope = list(scope)

    def exists(self) -> bool:
        return is_write_complete(self._spark, self._path)

    def inspect(self, register: DataFrame) -> DataFrame:
        """Return the given register rows, each with its first match or flagged as an anomaly."""
        entries = normalize_ledger_schema(register, REGISTER, self._scope)
        return inspect_register(entries, self._matches_of(entries), self._scope)

    def answer(self, requests: DataFrame, register: DataFrame) -> DataFrame:
        """Run `look_up_requests`. The register is only used to distinguish unmatched ids from unknown ones."""
        entries = apply_pushdown_filters(register, requests.select(*self._scope, ID))
        return look_up_requests(
            requests, entries, self._matches_of(requests), self._scope
        )

    def _matches_of(self, df: DataFrame) -> DataFrame:
        lookup_keys = df.select(*self._scope, F.col(ID).alias("transaction_id_check"))
        return apply_pushdown_filters(self._spark.read.parquet(self._path), lookup_keys)


def report_seeds(stacked_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return `seeds_and_residual` for the stacked ledger rows and log the seed count."""
    is_seed = "line_id IS NOT NULL AND entry_id IS NOT NULL"
    result_df, seed_count = materialize_with_count(
        seeds_and_residual(stacked_df, scope), is_seed
    )
    log.info("%d seeds", seed_count)
    return result_df


def report_lags(ledgers: Ledgers) -> DataFrame:
    """Find seed matches, log their count, and return each scope's lags in ascending order."""
    lags, seed_count = materialize_with_count(
        find_seeds(ledgers.stacked(), ledgers.scope).select(*ledgers.scope, "lag_days")
    )
    log.info("%d seeds", seed_count)
    return learn_lags(lags, ledgers.scope).sortWithinPartitions(
        *ledgers.scope, "lag_days"
    )


def _sort_report(report: DataFrame, scope: Sequence[str]) -> DataFrame:
    return number_report(report, scope).orderBy(*scope, "position")
