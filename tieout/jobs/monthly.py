"""Reconcile by calendar month, either independently per month or as a sequential month-end close."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.functions.dates import month_start
from tieout.operators.frames import union_by_name, sum_counts
from tieout.operators.lags import count_lags, with_lag_probabilities
from tieout.operators.ledgers import (
    BANK,
    MATCHING_COLUMNS,
    Ledgers,
    on_side,
    exclude_paired_rows,
)
from tieout.operators.reconciliation import SCORED, SEED, Reconciliation, with_phase
from tieout.operators.reports import with_match_type
from tieout.operators.search import PartnerSearch
from tieout.operators.seeding import SEED_COLUMNS, split_by_amount
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, inline_or_materialize, short_lived
from tieout.session import run_concurrently
from tieout.sources.files import children, is_write_complete
from tieout.sources.tables import read_parquet_dirs, save_table
from tieout.text.model import TextModel

log = logging.getLogger(__name__)

UNDATED = "undated"


class MonthlyReports:
    """Stores a report partitioned by calendar month under `base_dir`. Matches never cross a month boundary.

    Periods are named `yyyy-MM`; rows with a null date go to the `undated` period.
    """

    _SCHEMA = "account_id bigint, line_id bigint, entry_id bigint, match_type string, confidence_score double"

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._table = f"{base_dir}/report"

    @property
    def written(self) -> set[str]:
        return {
            name.removeprefix("period=")
            for name in children(self._spark, self._table)
            if "=" in name
        }

    def catch_up(
        self, ledgers: Ledgers, model: TextModel, config: MatchConfig = DEFAULT_CONFIG
    ) -> None:
        """Backfill all periods that have not been written yet."""
        periods = {
            row.period
            for row in _with_period(ledgers.stacked())
            .select("period")
            .distinct()
            .collect()
        }
        self.rerun(ledgers, model, periods - self.written, config)

    def rerun(
        self,
        ledgers: Ledgers,
        model: TextModel,
        periods: Collection[str],
        config: MatchConfig = DEFAULT_CONFIG,
    ) -> None:
        """Reconcile the given periods in a single run and overwrite only their partitions."""
        if not periods:
            return
        period_filter = F.col("period").isin(*periods)
        bank, register = (
            _with_period(ledger).filter(period_filter)
            for ledger in (ledgers.bank, ledgers.register)
        )
        run = Reconciliation(
            bank,
            register,
            model,
            replace(config, scope=("account_id", "period")),
            carried=(),
        )
        report = with_match_type(run.outcomes)
        overwritten_periods = self.written.intersection(periods)
        writer = report.hint("rebalance", "period").write.partitionBy("period")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._table
        )
        self._clear_emptied(report, overwritten_periods)

    def read(self) -> DataFrame:
        paths = [self._table] if self.written else []
        df = read_parquet_dirs(self._spark, paths, f"{self._SCHEMA}, period string")
        return df.select(
            "account_id",
            F.try_to_date("period", "yyyy-MM").alias("month_start"),
            *df.columns[1:-1],
        )

    def _clear_emptied(self, report: DataFrame, overwritten_periods: set[str]) -> None:
        """Truncate partitions that received no rows, since dynamic partition overwrite leaves them untouched."""
        if overwritten_periods:
            for period in overwritten_periods - {
                row.period for row in report.select("period").distinct().collect()
            }:
                save_table(
                    report.drop("period").limit(0), f"{self._table}/period={period}"
                )


class MonthlyClose:
    """Runs the month-end close in order, carrying open rows and observed lag counts forward.

    Each closed month has a directory under `base_dir` with its `matches`, `open_rows` and cumulative `lag_counts`.
    Closed months are immutable: a rerun resumes after the last one.
    """

    _TABLES = ("matches", "open_rows", "lag_counts")
    _MATCHES = "account_id bigint, line_id bigint, entry_id bigint, phase string, confidence_score double, month date"
    _LAG_COUNTS = "account_id bigint, lag_days int, n bigint"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        model: TextModel,
        config: MatchConfig = DEFAULT_CONFIG,
    ):
        self._spark = spark
        self._folder = base_dir
        self._model = model
        self._config = config

    @property
    def closed_months(self) -> list[date]:
        def is_closed(month: date) -> bool:
            return all(
                is_write_complete(self._spark, self._path(month, name))
                for name in self._TABLES
            )

        return sorted(
            filter(
                is_closed,
                map(
                    date.fromisoformat, children(self._spark, f"{self._folder}/months")
                ),
            )
        )

    def run(self, ledgers: Ledgers, through: date = date.max) -> None:
        """Close each month after the last closed one, up to and including the month that contains `through`."""
        last_closed = max(self.closed_months, default=None)
        df = ledgers.stacked(MATCHING_COLUMNS).withColumn(
            "month", month_start(F.col("txn_date"))
        )
        df = df.filter(_is_after_month(last_closed) & (F.col("month") <= through))
        df = materialize(df.hint("rebalance", "month"), partition_by=["month"])
        months = (
            df.groupBy("month")
            .agg(F.bool_or(on_side(BANK)).alias("has_bank"))
            .orderBy("month")
            .collect()
        )
        for month, has_bank in months:
            # Nothing can match before the first bank statement, so earlier entries roll into its month as open rows.
            if last_closed or has_bank:
                with short_lived(self._spark):
                    self._close(
                        month,
                        df.filter(
                            _is_after_month(last_closed) & (F.col("month") <= month)
                        ),
                        last_closed,
                    )
                last_closed = month

    def statuses(self, ledgers: Ledgers) -> DataFrame:
        """Return every bank row with its `status`, plus its matched entry and `closed_month` unless still `open`."""
        paths = [self._path(month, "matches") for month in self.closed_months]
        matches = read_parquet_dirs(self._spark, paths, self._MATCHES)
        closed = matches.withColumnsRenamed(
            {"phase": "status", "month": "closed_month"}
        )
        bank_rows = ledgers.per_bank_row(
            closed, "status", "entry_id", "closed_month", "confidence_score"
        )
        return bank_rows.fillna({"status": "open"})

    def _close(
        self, month: date, new_rows: DataFrame, last_closed: date | None
    ) -> None:
        """Reconcile the open rows of accounts with activity in `month` and write that month's tables."""
        scope = ["account_id"]
        open_rows = new_rows.unionByName(
            self._carried(last_closed, "open_rows", new_rows.schema.toDDL())
        )
        active_accounts = inline_or_materialize(
            new_rows.filter(F.col("month") == month).select(*scope).distinct()
        )
        active_rows = join_lookup(open_rows, active_accounts, scope, "semi")
        split = split_by_amount(active_rows, scope).stored()
        seeds = split.seeds.select(*scope, *SEED_COLUMNS)
        residual = split.residual
        all_lags = union_by_name(
            self._carried(last_closed, "lag_counts", self._LAG_COUNTS),
            count_lags(seeds, scope),
        )
        lag_counts = sum_counts(all_lags, [*scope, "lag_days"], ["n"])
        scored = materialize(
            PartnerSearch(residual, self._model, self._config).matches(
                with_lag_probabilities(lag_counts, scope)
            )
        )
        matches = union_by_name(
            with_phase(seeds, SEED), with_phase(scored, SCORED)
        ).withColumn("month", F.lit(month))
        still_open = union_by_name(
            exclude_paired_rows(residual, scored, scope),
            join_lookup(open_rows, active_accounts, scope, "anti"),
        )
        run_concurrently(
            self._spark,
            lambda: save_table(matches, self._path(month, "matches")),
            lambda: save_table(
                still_open.hint("rebalance"), self._path(month, "open_rows")
            ),
            lambda: save_table(lag_counts, self._path(month, "lag_counts")),
        )
        log.info("closed %s", month)

    def _carried(self, month: date | None, table_name: str, schema: str) -> DataFrame:
        return read_parquet_dirs(
            self._spark, [self._path(month, table_name)] if month else [], schema
        )

    def _path(self, month: date, table_name: str) -> str:
        return f"{self._folder}/months/{month}/{table_name}"


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "period",
        F.nvl(F.left(F.col("txn_date").cast("string"), F.lit(7)), F.lit(UNDATED)),
    )


def _is_after_month(month: date | None) -> Column:
    return F.col("month") > month if month else F.lit(True)
