"""Streaming accounting controls over both ledgers. The input is stacked ledger rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import CLEARING_DAYS
from tieout.operators.accounting import daily_totals
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.ledgers import BANK, REGISTER, on_side, select_side
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize
from tieout.session import run_concurrently
from tieout.sources.stored import BatchTable, VersionedTable
from tieout.streaming.job import StreamJob

_PAYMENT_KEYS = ["account_id", "amount", "txn_date"]
_SPAN_KEYS = ["account_id", "amount", "span"]


class DailyTotalsStream(StreamJob):
    """Maintains both ledgers' totals per account and date. Each micro-batch appends totals for the dates it changed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = BatchTable(
            spark,
            f"{folder}/totals",
            "account_id bigint, txn_date date, bank_rows bigint, register_rows bigint, "
            "bank_net decimal(28,2), register_net decimal(28,2), net_gap decimal(28,2)",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return daily_totals(stream, ["account_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return first_n_per_key(
            self._totals.read_numbered(), ["account_id", "txn_date"], [F.desc("batch")]
        ).drop("batch")


class UnclearedEntryStream(StreamJob):
    """Alerts on register entries that no bank line of the same amount clears within `clearing_days`.

    An entry stays pending until the latest bank date across all accounts has passed its `due_date`. Arrival order
    does not matter: a bank line clears the entry even if it arrives before the entry or long after the alert.

    Dates are bucketed into tumbling windows (`span`) the length of a clearing window. A clearing window overlaps at
    most two spans and includes a boundary of each, so the state store only needs the first and last payment date per
    account, amount and span. Each micro-batch holds the new entries and the updated spans, which are joined only
    against uncleared entries.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, clearing_days: int = CLEARING_DAYS
    ):
        super().__init__(spark, folder)
        self._days = clearing_days
        self._horizon = VersionedTable(spark, f"{folder}/horizon", "last_paid date")
        self._uncleared = VersionedTable(
            spark,
            f"{folder}/uncleared",
            "entry_id bigint, account_id bigint, txn_date date, amount decimal(18,2), due_date date, alert boolean",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        paid_date = F.when(on_side(BANK), F.col("txn_date"))
        df = stream.select("side", "row_id", *_PAYMENT_KEYS).filter(
            F.col("txn_date").isNotNull()
        )
        df = df.withColumn(
            "due_date", F.nvl(paid_date, F.date_add("txn_date", self._days))
        )
        payment_aggs = F.min(paid_date).alias("first_paid"), F.max(paid_date).alias(
            "last_paid"
        )
        spans = self._in_spans(df).groupBy(*_SPAN_KEYS).agg(*payment_aggs)
        return union_by_name(
            spans.filter(F.col("last_paid").isNotNull()),
            select_side(df, REGISTER).dropna(),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = batch_df.filter(F.col("entry_id").isNull()).select(
            *_SPAN_KEYS, "first_paid", "last_paid"
        )
        new_entries = batch_df.filter(F.col("entry_id").isNotNull()).select(
            "entry_id", *_PAYMENT_KEYS, "due_date"
        )
        pending = union_by_name(new_entries, self._uncleared.read(before=batch_id))
        latest_bank_date, cleared = run_concurrently(
            self.spark,
            lambda: self._advance_horizon(spans, batch_id),
            lambda: materialize(self._cleared(pending, spans)),
        )
        is_overdue = (
            F.col("due_date") < latest_bank_date if latest_bank_date else F.lit(False)
        )
        self._uncleared.write(
            join_lookup(pending, cleared, _PAYMENT_KEYS, "anti").withColumn(
                "alert", is_overdue
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._uncleared.read().filter("alert").drop("alert")

    def _advance_horizon(self, spans: DataFrame, batch_id: int) -> date | None:
        """Update and return the latest bank date seen so far."""
        max_paid_date = F.max("last_paid").alias("last_paid")
        self._horizon.write(
            union_by_name(spans, self._horizon.read(before=batch_id)).agg(
                max_paid_date
            ),
            batch_id,
        )
        return self._horizon.read().first().last_paid

    def _cleared(self, entries: DataFrame, spans: DataFrame) -> DataFrame:
        """Return the account, amount and date of the entries cleared by a payment in `spans`."""
        return (
            self._in_spans(entries.select(*_PAYMENT_KEYS, "due_date").distinct())
            .join(spans, _SPAN_KEYS)
            .filter("last_paid >= txn_date AND first_paid <= due_date")
            .select(*_PAYMENT_KEYS)
        )

    def _in_spans(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `span` from its `txn_date` to its `due_date`."""
        first_span, last_span = (
            F.floor(F.unix_date(date_col) / (self._days + 1))
            for date_col in ("txn_date", "due_date")
        )
        return df.withColumn("span", F.explode(F.sequence(first_span, last_span)))
