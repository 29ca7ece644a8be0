"""Control totals and accounting reports for a reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.money import (
    MONEY_IN,
    MONEY_OUT,
    TOTAL_TYPE,
    direction,
    signed_value,
    total,
)
from tieout.operators.frames import count_of, union_by_name
from tieout.operators.ledgers import BANK, REGISTER, members, on_side, row_key
from tieout.operators.ordering import MAX_ROWS_PER_RANGE, OrderedGroups
from tieout.operators.reconciliation import Reconciliation

# Maps each aging bucket to its inclusive upper bound in days.
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}


def age_anomalies(run: Reconciliation) -> DataFrame:
    """Count and sum anomalies by scope, side and aging bucket, as of the scope's last transaction date."""
    scope = run.scope
    txn_date = F.col("txn_date").cast("date")
    closing_dates = (
        run.ledgers.stacked().groupBy(*scope).agg(F.max(txn_date).alias("closing_day"))
    )
    age = F.datediff("closing_day", "day")
    bucket_cases = [
        F.when(age <= max_days, label) for label, max_days in AGING_BUCKETS.items()
    ]
    bucket = F.coalesce(
        *bucket_cases,
        F.when(age.isNull(), "undated"),
        F.lit(f"over {max(AGING_BUCKETS.values())}"),
    )
    return (
        run.anomalies.groupBy(*scope, "side", txn_date.alias("day"))
        .agg(F.count("*").alias("rows"), F.sum(F.abs("amount")).alias("amount"))
        .join(closing_dates, scope)
        .groupBy(*scope, "side", bucket.alias("age_band"))
        .agg(
            F.sum("rows").alias("anomalies"),
            total(F.col("amount")).alias("total_amount"),
            F.min("day").alias("oldest_date"),
        )
    )


def reconcile_totals(run: Reconciliation) -> DataFrame:
    """Break down the difference between the two ledgers for each scope, exact to the cent.

    bank_net - register_net = bank_unmatched - register_unmatched + match_difference + reused_register
    """
    join_keys = row_key("row_id", [*run.scope, "side"])
    match_count = F.nvl(F.col("count"), F.lit(0)).cast("decimal(15,0)")
    amount = _signed_amount()
    is_bank = on_side(BANK)
    is_register = on_side(REGISTER)
    return (
        run.ledgers.stacked()
        .join(
            members(run.matches, run.scope).groupBy(*join_keys).count(),
            join_keys,
            "left",
        )
        .groupBy(*run.scope)
        .agg(
            total(F.when(is_bank, amount)).alias("bank_net"),
            total(F.when(is_register, amount)).alias("register_net"),
            total(F.when(is_bank & (match_count == 0), amount)).alias("bank_unmatched"),
            total(F.when(is_register & (match_count == 0), amount)).alias(
                "register_unmatched"
            ),
            total(F.when(is_bank, amount).otherwise(-amount) * match_count).alias(
                "match_difference"
            ),
            total(
                F.when(is_register & (match_count > 1), amount * (match_count - 1))
            ).alias("reused_register"),
        )
    )


def outstanding_at_month_ends(run: Reconciliation) -> DataFrame:
    """Count and sum the uncleared register entries at the end of each month that has a bank row.

    Each entry is added in the month it was recorded and subtracted in the month it cleared, so the running
    sum is computed over months rather than individual entries.
    """
    scope = run.scope
    join_keys = row_key("entry_id", run.scope)
    cleared_dates = run.matched_rows.groupBy(*join_keys).agg(
        F.min("date_bank").alias("cleared")
    )
    close_date = F.when(F.col("cleared").isNotNull(), F.greatest("cleared", "txn_date"))
    events = [(F.last_day("txn_date"), 1), (F.last_day(close_date), -1)]
    deltas = F.array(
        *(
            F.struct(month_end.alias("month_end"), F.lit(sign).alias("step"))
            for month_end, sign in events
        )
    )
    entries = (
        run.ledgers.register.filter(F.col("txn_date").isNotNull())
        .join(cleared_dates, join_keys, "left")
        .select(
            *scope,
            "amount",
            direction(F.col("txn_type")).alias("direction"),
            F.inline(deltas),
        )
    )
    statements = run.ledgers.bank.select(
        *scope, F.last_day("txn_date").alias("month_end"), F.lit(True).alias("listed")
    )
    running_window = Window.partitionBy(*scope).orderBy("month_end")

    def sum_outstanding(txn_direction: int) -> Column:
        monthly_change = total(
            F.when(F.col("direction") == txn_direction, F.col("amount") * F.col("step"))
        )
        return F.sum(monthly_change).over(running_window).cast(TOTAL_TYPE)

    return (
        union_by_name(entries, statements)
        .filter(F.col("month_end").isNotNull())
        .groupBy(*scope, "month_end")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.sum(count_of("step")).over(running_window).alias("outstanding_entries"),
            sum_outstanding(MONEY_OUT).alias("outstanding_payments"),
            sum_outstanding(MONEY_IN).alias("deposits_in_transit"),
        )
        .filter("listed")
        .drop("listed")
    )


def find_balance_breaks(
    bank: DataFrame, accounts: DataFrame, stretch_rows: int = MAX_ROWS_PER_RANGE
) -> DataFrame:
    """Return lines whose reported balance differs from the previous reported balance plus subsequent transactions."""
    lines = bank.select(
        "account_id", "line_id", "balance", _signed_amount().alias("movement")
    )
    anchor = F.struct(
        "line_id", (F.col("balance") - F.col("moved")).alias("implied_opening")
    )
    lines_with_anchor = (
        OrderedGroups(lines, ["account_id"], ["line_id"], stretch_rows)
        .running_sum("moved", F.col("movement"))
        .previous("anchor", F.when(F.col("balance").isNotNull(), anchor))
        .rows
    )
    expected_balance = F.col("anchor.implied_opening") + F.col("moved")
    return (
        lines_with_anchor.filter(
            F.col("balance").isNotNull()
            & ~F.col("balance").eqNullSafe(expected_balance)
        )
        .join(accounts.select("account_id", "opening_balance"), "account_id", "left")
        .select(
            "account_id",
            "line_id",
            F.col("anchor.line_id").alias("anchor_line_id"),
            "balance",
            F.nvl(expected_balance, F.col("opening_balance") + F.col("moved"))
            .cast(TOTAL_TYPE)
            .alias("expected_balance"),
        )
        .withColumn(
            "gap", (F.col("balance") - F.col("expected_balance")).cast(TOTAL_TYPE)
        )
        .filter(F.col("gap") != 0)
    )


def daily_totals(stacked_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute each side's row count and net amount by scope and date. Also supports streaming DataFrames."""
    sides = (BANK, REGISTER)
    return (
        stacked_df.groupBy(*scope, "txn_date")
        .agg(
            *(F.count_if(on_side(side)).alias(f"{side}_rows") for side in sides),
            *(
                total(F.when(on_side(side), _signed_amount())).alias(f"{side}_net")
                for side in sides
            ),
        )
        .withColumn(
            "net_gap", (F.col("bank_net") - F.col("register_net")).cast(TOTAL_TYPE)
        )
    )


def _signed_amount() -> Column:
    return signed_value(F.col("amount"), F.col("txn_type"))
