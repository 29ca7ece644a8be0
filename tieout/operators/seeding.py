"""Seed matching on amount alone: the first phase of a reconciliation.

A heavily skewed amount is never shuffled to a single task. Counts use partial aggregation, and when full rows are
partitioned by amount, hot amounts are salted, since they cannot be seeds anyway.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import CLEARING_DAYS, to_epoch_days, lag_days
from tieout.operators.frames import union_by_name
from tieout.operators.ledgers import (
    BANK,
    SIDE_SPECIFIC_COLUMNS,
    REGISTER,
    ROW_ID,
    Ledgers,
    on_side,
    side_column_names,
)
from tieout.operators.skew import (
    flag_hot_keys,
    join_lookup,
    spread,
    estimate_task_count,
)
from tieout.scratch import materialize

SEED_COLUMNS = ("line_id", "entry_id", "amount", "lag_days")

_BOTH_SIDES = "both"
_FROM_REGISTER = {
    "row_id": "entry_id",
    **side_column_names(REGISTER),
    "category": "category",
    "notes": "notes",
}


@dataclass(frozen=True)
class AmountSplit:
    """The result of `split_by_amount`: stacked `rows` with each seed pair merged into one row whose side is "both"."""

    rows: DataFrame

    def stored(self) -> AmountSplit:
        """Return a materialized copy of this split for reuse."""
        return AmountSplit(materialize(self.rows))

    @property
    def seeds(self) -> DataFrame:
        """The seed pairs, with the scope columns, `SEED_COLUMNS` and the columns of both rows."""
        pairs = self.rows.filter(on_side(_BOTH_SIDES)).withColumnsRenamed(
            {"row_id": "line_id", **side_column_names(BANK)}
        )
        return pairs.withColumns(
            {"amount": F.col("amount_bank"), "lag_days": lag_days()}
        ).drop("side")

    @property
    def residual(self) -> DataFrame:
        """The stacked rows not in any seed, including those with a null amount, without `SIDE_SPECIFIC_COLUMNS`."""
        return self.whole_residual.drop(*SIDE_SPECIFIC_COLUMNS)

    @property
    def whole_residual(self) -> DataFrame:
        """The `residual` rows with all their input columns."""
        register_columns = (
            target
            for target in _FROM_REGISTER.values()
            if target not in SIDE_SPECIFIC_COLUMNS
        )
        return self.rows.filter(~on_side(_BOTH_SIDES)).drop(*register_columns)


def split_by_amount(rows: DataFrame, scope: Sequence[str]) -> AmountSplit:
    """Split stacked rows into seeds and residual rows with a single shuffle and no join between the ledgers."""
    keys = ["amount", *scope]
    flagged = flag_hot_keys(rows, keys, "hot").withColumn(
        "apart", F.expr("if(hot OR amount IS NULL, row_id, NULL)")
    )
    # Lead with a hash: sorting is fastest when the first column has few ties, and amounts repeat more as scopes grow.
    bank_first = Window.partitionBy("lot", *keys, "apart").orderBy("side")
    amount_window = bank_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bank_count, register_count = (
        F.count_if(on_side(side)).over(amount_window) for side in (BANK, REGISTER)
    )
    is_seed = F.col("apart").isNull() & (bank_count == 1) & (register_count == 1)
    column_sources = {
        target: source
        for source, target in _FROM_REGISTER.items()
        if source in rows.columns
    }
    lead_columns = {
        f"next_{target}": F.lead(source).over(bank_first)
        for target, source in column_sources.items()
    }
    return AmountSplit(
        flagged.withColumn("lot", F.xxhash64(*keys, "apart"))
        .transform(spread, ["lot"], estimate_task_count(rows))
        .withColumns({"seeded": is_seed, **lead_columns})
        .filter(f"side = '{BANK}' OR NOT seeded")
        .withColumns(
            {
                name: F.expr(
                    f"if(seeded, next_{name}, {name if name in SIDE_SPECIFIC_COLUMNS else 'NULL'})"
                )
                for name in column_sources
            }
        )
        .withColumn("side", F.expr(f"if(seeded, '{_BOTH_SIDES}', side)"))
        .drop("hot", "apart", "lot", "seeded", *lead_columns)
    )


def seeds_and_residual(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one row per seed pair and one per residual row, with nulls for the missing side.

    Amounts are compared at their input scale. Each row's `extra` column, which may be of any type, is passed through.
    """
    split_rows = split_by_amount(
        rows.select(*scope, "side", "row_id", "txn_date", "amount", "extra"), scope
    ).rows
    register_only = on_side(REGISTER)
    return split_rows.select(
        *scope,
        F.when(~register_only, F.col("row_id")).alias("line_id"),
        F.when(register_only, F.col("row_id"))
        .otherwise(F.col("entry_id"))
        .alias("entry_id"),
        "amount",
        lag_days("txn_date").alias("lag_days"),
        F.when(~register_only, F.col("extra")).alias("extra_bank"),
        F.when(register_only, F.col("extra"))
        .otherwise(F.col("extra_check"))
        .alias("extra_check"),
    )


def count_by_amount(
    rows: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Count stacked rows per key and non-null amount. Also supports streaming DataFrames.

    Where a side has a single row, the result holds that row's id, its date and its `carry` columns
    (as `<name>_bank` and `<name>_check`). `shared_unique` flags amounts that occur exactly once on each side.
    """
    aliases = {
        "row_id": ("line_id", "entry_id"),
        "txn_date": ("date_bank", "date_check"),
    }
    aliases.update({name: (f"{name}_bank", f"{name}_check") for name in carry})
    agg_exprs = [f"count_if(side = '{side}') AS {side}_count" for side in ROW_ID]
    for source, names in aliases.items():
        agg_exprs += [
            f"min({source}) FILTER (WHERE side = '{side}') AS {name}"
            for side, name in zip(ROW_ID, names)
        ]
    return (
        rows.filter("amount IS NOT NULL")
        .groupBy(*keys, "amount")
        .agg(*map(F.expr, agg_exprs))
        .withColumns(
            {
                "shared_unique": F.expr("bank_count = 1 AND register_count = 1"),
                "lag_days": lag_days(),
            }
        )
    )


def find_seeds(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each seed's scope and `SEED_COLUMNS`. Cheaper than `split_by_amount` when nothing else is needed."""
    return (
        count_by_amount(rows, scope)
        .filter("shared_unique")
        .select(*scope, *SEED_COLUMNS)
    )


def explain_residual(ledgers: Ledgers) -> DataFrame:
    """Return the stacked residual rows, each with the `reason` it could not be matched on amount."""
    rows = ledgers.stacked()
    keys = [*ledgers.scope, "amount"]
    is_one_sided = F.least("bank_count", "register_count") == 0
    reasons = (
        count_by_amount(rows, ledgers.scope)
        .filter(~F.col("shared_unique"))
        .select(
            *keys,
            F.when(is_one_sided, "absent_from_other")
            .otherwise("repeated_amount")
            .alias("reason"),
        )
    )
    return union_by_name(
        join_lookup(rows, reasons, keys),
        rows.filter(F.col("amount").isNull()).withColumn(
            "reason", F.lit("null_amount")
        ),
    )


def find_windowed_seeds(
    rows: DataFrame, scope: Sequence[str], days: int = CLEARING_DAYS
) -> DataFrame:
    """Find equal-amount pairs that cleared within `days`, where neither row has another such candidate.

    Rows are first aggregated by amount and day, so a window holds at most one row per calendar day.
    """
    dated_rows = rows.withColumn("day", to_epoch_days(F.col("txn_date"))).filter(
        F.col("day").isNotNull()
    )
    day_window = Window.partitionBy(*scope, "amount").orderBy("day")
    lookback = day_window.rangeBetween(-days, 0)
    lookahead = day_window.rangeBetween(0, days)
    entry = F.when(F.col("register_count") > 0, F.struct("entry_id", "day", "claims"))
    return (
        count_by_amount(dated_rows, [*scope, "day"])
        .withColumn("claims", F.sum("bank_count").over(lookahead))
        .withColumns(
            {
                "options": F.sum("register_count").over(lookback),
                "entry": F.max(entry).over(lookback),
            }
        )
        .filter("bank_count = 1 AND options = 1 AND entry.claims = 1")
        .select(
            *scope,
            "line_id",
            "entry.entry_id",
            "amount",
            (F.col("day") - F.col("entry.day")).alias("lag_days"),
        )
    )


def find_cross_account_pairs(anomalies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rerun seed matching on each owner's unmatched rows and return the pairs that span two accounts."""
    owners = accounts.select("account_id", "owner_id").filter(
        F.col("owner_id").isNotNull()
    )
    return (
        count_by_amount(
            join_lookup(anomalies, owners, ["account_id"]),
            ["owner_id"],
            carry=["account_id"],
        )
        .filter("shared_unique AND account_id_bank <> account_id_check")
        .select(
            "owner_id",
            "line_id",
            "entry_id",
            "account_id_bank",
            "account_id_check",
            "amount",
            "lag_days",
        )
    )
