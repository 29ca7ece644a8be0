"""Column expressions that format values for display."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.money import MONEY
from tieout.functions.scores import as_percent

MISSING = "nan"


def format_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(MISSING))


def format_money(amount: Column) -> Column:
    """Format an amount as currency, e.g. `$1234.50` or `$-4.25`."""
    return F.concat(F.lit("$"), format_value(amount.cast(MONEY)))


def transaction_label(
    transaction_id: Column, description: Column, amount: Column
) -> Column:
    """Build a display label for a transaction, e.g. `R0007 | Groceries ($12.30)`."""
    return F.concat(
        format_value(transaction_id),
        F.lit(" | "),
        format_value(description),
        F.lit(" ("),
        format_money(amount),
        F.lit(")"),
    )


def confidence_text(score: Column) -> Column:
    """Format a confidence score as a percentage, e.g. `87.5%`."""
    return F.concat(F.round(as_percent(score), 1).cast("string"), F.lit("%"))


def format_percent(count: Column, total: Column) -> Column:
    """Format `count / total` as e.g. `96.75%`, rounding half up in decimal arithmetic. A zero total gives `0.00%`."""
    percent = F.coalesce(
        F.try_divide(count.cast("decimal(18,0)") * 100, total.cast("decimal(18,0)")),
        F.lit(0),
    )
    return F.concat(percent.cast("decimal(9,2)").cast("string"), F.lit("%"))


def relabel(code: Column, labels: Mapping[str, str]) -> Column:
    """Map each code to its label. Unmapped codes become null."""
    return F.coalesce(*(F.when(code == key, label) for key, label in labels.items()))
