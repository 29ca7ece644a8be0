"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StringType

MONEY = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Default scale for amounts whose type has none (doubles and strings), and maximum scale for any amount.
HIGH_PRECISION_DECIMALS = 6
MAX_DECIMALS = 12
UNITS_PER_CENT = 10 ** (MAX_DECIMALS - 2)

MONEY_IN = 1
MONEY_OUT = -1

# Amounts that differ by at most this many cents are treated as the same amount with a minor data entry error.
TOLERANCE_CENTS = 5

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_money(text: Column, money: str = MONEY) -> Column:
    """Parse a plain signed decimal as type `money`, rounding half away from zero. Null if malformed or on overflow."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(money))


def money_type_with_scale(decimals: int) -> str:
    """Return a decimal type with scale `decimals` that covers the full range of `MONEY`."""
    if not 0 <= decimals <= MAX_DECIMALS:
        raise ValueError(f"decimals must be from 0 to {MAX_DECIMALS}, got {decimals}")
    return f"decimal(28,{decimals})"


def common_money_type(data_types: Iterable[DataType]) -> str:
    """Return a common decimal type for `data_types`: `MONEY`, unless any needs more than two decimal places."""
    return bounded_money_type(max(map(decimals_of, data_types), default=2))


def bounded_money_type(decimals: int) -> str:
    return (
        MONEY if decimals <= 2 else money_type_with_scale(min(decimals, MAX_DECIMALS))
    )


def decimals_of(kind: DataType) -> int:
    if isinstance(kind, DecimalType):
        return kind.scale
    return HIGH_PRECISION_DECIMALS if isinstance(kind, DoubleType | StringType) else 2


def count_decimal_places(text: Column) -> Column:
    """Count the decimal places in a plain decimal string, ignoring trailing zeros."""
    return F.length(F.regexp_extract(text, r"\.([0-9]*[1-9])", 1))


def cents(amount: Column) -> Column:
    """Convert an amount to the nearest whole number of cents."""
    return (amount.cast(MONEY) * 100).cast("long")


def cent_parts(amount: Column) -> Column:
    """Return the signed remainder after rounding to `cents`, in units of `1 / UNITS_PER_CENT` of a cent.

    The remainder is kept separate from the cents because the combined value could overflow a long.
    """
    remainder = (amount - amount.cast(MONEY)).cast(
        f"decimal({MAX_DECIMALS},{MAX_DECIMALS})"
    )
    return (remainder * (100 * UNITS_PER_CENT)).cast("long")


def direction(txn_type: Column) -> Column:
    """Map DEBIT/DR to `MONEY_OUT` and CREDIT/CR to `MONEY_IN`, ignoring ASCII case. Other values become null."""
    return F.when(txn_type.rlike(r"(?i)\A(?:DEBIT|DR)\z"), MONEY_OUT).when(
        txn_type.rlike(r"(?i)\A(?:CREDIT|CR)\z"), MONEY_IN
    )


def signed_value(amount: Column, txn_type: Column) -> Column:
    """Return a row's signed effect on the balance, or zero if its amount or direction is unknown."""
    return F.coalesce(amount * direction(txn_type), F.lit(0)).cast(MONEY)


def classify_amount_error(posted: Column, recorded: Column) -> Column:
    """Return the first data entry error type that explains the difference between two amounts, or `unexplained`."""
    decimal_shifts = [
        (posted * factor == recorded) | (recorded * factor == posted)
        for factor in (10, 100)
    ]
    return (
        F.when(recorded == -posted, "wrong_sign")
        .when(recorded == F.round(posted), "rounded")
        .when(F.abs(posted - recorded) * 100 <= TOLERANCE_CENTS, "cents_off")
        .when(decimal_shifts[0] | decimal_shifts[1], "moved_point")
        .when(
            _is_digit_transposition(posted.cast("string"), recorded.cast("string")),
            "swapped_digits",
        )
        .otherwise("unexplained")
    )


def total(amount: Column) -> Column:
    """Return an aggregate expression that sums the amounts, defaulting to zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def _is_digit_transposition(left: Column, right: Column) -> Column:
    digits, target = (F.replace(text, F.lit(".")) for text in (left, right))
    positions = F.sequence(F.lit(1), F.length(digits) - 1)
    return F.exists(
        positions,
        lambda pos: F.overlay(digits, F.reverse(F.substring(digits, pos, 2)), pos)
        == target,
    )
