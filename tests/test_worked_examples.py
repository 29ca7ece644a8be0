"""Test queries against hand-computed results on small synthetic ledgers, including boundary cases."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.made_up import SCHEMAS, day, write_tables
from tieout.plans import profiling, reporting, seeding, steps, triage

pytestmark = pytest.mark.concurrent

# "slope" has cosine similarity 0.6 with "east" and 0.8 with "north", or 0.36 and 0.48 after weighting.
WORDS = {
    "east": [1, 0],
    "north": [0, 1],
    "west": [-1, 0],
    "slope": [3, 4],
    "7": [0, 1],
    "<empty>": [0, -1],
}
NOON = datetime(2025, 6, 1, 12)

# Ledger rows are (account, transaction id, day, description, amount, type, category), numbered from 1.
# Lines 1 and 2 are seed matches with a two-day lag, lines 3 and 4 both match entry 4, and the rest are anomalies.
HOUSEHOLD = {
    "bank_statements": [
        (1, "B1", 2, "east", 100, "DEBIT"),
        (1, "B2", 12, "west", 200, "DEBIT"),
        (1, "B3", 22, "north", 50, "debit"),
        (1, "B3", 22, "north", 50, "debit"),
        (1, "B5", 40, "slope", 70, "CREDIT"),
        (1, None, None, None, None),
        (2, "B1", 11, "east", 300, "DEBIT"),
    ],
    "check_register": [
        (1, "R1", 0, "east", 100, "DR", "Food"),
        (1, "R2", 9, "west", 300, "DR", "Food"),
        (1, "R9", 10, "east", 200, "CR"),
        (1, "R3", 20, "north", 50, "DR", "Rent"),
        (1, "R5", 10, "east", 75, "CR"),
    ],
    "accounts": [(1, 9, "A", "household"), (2, 9, "A", None)],
    "review_decisions": [(1, 3, 4, "confirm", NOON), (2, 5, 4, "skip", NOON)],
    "lookup_requests": [
        (1, 1, "R3"),
        (2, 1, "R1"),
        (3, 1, "R5"),
        (4, 1, "r3"),
        (5, 1, None),
        (6, 2, "R1"),
    ],
    "register_edits": [
        (1, "delete", NOON, 1, 1),
        (2, "update", NOON, 5, 1, "R5", 10, "east", 70),
    ],
}
TOTALS = (2, 2, 2, 7, 3, 2, 2 / 3, 2 / 7, 0.4, 2 / 9)


def write_test_tables(path: Path, tables: dict[str, list[tuple]]) -> str:
    def to_record(table_name: str, row: tuple) -> dict:
        converters = {"txn_date": day, "amount": Decimal}
        return {
            key: converters[key](v) if key in converters and v is not None else v
            for key, v in zip(SCHEMAS[table_name], row)
        }

    tables = {**dict.fromkeys(SCHEMAS, []), "word_vectors": WORDS.items(), **tables}
    for ledger in ("bank_statements", "check_register"):
        tables[ledger] = [
            (row_id, *row) for row_id, row in enumerate(tables[ledger], 1)
        ]
    return write_tables(
        path,
        {name: [to_record(name, row) for row in rows] for name, rows in tables.items()},
    )


def ledgers(bank=(), register=(), seeds=(), **extra_tables) -> dict[str, list[tuple]]:
    """Build ledger tables, appending a true match with a unique amount for each (account, bank day, lag) in `seeds`."""
    lines = [
        (account, f"B{n}", cleared_day, "east", n)
        for n, (account, cleared_day, _) in enumerate(seeds, 1000)
    ]
    entries = [
        (account, f"R{n}", cleared_day - lag, "east", n)
        for n, (account, cleared_day, lag) in enumerate(seeds, 1000)
    ]
    return {
        "bank_statements": [*bank, *lines],
        "check_register": [*register, *entries],
        **extra_tables,
    }


def assert_result(result_df, expected) -> None:
    """Assert that the result matches the expected rows, converting expected amounts from strings to decimals."""
    decimal_mask = [dtype.startswith("decimal") for _, dtype in result_df.dtypes]
    zero_amount = Decimal("0.00")
    expected_rows = [
        [
            Decimal(v) + zero_amount if is_decimal and v else v
            for v, is_decimal in zip(row, decimal_mask)
        ]
        for row in expected
    ]
    assert all(len(row) == len(decimal_mask) for row in expected)
    assert_same_rows(result_df, expected_rows)


def test_amount_repeated_in_one_ledger_leaves_residual_rows_in_both(spark, tmp_path):
    result_df = seeding.residual_rows(
        spark, write_test_tables(tmp_path, HOUSEHOLD)
    ).select("side", "row_id", "reason")
    rows_by_reason = {
        "repeated_amount": [("bank", 3), ("bank", 4), ("register", 4)],
        "absent_from_other": [
            ("bank", 5),
            ("bank", 7),
            ("register", 2),
            ("register", 5),
        ],
        "null_amount": [("bank", 6)],
    }
    assert_result(
        result_df,
        [(*row, reason) for reason, rows in rows_by_reason.items() for row in rows],
    )


def test_entry_is_outstanding_from_transaction_date_until_cleared(spark, tmp_path):
    bank = [
        (1, "B", 30, "east", 10),
        (1, "B", 31, "east", 20),
        (1, "B", 100, "east", 99),
    ]
    register = [
        (1, "R", 0, "east", 10, "DR"),
        (1, "R", 30, "east", 20, "dr"),
        (1, "R", 31, "west", 40, "CREDIT"),
    ]
    result_df = reporting.month_end_outstanding(
        spark, write_test_tables(tmp_path, ledgers(bank, register))
    )
    later_month_rows = [
        (1, month_end, 1, "0", "40")
        for month_end in (date(2025, 2, 28), date(2025, 4, 30))
    ]
    assert_result(result_df, [(1, date(2025, 1, 31), 1, "20", "0"), *later_month_rows])


def test_ambiguity_margin_threshold_is_exclusive(spark, tmp_path):
    bank = [(account, "B", 0, "east", 20) for account in (1, 2, 3, 4)]
    candidates = [(1, 21), (1, 26), (2, 21), (2, "25.99"), (3, 21), (3, 19), (4, 21)]
    data_dir = write_test_tables(
        tmp_path,
        ledgers(
            bank, [(account, "R", 0, "east", amount) for account, amount in candidates]
        ),
    )
    expected = [(2, 2, 3, 0.69, 4, 0.6401, 0.0499), (3, 3, 5, 0.69, 6, 0.69, 0.0)]
    assert_result(triage.ambiguous_matches(spark, data_dir), expected)


def test_candidates_within_margin_are_deduplicated_by_confidence(spark, tmp_path):
    amounts = ["22.01", 22, 21, 19, "21.25", "21.50", "21.75"]
    data_dir = write_test_tables(
        tmp_path,
        ledgers(
            [(1, "B", 0, "east", 20)],
            [(1, "R", 0, "east", amount) for amount in amounts],
        ),
    )
    assert_result(
        steps.candidate_pairs(spark, data_dir).select("entry_id"),
        [(2,), (3,), (5,), (6,), (7,)],
    )


def test_lag_quantiles_are_never_interpolated(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path, ledgers(seeds=[(1, 9, lag) for lag in [-1, *[0] * 9, *[2] * 9, 400]])
    )
    assert_result(
        seeding.lag_by_category(spark, data_dir),
        [(None, None, 20, -1, 0, 2, 400, 20.85)],
    )


def test_lag_drift_is_measured_against_previous_month_with_seeds(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path,
        ledgers(
            seeds=[(1, 0, 1), (1, 30, 1), (2, 5, 2), (2, 6, 2), (1, 59, 2), (1, 60, 5)]
        ),
    )
    expected = [(None, day(0), 4, 1, None, None), (None, day(59), 2, 2, day(0), 0.5)]
    assert_result(seeding.lag_drift(spark, data_dir), expected)


def test_lags_are_sorted_numerically_within_accounts(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path,
        ledgers(seeds=[(10, 9, 0), (2, 9, 10), (2, 9, -3), (2, 9, 2), (2, 9, 2)]),
    )
    assert rows_of(steps.lag_sort(spark, data_dir)) == [
        (2, -3, 0.25),
        (2, 2, 0.5),
        (2, 10, 0.25),
        (10, 0, 1.0),
    ]


def test_duplicate_ids_are_classified_as_repeated_or_reused_per_ledger(spark, tmp_path):
    bank = [
        *[(1, "X", None, None, None)] * 2,
        (2, "X", 0, "east", 1),
        *[(1, None, 0, "east", 1)] * 2,
    ]
    register = [(1, "X", 0, "east", 1), (1, "x", 0, "east", 1), (1, "X", 0, "East", 1)]
    result_df = profiling.duplicate_transaction_ids(
        spark, write_test_tables(tmp_path, ledgers(bank, register))
    )
    assert_result(
        result_df,
        [
            ("bank", 1, "X", 2, 1, "repeated_row", 1, 2),
            ("register", 1, "X", 2, 2, "reused_id", 1, 3),
        ],
    )
