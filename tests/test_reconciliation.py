"""The matching rules on ledgers small enough to work out by hand. Rows are (id, day, description, amount)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import make_2d_word_model, make_ledger, make_reconciliation
from tieout import (
    MatchConfig,
    MissingColumnError,
    Reconciliation,
    TileSizes,
    Weights,
    audit_report,
    inspect_register,
    review_table,
    summarize_report,
)
from tieout.operators.evaluation import evaluate_id_pairs, true_pairs, with_ratio_texts
from tieout.operators.reports import REPORT_COLUMNS
from tieout.operators.triage import explain_amount_gaps

pytestmark = pytest.mark.concurrent


def scored(run):
    return run.scored.select("line_id", "entry_id", "confidence_score")


def test_seed_requires_unique_amount_in_both_ledgers(spark):
    bank = [
        ("B1", 0, "", "5"),
        ("B2", 0, "", "58.3"),
        ("B3", 0, "", "7.01"),
        ("B4", 0, "", None),
    ]
    register = [("R1", 0, "", "5")] * 2 + [
        ("R2", 365, "", "58.30"),
        ("R3", 0, "", "7"),
        ("R4", 0, "", None),
    ]
    run = make_reconciliation(spark, bank, register)
    assert_same_rows(run.seeds, [(1, 2, 3, Decimal("58.30"), -365)])
    assert run.residual.count() == 7


def test_lags_exclude_seeds_with_null_dates(spark):
    bank = [
        ("B", cleared_day, "", amount)
        for amount, cleared_day in enumerate((1, 1, 2, None))
    ]
    run = make_reconciliation(
        spark, bank, [("R", 0, "", amount) for amount in range(4)]
    )
    assert_same_rows(run.lags, [(1, 1, 2, 2 / 3, 1.0), (1, 2, 1, 1 / 3, 0.5)])


def test_score_components_contribute_without_acting_as_filters(spark):
    seeds = [
        ("B", cleared_day, "", 1000 + n) for n, cleared_day in enumerate((1, 1, 2))
    ]
    bank = [
        ("text alone", 200, "east", "700"),
        ("no amount", 1, "east", None),
        ("no date", None, "east", "20"),
        ("rarer lag", 2, "slope", "25"),
        ("edge of the amount scale", 9, "east", "10.01"),
        ("no direction", 1, "nowhere", "20"),
        ("opposite", 1, "west", "20"),
    ]
    register = [("R", 0, "east", "20")] + [("R", 0, "", 1000 + n) for n in range(3)]
    expected = [
        (1, 1, 0.6),
        (2, 1, 0.9),
        (3, 1, 0.7),
        (4, 1, 0.36 + 0.15 + 0.05),
        (5, 1, 0.6001),
    ]
    assert_same_rows(
        scored(make_reconciliation(spark, bank + seeds, register)), expected
    )


def test_confidence_threshold_is_inclusive(spark):
    bank = [("B1", 0, "slope", "5"), ("B2", 0, "slope", "5.01")]
    run = make_reconciliation(
        spark, bank, [("R", 0, "east", "5")] * 2, weights=Weights(0.5, 0.3, 0.2)
    )
    assert_same_rows(scored(run), [(1, 1, 0.5)])


def test_ties_resolve_to_first_entry_and_lookups_to_first_line(spark):
    bank = [("B1", 0, "east", "1239.50"), ("B2", 0, "east", "1234.50")]
    run = make_reconciliation(
        spark,
        bank,
        [
            ("R9", 0, "east", "1234.50"),
            ("R1", 0, "east", "1234.50"),
            (None, 0, None, None),
        ],
    )
    assert_same_rows(scored(run), [(1, 1, 0.65), (2, 1, 0.7)])
    inspection_df = inspect_register(run.ledgers.register, review_table(run), run.scope)
    assert_same_rows(
        inspection_df.select(
            "label", "is_anomaly", "line_id", "confidence_text", "bank_amount_text"
        ),
        [
            ("R9 | east ($1234.50)", False, 1, "65.0%", "$1239.50"),
            ("R1 | east ($1234.50)", True, None, None, None),
            ("nan | nan ($nan)", True, None, None, None),
        ],
    )


def test_report_preserves_duplicate_ids_and_null_descriptions(spark):
    run = make_reconciliation(
        spark, [("B1", 0, None, "5"), ("B1", 0, "north", "5")], [("R1", 0, None, "5")]
    )
    assert_same_rows(
        audit_report(run).select(
            "line_id", "entry_id", "match_type", "confidence_score", "description_bank"
        ),
        [
            (1, 1, "Phase 2: ML Semantic Match", 0.7, None),
            (2, None, "UNMATCHED ANOMALY (Bank Statement)", None, "north"),
        ],
    )


def test_seed_format_differs_between_audit_report_and_review_table(spark):
    run = make_reconciliation(spark, [("B1", 1, "east", "5")], [("R1", 0, "west", "5")])
    amount = Decimal("5.00")
    columns = (
        "match_type",
        "confidence_score",
        "amount",
        "amount_bank",
        "amount_check",
    )
    report_df = audit_report(run)
    assert report_df.columns[3:] == list(REPORT_COLUMNS)
    assert_same_rows(
        report_df.select(*columns),
        [("Phase 1: Deterministic (Unique Amount)", None, amount, None, None)],
    )
    assert_same_rows(
        review_table(run).select(*columns),
        [("Phase 1: Deterministic", 1.0, amount, amount, amount)],
    )


@pytest.mark.parametrize("bank_rows, register_rows", [(2, 0), (0, 2), (0, 0)])
def test_empty_ledger_produces_only_anomalies(spark, bank_rows, register_rows):
    run = make_reconciliation(
        spark,
        [("B", 0, "east", "5")] * bank_rows,
        [("R", 0, "east", "5")] * register_rows,
    )
    summary = (1, 0, 0, bank_rows, register_rows, bank_rows, 0, 0, 0.0, 0.0, 0.0)
    expected = [summary] if bank_rows + register_rows else []
    assert_same_rows(summarize_report(audit_report(run), run.scope), expected)


def test_recall_is_measured_against_all_bank_rows(spark):
    bank = [
        ("B1", 0, "", "1"),
        ("B2", 0, "east", "50"),
        ("B2", 0, "east", "50"),
        ("B007", 0, "north", "90"),
    ]
    register = [("R1", 0, "", "1"), ("R2", 0, "east", "50"), ("R7", 0, "west", "200")]
    run = make_reconciliation(spark, bank, register)
    assert_same_rows(
        true_pairs(run.ledgers).select("line_id", "entry_id"), [(1, 1), (2, 2), (3, 2)]
    )
    summary_df = with_ratio_texts(summarize_report(audit_report(run), run.scope))
    assert_same_rows(
        summary_df.select(summary_df.columns[5:]),
        [(4, 2, 2, 1.0, 0.5, 2 / 3, "100.00%", "50.00%", "66.67%")],
    )


def test_evaluates_proposals_against_custom_ground_truth(spark):
    schema = (
        "account_id bigint, transaction_id_bank string, transaction_id_check string"
    )
    proposed_df = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (1, "b", "y")], schema
    )
    ground_truth_df = spark.createDataFrame([(1, "a", "x"), (1, "b", "z")], schema)
    bank_df = make_ledger(spark, "line_id", [("B", 0, "", "1")] * 4)
    assert_same_rows(
        evaluate_id_pairs(proposed_df, ground_truth_df, bank_df, ["account_id"]),
        [(1, 4, 2, 1, 0.5, 0.25, 1 / 3)],
    )


@pytest.mark.parametrize("tiles", [TileSizes(), TileSizes(1, 1, 1)])
def test_timestamp_lag_is_floored_to_whole_days(spark, tiles):
    def make_timestamp_ledger(id_column, rows):
        typed_rows = [
            (1, n, "T", datetime(2025, 3, day, hour), *rest)
            for n, (day, hour, *rest) in enumerate(rows)
        ]
        columns = "transaction_id string, txn_date timestamp_ntz, description string, amount double"
        return spark.createDataFrame(
            typed_rows, f"account_id int, {id_column} int, {columns}"
        )

    nan_amount_rows = [(20, 1, "", float("nan"))] * 5
    bank_df = make_timestamp_ledger(
        "line_id",
        [(2, 1, "", 1.0), (1, 1, "", 2.0), (12, 1, "slope", 50.0), *nan_amount_rows],
    )
    register_df = make_timestamp_ledger(
        "entry_id",
        [
            (1, 23, "", 1.0),
            (1, 23, "", 2.0),
            (11, 0, "east", 70.0),
            (11, 2, "east", 90.0),
        ],
    )
    run = Reconciliation(
        bank_df, register_df, make_2d_word_model(spark), MatchConfig(tiles=tiles)
    )
    assert_same_rows(run.seeds.select("line_id", "lag_days"), [(0, 0), (1, -1)])
    assert_same_rows(scored(run), [(2, 3, 0.66)])


@pytest.mark.parametrize(
    "column", ["line_id", "transaction_id", "txn_date", "description", "amount"]
)
def test_missing_column_error_includes_column_name(spark, column):
    bank_df = make_ledger(spark, "line_id", [])
    register_df = make_ledger(spark, "entry_id", [])
    with pytest.raises(MissingColumnError, match=f"bank ledger lacks {column};"):
        Reconciliation(bank_df.drop(column), register_df, make_2d_word_model(spark))


def test_classifies_amount_discrepancies(spark):
    cases = [
        ("12.30", "-12.30", "wrong_sign"),
        ("19.99", "20.00", "rounded"),
        ("19.20", "19.25", "cents_off"),
        ("19.20", "19.26", "unexplained"),
        ("154.10", "145.10", "swapped_digits"),
        ("0.50", "5.00", "moved_point"),
        ("3.19", "3.91", "swapped_digits"),
        ("123.00", "321.00", "unexplained"),
        ("1234.00", "12.34", "moved_point"),
        ("9999999999999999.99", "-1.00", "unexplained"),
    ]
    amount_pairs = [*(case[:2] for case in cases), ("5.00", "5.00"), ("5.00", None)]
    pairs_df = spark.createDataFrame(
        [
            (n, n, *(amount and Decimal(amount) for amount in pair))
            for n, pair in enumerate(amount_pairs)
        ],
        "line_id int, entry_id int, amount_bank decimal(18,2), amount_check decimal(18,2)",
    )
    assert_same_rows(
        explain_amount_gaps(pairs_df, []).select("line_id", "slip"),
        enumerate(label for *_, label in cases),
    )


def test_outcomes_are_independent_of_row_order_and_partitioning(odd_run):
    shuffled_ledgers = (
        ledger.orderBy(F.rand(3)).repartition(5)
        for ledger in (odd_run.ledgers.bank, odd_run.ledgers.register)
    )
    assert_same_rows(
        Reconciliation(*shuffled_ledgers, odd_run.model).outcomes, odd_run.outcomes
    )


@pytest.mark.parametrize("settings", [{"amount_scale": 0}, {"scope": ()}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MatchConfig(**settings)
