"""Tests for columns attached after matching, including user-defined columns, and for sub-cent amounts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import make_2d_word_model, day, make_ledger
from tieout import MatchConfig, Reconciliation, TileSizes, audit_report, review_table
from tieout.operators.reports import inspect_run
from tieout.operators.triage import find_suspect_seeds

pytestmark = pytest.mark.concurrent


def test_extra_columns_pass_through_regardless_of_name(spark):
    bank_df = make_ledger(
        spark,
        "line_id",
        [("B1", 1, "east", "5"), ("B2", 1, "north", "7"), ("B3", 9, "west", "90")],
    )
    register_df = make_ledger(
        spark,
        "entry_id",
        [("R1", 0, "west", "5"), ("R2", 0, "north", "8"), ("R4", 0, "", "1")],
    )
    bank_df = bank_df.withColumns(
        {"side": F.lit("left"), "batch `no`.": F.col("line_id") * 10}
    )
    run = Reconciliation(
        bank_df,
        register_df.withColumn("confidence_score", -F.col("entry_id")),
        make_2d_word_model(spark),
    )
    report_df = audit_report(run.restricted_to(bank_df), "extra")
    assert report_df.schema["extra_bank"].dataType.names == ["side", "batch `no`."]
    assert_same_rows(
        report_df.select(
            "line_id", "entry_id", "confidence_score", "extra_bank", "extra_check"
        ),
        [
            (1, 1, None, ("left", 10), (-1,)),
            (2, 2, 0.99, ("left", 20), (-2,)),
            (3, None, None, ("left", 30), None),
            (None, 3, None, None, (-3,)),
        ],
    )
    unmatched_df = run.ledgers.attach(run.anomalies, "extra").select(
        "side", "extra.side", "extra.confidence_score"
    )
    assert_same_rows(unmatched_df, [("bank", "left", None), ("register", None, -3)])


@pytest.mark.parametrize("tiles", [TileSizes(), TileSizes(1, 1, 1, unpruned_blocks=0)])
def test_sub_cent_differences_are_not_seeded_or_scored_as_equal(spark, tiles):
    def build_ledger(id_col: str, amount_type: str, amounts: list[str]):
        rows = [
            (1, i, None, day(0), text, Decimal(amounts[i]))
            for i, text in enumerate(("east", "north", "west"))
        ]
        schema = f"transaction_id string, txn_date date, description string, amount {amount_type}"
        return spark.createDataFrame(rows, f"account_id long, {id_col} long, {schema}")

    bank_df = build_ledger(
        "line_id", "decimal(28,6)", ["1.001", "9999999999999990.000001", "60"]
    )
    register_df = build_ledger(
        "entry_id", "decimal(19,3)", ["1.004", "9999999999999980.004", "60"]
    )
    run = Reconciliation(
        bank_df, register_df, make_2d_word_model(spark), MatchConfig(tiles=tiles)
    )
    assert_same_rows(run.seeds.select("line_id", "amount"), [(2, Decimal("60.000000"))])
    scored_df = run.scored.select(
        "line_id", "entry_id", "amount_score", "confidence_score"
    )
    assert_same_rows(
        scored_df, [(0, 0, 0.9997, 0.99997), (1, 1, 0.0003999, 0.90003999)]
    )


def test_unknown_passthrough_column_raises(odd_run):
    with pytest.raises(ValueError, match="can be carried"):
        Reconciliation(
            odd_run.ledgers.bank,
            odd_run.ledgers.register,
            odd_run.model,
            carried=["memo"],
        )
