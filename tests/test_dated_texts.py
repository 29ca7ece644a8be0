"""Tests for ledgers with string dates that include a time of day. All data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conditions import session_setting
from tests.made_up import make_2d_word_model
from tieout import Reconciliation
from tieout.jobs.reconcile import reconcile_with_string_dates
from tieout.operators.reports import outcomes_with_timestamps


def ledgers(spark, *date_pairs):
    """Yield bank and register DataFrames with one seed match per (bank, register) pair of date strings."""
    columns = "account_id long, transaction_id string, description string, amount long, txn_date string"
    for id_column, date_strings in zip(("line_id", "entry_id"), zip(*date_pairs)):
        rows = [
            (i, 1, None, None, i, date_str) for i, date_str in enumerate(date_strings)
        ]
        yield spark.createDataFrame(rows, f"{id_column} long, {columns}")


def test_lag_counts_whole_elapsed_days_across_dst_transition(spark):
    expected_lags = {
        "2025-03-09 01:30:00": 0,
        "2025-03-09 02:30:00": 1,
        "2025-03-08 01:30:00": -1,
        None: None,
    }
    ledger_dfs = ledgers(spark, *((text, "03/08/2025 02:30") for text in expected_lags))
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        run = reconcile_with_string_dates(
            *ledger_dfs,
            make_2d_word_model(spark),
            "yyyy-MM-dd HH:mm:ss",
            "MM/dd/yyyy HH:mm",
        )
        actual = (
            outcomes_with_timestamps(run)
            .select("time_bank", "time_check", "lag_days")
            .collect()
        )
    check_time = datetime(2025, 3, 8, 2, 30)
    assert_same_rows(
        actual,
        [
            (text and datetime.fromisoformat(text), check_time, lag)
            for text, lag in expected_lags.items()
        ],
    )


@pytest.mark.concurrent
def test_iso_strings_preserve_time_without_explicit_format(spark):
    run = Reconciliation(
        *ledgers(spark, ("2025-03-02 08:00", "2025-03-01 09:00")),
        make_2d_word_model(spark),
    )
    assert run.seeds.first().lag_days == 0


@pytest.mark.concurrent
@pytest.mark.parametrize("register_format", ["MM/dd/yyyy", "MM/dd/yyyy HH:mm"])
def test_date_parse_error_includes_invalid_value(spark, register_format):
    ledger_dfs = ledgers(spark, ("2025-03-02", "the first of March"))
    with pytest.raises(Exception, match="the first of March"):
        reconcile_with_string_dates(
            *ledger_dfs, make_2d_word_model(spark), "yyyy-MM-dd", register_format
        ).seeds.collect()


@pytest.mark.concurrent
def test_scored_pair_matches_seed_lag_at_24_hours_but_not_23(spark):
    bank, register = ledgers(
        spark,
        *(
            (f"2025-03-14 {hour}:00", "3/13/2025 9:00 AM")
            for hour in ("09", "09", "08")
        ),
    )
    bank_amount = F.when(F.col("line_id") > 0, F.col("line_id") * 100).otherwise(0)
    run = reconcile_with_string_dates(
        bank.withColumn("amount", bank_amount), register, make_2d_word_model(spark)
    )
    assert_same_rows(
        run.scored.select("line_id", "entry_id", "confidence_score"),
        [(1, 1, 0.9), (2, 1, 0.6)],
    )
