"""Tests for physical query plans, including the plans of materialized intermediate results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_executed_plan
from tests.conditions import session_setting
from tests.made_up import TINY_CONFIG, generate_edge_case_tables, write_tables
from tieout import Reconciliation, audit_report
from tieout.operators import reconciliation
from tieout.operators.search import PartnerSearch
from tieout.plans import profiling, reporting, seeding, steps, streams, uploads


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_large_group_run_has_no_cross_join_single_partition_or_row_udf(
    odd_run, written_plans
):
    run = Reconciliation(
        odd_run.ledgers.bank, odd_run.ledgers.register, odd_run.model, TINY_CONFIG
    )
    plans = "\n".join([get_executed_plan(audit_report(run)), *written_plans])
    assert "MapInArrow" in plans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython",
        plans,
    )


def test_amount_frequency_uses_one_shuffle_with_partial_aggregation_and_column_pruning(
    spark, odd_dir
):
    plan = get_executed_plan(seeding.amount_frequency(spark, odd_dir))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<account_id:bigint,amount:decimal(18,2)>"
    }


def test_regular_files_are_parsed_without_shuffle(spark, data_dir):
    assert "Exchange" not in get_executed_plan(uploads.csv_scan(spark, data_dir))


def test_unique_amount_match_uses_one_shuffle_and_no_join(spark, odd_dir):
    plan = get_executed_plan(seeding.unique_amount_match(spark, odd_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_audit_report_scans_each_ledger_once(odd_run, written_plans):
    run = Reconciliation(odd_run.ledgers.bank, odd_run.ledgers.register, odd_run.model)
    plans = "\n".join([get_executed_plan(audit_report(run)), *written_plans])
    assert (
        len(
            re.findall(r"ReadSchema: struct<(?:line|entry)_id:bigint,account_id", plans)
        )
        == 2
    )


def test_detailed_report_scans_each_ledger_once(spark, odd_dir, written_plans):
    plans = "\n".join(
        [get_executed_plan(steps.report_union(spark, odd_dir)), *written_plans]
    )
    assert (
        len(
            re.findall(r"ReadSchema: struct<(?:line|entry)_id:bigint,account_id", plans)
        )
        == 2
    )


@pytest.mark.parametrize(
    "query", [seeding.unique_amount_match, uploads.csv_scan, profiling.ledger_profile]
)
def test_queries_without_text_model_run_entirely_in_jvm(spark, odd_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(query(spark, odd_dir))
    )


def test_lookup_searches_only_requested_accounts(spark, tmp_path, monkeypatch):
    searched_accounts = set()

    def spy_on_search(df, *args):
        searched_accounts.update(row.account_id for row in df.collect())
        return PartnerSearch(df, *args)

    monkeypatch.setattr(reconciliation, "PartnerSearch", spy_on_search)
    tables = {
        **generate_edge_case_tables(seed=1),
        "lookup_requests": [
            {"request_id": 1, "account_id": 10, "transaction_id": "R1"}
        ],
    }
    assert reporting.lookup_by_id(spark, write_tables(tmp_path, tables)).count() == 1
    assert searched_accounts == {10}


@pytest.mark.parametrize(
    "query, table",
    [
        (streams.stream_reconcile, "ledger_rows"),
        (streams.stream_lag_model, "seeds"),
        (streams.stream_scored_match, "lags"),
    ],
)
def test_micro_batch_pushes_account_filter_down_to_history_scan(
    spark, tmp_path, written_plans, query, table
):
    tables = generate_edge_case_tables(seed=1)
    output_dir = str(tmp_path / "output")
    query(spark, write_tables(tmp_path, tables), output_dir)
    new_rows = [
        {**row, "line_id": -row["line_id"]}
        for row in tables["bank_statements"]
        if row["account_id"] == 10
    ]
    written_plans.clear()
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        query(
            spark,
            write_tables(tmp_path, {"bank_statements": new_rows}, part=1),
            output_dir,
        )
    scans = re.findall(f"FileScan .*/output/{table}.*", "\n".join(written_plans))
    assert scans and all("EqualTo(account_id,10)" in scan for scan in scans)
