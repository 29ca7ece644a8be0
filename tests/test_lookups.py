"""Tests that lookups in a stored run skip unrelated data and don't rerun matching, and logging adds no Spark jobs."""

from __future__ import annotations

import logging
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.columns import corrupt_parquet_columns
from tests.compare import assert_equals_sql, assert_same_rows, get_executed_plan, sql_of
from tests.conditions import count_spark_jobs, session_setting
from tieout import audit_report, summarize_report
from tieout.jobs.reconcile import (
    PublishedReview,
    publish_review_table,
    publish_summary,
    report_seeds,
)
from tieout.operators.seeding import seeds_and_residual
from tieout.plans import inputs
from tieout.plans.reporting import lookup_by_id
from tieout.scratch import materialize, materialize_with_count
from tieout.sources import clustered
from tieout.sources.clustered import apply_pushdown_filters
from tieout.sources.tables import save_table


def test_stored_run_lookup_skips_reconciliation_and_unrelated_files(
    spark, odd_dir, odd_run, tmp_path, monkeypatch
):
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        publish_review_table(odd_run, str(tmp_path))
    monkeypatch.delattr(inputs, "reconciliation")
    assert_equals_sql(
        lookup_by_id(spark, odd_dir, str(tmp_path)), odd_dir, sql_of(lookup_by_id)
    )

    published = PublishedReview(spark, str(tmp_path))
    entries = odd_run.ledgers.register.filter("account_id = -3")
    expected = published.inspect(entries).collect()
    files = list(tmp_path.glob("review_table/*.parquet"))
    unrelated_files = [
        file
        for file in files
        if -3 not in pq.read_table(file)["account_id"].to_pylist()
    ]
    assert len(unrelated_files) >= len(files) - 2 >= 6 and not all(
        row.is_anomaly for row in expected
    )
    for file in unrelated_files:
        corrupt_parquet_columns(file)
    assert_same_rows(published.inspect(entries), expected)
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_executed_plan(published.inspect(entries))
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(account_id,-3\).*In\(transaction_id_check, \[",
        plan,
    )


def test_high_cardinality_key_gets_bloom_filter(spark, tmp_path):
    save_table(
        spark.range(5000).selectExpr("md5(string(id)) AS key", "id"),
        str(tmp_path),
        ["key"],
    )
    bloom_sql = f"SELECT path_in_schema FROM parquet_metadata('{tmp_path}/*.parquet') WHERE bloom_filter_offset > 0"
    assert set(duckdb.sql(bloom_sql).fetchall()) == {("key",)}


@pytest.mark.parametrize(
    ("pushed_values", "kind", "expected"),
    [
        (3, "bigint", [None, 1, 2]),
        (2, "bigint", [None, 1, 2]),
        (2, "double", [None, 1.0, 2.0, 3.0]),
    ],
)
def test_pushdown_filters_preserve_all_requested_rows(
    spark, monkeypatch, pushed_values, kind, expected
):
    monkeypatch.setattr(clustered, "PUSHED_VALUES", pushed_values)
    df = spark.range(4).selectExpr(f"{kind}(nullif(id, 0)) AS key")
    assert_same_rows(
        apply_pushdown_filters(df, df.filter("NOT key <=> 3")),
        [(key,) for key in expected],
    )
    assert apply_pushdown_filters(df, df.limit(0)).isEmpty()


def test_logging_counts_triggers_no_extra_spark_jobs(spark, odd_run, tmp_path, caplog):
    df = odd_run.ledgers.stacked().withColumnRenamed("description", "extra")
    summary = materialize(summarize_report(audit_report(odd_run), odd_run.scope))
    seed_count = odd_run.seeds.count()
    baseline_job_count = count_spark_jobs(
        spark, lambda: materialize(seeds_and_residual(df, odd_run.scope))
    )
    with caplog.at_level(logging.INFO, "tieout"):
        assert (
            count_spark_jobs(spark, lambda: report_seeds(df, odd_run.scope))
            == baseline_job_count
        )
        assert (
            count_spark_jobs(spark, lambda: publish_summary(summary, str(tmp_path)))
            == 1
        )
        publish_summary(
            summary.join(summary.filter("seeds < 0"), "account_id", "semi"),
            str(tmp_path),
            ["correct"],
        )
    assert caplog.messages[0] == f"{seed_count} seeds" and caplog.messages[
        1
    ].startswith(f"{seed_count} seeds and ")
    assert caplog.messages[4] == "0 seeds and 0 scored matches for 0 bank rows"
    assert materialize_with_count(df.limit(0))[1] == 0
