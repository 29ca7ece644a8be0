"""Test table storage and materialization of intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conditions import stopped_before
from tieout.scratch import (
    CHECKPOINT_DIR_KEY,
    MAX_INLINE_ROWS,
    materialize,
    materialize_step,
    inline_or_materialize,
    release,
    get_shared_dir,
    short_lived,
)
from tieout.session import run_concurrently
from tieout.sources.clustered import apply_pushdown_filters
from tieout.sources.stored import BatchTable, VersionedTable

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_upsert_atomically_replaces_rows_by_key(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3)), ["key"])
    with stopped_before(tmp_path):
        table.upsert(rows(("b", 4)), ["key"])
    table.upsert(rows(("a", 5), ("c", 6)), ["key"])
    assert_same_rows(table.read(), [("a", 5), ("b", 3), ("c", 6)])
    assert_same_rows(table.read(before=1), [("a", 1), ("a", 2), ("b", 3)])


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.append(rows(("a", 2)).withColumn("value", F.raise_error("lost")), 1)
    with stopped_before(tmp_path):
        table.append(rows(("a", 2)), 1)
    assert_same_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.append(rows(("a", 2)), 1)
    assert_same_rows(table.read_numbered(), [("a", 1, 0), ("a", 2, 1)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), table.read_numbered())


def test_table_instance_deletes_only_its_own_old_generations(spark, tmp_path, rows):
    previous_table, table = (
        VersionedTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    for value in range(5):
        (table if value else previous_table).write(rows(("a", value)))
    assert {path.name for path in tmp_path.iterdir()} == {
        "generation=0",
        "generation=3",
        "generation=4",
    }
    assert_same_rows(previous_table.read(), [("a", 4)])


def test_pushdown_reduces_scanned_rows_for_small_account_list(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "account_id bigint, row_id bigint", ["account_id"]
    )
    table.append(
        spark.range(3_000_000).selectExpr("id % 100000 AS account_id", "id AS row_id")
    )
    filtered_df = apply_pushdown_filters(
        table.read(), spark.range(7, 100_000, 1000).toDF("account_id")
    )
    assert len(filtered_df.collect()) == 3000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 300_000


def test_pushdown_reduces_scanned_rows_for_contiguous_account_ranges(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "account_id bigint, row_id bigint", ["account_id"]
    )
    table.append(
        spark.range(500_000).selectExpr(
            "id % 100000 - 50000 AS account_id", "id AS row_id"
        )
    )
    accounts_df = (
        spark.range(-50_000, 50_000)
        .filter("pmod(id, 25000) < 1000")
        .union(spark.range(2**63 - 2, 2**63 - 1))
    )
    assert (
        apply_pushdown_filters(table.read(), accounts_df.toDF("account_id")).count()
        >= 20_000
    )
    filtered_df = apply_pushdown_filters(
        table.read(), accounts_df.filter("id < 50000").toDF("account_id")
    )
    assert len(filtered_df.collect()) == 20_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_materialize_step_deletes_intermediates_and_keeps_result_until_released(
    spark, tmp_path
):
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0]

    result_df = materialize_step(spark, step)
    assert result_df.count() == 3 and not any(
        file.exists() for file in get_input_files(intermediate_dfs[0])
    )
    result_df.write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    release(result_df, external_df)
    assert (
        not any(file.exists() for file in get_input_files(result_df))
        and external_df.count() == 3
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(3)))
    assert files and all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY)) for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_short_lived_context_deletes_only_its_own_results(spark):
    outer_df = materialize(spark.range(3))
    with short_lived(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
    assert temp_files and not any(file.exists() for file in temp_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("size", [0, MAX_INLINE_ROWS, MAX_INLINE_ROWS + 1])
def test_only_small_results_are_inlined(spark, size):
    result_df = inline_or_materialize(spark.range(size))
    assert result_df.count() == size
    assert bool(result_df.inputFiles()) == (size > MAX_INLINE_ROWS)
