"""Test selective joins with auto-broadcast disabled to simulate a large key set. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_equals_sql, assert_same_rows, get_executed_plan, sql_of
from tests.conditions import session_setting
from tieout import Ledgers
from tieout.jobs.edits import apply_edits
from tieout.operators.sieve import bloom_prefilter
from tieout.plans.reporting import lookup_by_id
from tieout.plans.triage import score_given_pairs
from tieout.plans.upkeep import incremental_reconcile
from tieout.scratch import materialize
from tieout.sources.uploads import REQUIRED_HEADER, ScannedUploads

ROWS = 20_000


@pytest.fixture
def no_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture(scope="module")
def ledgers(spark) -> Ledgers:
    columns = (
        "id div 10 AS account_id",
        "'B' AS transaction_id",
        "date'2025-01-01' AS txn_date",
        "id AS amount",
    )
    df = spark.range(ROWS).selectExpr("id", "string(id) AS description", *columns)
    return Ledgers(
        df.withColumnRenamed("id", "line_id"), df.withColumnRenamed("id", "entry_id")
    )


def max_shuffle_rows(collected_df: DataFrame) -> int:
    """Return the maximum number of rows written by any shuffle. The DataFrame must already have been collected."""

    def get_shuffle_counts(node) -> list[int]:
        if "QueryStage" in node.nodeName():
            return get_shuffle_counts(node.plan())
        children = node.children()
        child_counts = [
            count
            for i in range(children.size())
            for count in get_shuffle_counts(children.apply(i))
        ]
        metric = node.metrics().get("shuffleRecordsWritten")
        return (
            [*child_counts, metric.get().value()]
            if metric.isDefined()
            else child_counts
        )

    return max(
        get_shuffle_counts(
            collected_df._jdf.queryExecution().executedPlan().executedPlan()
        )
    )


@pytest.mark.parametrize(("cells", "most_strangers"), [(2**20, 0), (125, 0.05), (1, 1)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, no_broadcasts, cells, most_strangers
):
    df = spark.range(-ROWS, ROWS).selectExpr(
        "id", "nullif(id, 0) AS number", "string(id % 3) AS text"
    )
    keys_df = materialize(
        df.filter("id % 40 = 0").selectExpr("int(number) AS number", "text")
    )
    retained_ids = [
        row.id
        for row in bloom_prefilter(
            df, keys_df.union(keys_df), ["number", "text"], cells
        ).collect()
    ]
    assert sorted(row_id for row_id in retained_ids if row_id % 40 == 0) == list(
        range(-ROWS, ROWS, 40)
    )
    assert sum(row_id % 40 != 0 for row_id in retained_ids) <= most_strangers * 2 * ROWS


def test_bloom_filter_is_skipped_for_broadcastable_keys(spark):
    assert "Join" not in get_executed_plan(
        bloom_prefilter(spark.range(9), materialize(spark.range(3)), ["id"])
    )


def test_rejected_uploads_query_does_not_shuffle_accepted_uploads(spark, no_broadcasts):
    header = ",".join(REQUIRED_HEADER)
    csv_columns = (
        f"'{header}' AS bank_csv",
        f"if(id % 100 = 0, 'broken', '{header}') AS register_csv",
    )
    uploads_df = spark.range(2000).selectExpr(
        "id AS upload_id", "1L AS account_id", "0 AS uploaded_at", *csv_columns
    )
    rejected_df = ScannedUploads(uploads_df).rejected.select(
        "upload_id", "register_csv", "status"
    )
    assert_same_rows(
        rejected_df,
        [(upload_id, "broken", "missing_column") for upload_id in range(0, 2000, 100)],
    )
    assert max_shuffle_rows(rejected_df) == 20


def test_account_filter_shuffles_only_selected_accounts(spark, no_broadcasts, ledgers):
    accounts_df = materialize(spark.range(0, ROWS // 10, 100).toDF("account_id"))
    lines_df = ledgers.restricted_to(accounts_df).bank.select("line_id")
    assert_same_rows(
        lines_df, [(line_id,) for line_id in range(ROWS) if line_id % 1000 < 10]
    )
    assert max_shuffle_rows(lines_df) == 200


def test_pair_lookup_shuffles_only_referenced_rows(spark, no_broadcasts, ledgers):
    cross_account_pairs = [(5, 15)]
    unknown_id_pairs = [(7, -1), (-1, 7)]
    valid_pairs = [(line_id, line_id + 1) for line_id in range(0, ROWS, 500)]
    pairs_df = materialize(
        spark.createDataFrame(
            valid_pairs + cross_account_pairs + unknown_id_pairs,
            "line_id long, entry_id long",
        )
    )
    result_df = ledgers.locate(pairs_df).select("description_bank", "description_check")
    assert_same_rows(
        result_df, [(str(line_id), str(entry_id)) for line_id, entry_id in valid_pairs]
    )
    assert max_shuffle_rows(result_df) <= len(valid_pairs) + 2


def test_apply_edits_shuffles_only_edited_entries(no_broadcasts, ledgers):
    edit_columns = (
        "entry_id AS edit_id",
        "0 AS edited_at",
        "if(entry_id % 400 = 0, 'delete', 'update') AS edit_kind",
    )
    edits_df = ledgers.register.filter("entry_id % 200 = 0").selectExpr(
        "entry_id", "'new' AS description", *edit_columns
    )
    result_df = apply_edits(ledgers.register, edits_df).select(
        "entry_id", "description"
    )
    assert_same_rows(
        result_df, [(n, str(n) if n % 200 else "new") for n in range(ROWS) if n % 400]
    )
    assert max_shuffle_rows(result_df) == 100


@pytest.mark.parametrize(
    "query", [lookup_by_id, score_given_pairs, incremental_reconcile]
)
def test_bloom_filter_preserves_query_results(spark, no_broadcasts, odd_dir, query):
    assert_equals_sql(query(spark, odd_dir), odd_dir, sql_of(query))
