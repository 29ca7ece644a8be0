"""Test that the data volume per search task stays bounded as the ledgers grow."""

from __future__ import annotations

from tests.compare import assert_same_rows, rows_of
from tieout.config import Weights
from tieout.operators import skew
from tieout.operators.block_search import NO_FLOOR, TopKSpec, merge_block_results
from tieout.operators.seeding import split_by_amount
from tieout.session import get_parallelism


def test_partition_count_scales_with_file_size_without_changing_results(
    spark, odd_run, monkeypatch
):
    def run_steps():
        return split_by_amount(
            odd_run.ledgers.stacked(), odd_run.scope
        ).rows, odd_run.search.best(odd_run.lags, 3)

    expected = list(map(rows_of, run_steps()))
    monkeypatch.setattr(skew, "TASK_FILE_BYTES", 512)
    for result_df, expected_rows in zip(run_steps(), expected):
        assert result_df.rdd.getNumPartitions() > get_parallelism(spark)
        assert_same_rows(result_df, expected_rows)


def test_merge_deduplicates_pairs_across_blocks_without_aggregation(spark, capsys):
    pairs = [
        (1, 1, 0, *pair)
        for pair in [(7, 0.9), (7, 0.9), (5, 0.8), (4, 0.8), (4, 0.8), (2, 0.1)]
    ]
    candidates_df = spark.createDataFrame(
        pairs, ["account_id", "row_id", "weighting", "partner_id", "confidence_score"]
    )
    merged_df = merge_block_results(
        candidates_df,
        ["account_id"],
        TopKSpec((Weights(),), 3, NO_FLOOR),
        overlapping=True,
    )
    merged_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert_same_rows(
        merged_df.select("partner_id", "candidate_rank"), [(7, 1), (4, 2), (5, 3)]
    )
