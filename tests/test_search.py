"""Test that the pruned search matches brute-force scoring of all pairs, regardless of tile size."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.brute_force import group_by_key, top_pairs
from tests.compare import assert_same_rows
from tests.made_up import TINY_CONFIG
from tieout import MatchConfig, SuppliedEmbeddings, TileSizes, TrigramModel, Weights
from tieout.operators.block_search import NO_FLOOR
from tieout.operators.frames import union_by_name
from tieout.operators.ledgers import REGISTER
from tieout.operators.search import PartnerSearch
from tieout.operators.text_pairs import join_similar_texts, near_text_tiles

pytestmark = pytest.mark.concurrent

RANKED_COLUMNS = (
    "account_id",
    "line_id",
    "entry_id",
    "confidence_score",
    "candidate_rank",
)


def crowded(run):
    """Build a search with tiles small enough that some individual days span multiple blocks."""
    return PartnerSearch(
        run.residual, run.model, MatchConfig(tiles=TileSizes(3, 2, 10))
    )


@pytest.mark.parametrize(
    "keep, floor", [(1, 0.8), (1, 0.5), (1, NO_FLOOR), (3, 0.45), (3, NO_FLOOR)]
)
def test_multi_block_search_matches_brute_force(odd_run, odd_truth, keep, floor):
    result_df = crowded(odd_run).best(odd_run.lags, keep, floor)
    assert_same_rows(
        result_df.select(*RANKED_COLUMNS),
        top_pairs(odd_truth.residual_pairs, keep, floor),
    )


@pytest.mark.parametrize(
    "weightings",
    [
        [Weights(0.1, 0.1, 0.8), Weights(0.8, 0.1, 0.1), Weights(0.1, 0.8, 0.1)],
        [Weights(4.0, -1.5, -2.0)],
        [Weights(-0.5, 1.0, 0.3), Weights(0.0, 0.0, 1.0), Weights(0.0, 0.0, 0.0)],
    ],
)
def test_search_is_exact_for_arbitrary_weights(odd_run, odd_truth, weightings):
    pairs = odd_truth.residual_pairs
    expected = [
        (*row, n)
        for n, weights in enumerate(weightings)
        for row in top_pairs(pairs, weights=weights)
    ]
    result_df = crowded(odd_run).best(odd_run.lags, weightings=weightings)
    assert_same_rows(result_df.select(*RANKED_COLUMNS, "weighting"), expected)


def test_weight_grid_search_preserves_top_matches_and_tie_breaking(odd_run, odd_truth):
    weightings = [
        Weights(*weights)
        for weights in product((0.0, 0.3, 0.8), (-0.1, 0.0, 0.5), (0.0, 0.1, 0.7))
    ]
    pairs = odd_truth.residual_pairs
    expected = [
        (*row, n)
        for n, weights in enumerate(weightings)
        for row in top_pairs(pairs, weights=weights)
    ]
    assert_same_rows(
        odd_run.search.best(odd_run.lags, weightings=weightings).select(
            *RANKED_COLUMNS, "weighting"
        ),
        expected,
    )


@pytest.mark.parametrize("tiles", [TINY_CONFIG.tiles, TileSizes(100, 7, 50)])
def test_matched_rows_preserve_ledger_values_across_tile_sizes(odd_run, tiles):
    result_df = PartnerSearch(
        odd_run.residual, odd_run.model, MatchConfig(tiles=tiles)
    ).matched_rows(odd_run.lags)
    assert_same_rows(
        result_df, odd_run.ledgers.with_both(odd_run.scored).select(*result_df.columns)
    )


def test_search_supports_register_as_query_side(odd_run, odd_truth):
    result_df = PartnerSearch(
        odd_run.residual, odd_run.model, TINY_CONFIG, seeker=REGISTER
    ).best(odd_run.lags, keep=2)
    assert_same_rows(
        result_df.select(*RANKED_COLUMNS),
        top_pairs(odd_truth.residual_pairs, 2, seeker="entry_id"),
    )


def test_trigram_matches_are_independent_of_tile_size(odd_run):
    small_tile_search, default_search = (
        PartnerSearch(odd_run.residual, TrigramModel(), config)
        for config in (TINY_CONFIG, MatchConfig())
    )
    assert_same_rows(
        small_tile_search.matches(odd_run.lags), default_search.matches(odd_run.lags)
    )


def test_similarity_join_is_independent_of_tile_size(odd_run):
    small_tile_df, default_df = (
        join_similar_texts(odd_run.residual, odd_run.model, config)
        for config in (TINY_CONFIG, MatchConfig())
    )
    assert not default_df.isEmpty()
    assert_same_rows(small_tile_df, default_df)


def test_text_comparisons_scale_subquadratically(spark):
    def count_comparisons(num_texts: int, num_clusters: int) -> int:
        vectors = np.eye(16)[
            np.arange(num_texts) % num_clusters
        ] + np.random.default_rng(num_texts).normal(0, 0.05, (num_texts, 16))
        embeddings_df = spark.createDataFrame(
            enumerate(vectors.tolist()), "description string, embedding array<double>"
        )
        texts_df = embeddings_df.selectExpr(
            "1 AS account_id", "description AS text", "0.8D AS need"
        )
        scorer = SuppliedEmbeddings(embeddings_df).scorer(embeddings_df)
        tiles = TileSizes(200, 4, 2000, unpruned_blocks=1)
        (left_df, right_df), tile_keys = near_text_tiles(
            texts_df, texts_df, ["account_id"], scorer, tiles
        )
        right_rows_by_tile = group_by_key(
            right_df.select("text", *tile_keys).collect(), lambda row: row[1:]
        )
        pair_counts = np.zeros((num_texts, num_texts), int)
        for row in left_df.select("text", *tile_keys).collect():
            pair_counts[
                int(row.text),
                [int(right_row.text) for right_row in right_rows_by_tile[row[1:]]],
            ] += 1
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        assert (pair_counts[unit_vectors @ unit_vectors.T >= 0.8] == 1).all()
        return pair_counts.sum() + 2 * num_texts * len(right_rows_by_tile)

    assert count_comparisons(1600, 8) < 10 * count_comparisons(400, 4)


def test_approximate_search_recall_loss_is_within_tolerance(odd_run, odd_truth):
    search = PartnerSearch(odd_run.residual, odd_run.model, TINY_CONFIG, give_up=0.3)
    approx_matches = {
        tuple(row)
        for row in search.matches(odd_run.lags).select(*RANKED_COLUMNS[:4]).collect()
    }
    exact_matches = {row[:4] for row in top_pairs(odd_truth.residual_pairs, floor=0.5)}
    assert approx_matches <= set(odd_truth.allowed)
    missed_counts, exact_counts = (
        Counter(row[0] for row in rows)
        for rows in (exact_matches - approx_matches, exact_matches)
    )
    assert missed_counts and all(
        missed_counts[account] <= 0.3 * exact_counts[account]
        for account in missed_counts
    )


@pytest.mark.parametrize("tiles", [TileSizes(3, 2, 10), TileSizes(100, 7, 50)])
def test_candidates_within_margin_are_independent_of_tile_size(odd_run, tiles):
    result_df = PartnerSearch(
        odd_run.residual, odd_run.model, MatchConfig(tiles=tiles)
    ).contenders(odd_run.lags, 0.1)
    assert_same_rows(
        result_df,
        odd_run.search.contenders(odd_run.lags, 0.1).select(*result_df.columns),
    )


@pytest.mark.parametrize("tiles", [TileSizes(), TileSizes(50), TileSizes(3, 2, 10)])
def test_batched_lag_models_match_individual_searches(odd_run, tiles):
    lag_models = [
        odd_run.lags.limit(0),
        odd_run.lags.withColumn("lag_days", 4 - F.col("lag_days")),
        odd_run.lags,
    ]

    def union_variants(dfs):
        return union_by_name(
            *(
                df.withColumn("variant", F.lit(variant))
                for variant, df in enumerate(dfs)
            )
        )

    search = PartnerSearch(odd_run.residual, odd_run.model, MatchConfig(tiles=tiles))
    result_df = search.matches_by_variant(union_variants(lag_models), len(lag_models))
    assert_same_rows(
        result_df,
        union_variants(map(odd_run.search.matches, lag_models)).select(
            *result_df.columns
        ),
    )
