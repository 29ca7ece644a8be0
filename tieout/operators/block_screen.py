"""Prune candidate blocks for each query row (seeker) by comparing only distinct texts.

A block's highest text similarity and its amount range give an upper bound on its scores against a query row. The block
is skipped if that bound is below the row's threshold, or below a score that enough other blocks are guaranteed to reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.arrays import column_to_numpy
from tieout.config import Weights
from tieout.operators.block_search import NO_FLOOR, BlockSearch, TopKSpec
from tieout.operators.skew import join_lookup
from tieout.operators.text_pairs import near_text_tiles, similarity_strips
from tieout.operators.tiles import Tile, map_tiles, identity_mapping
from tieout.scratch import materialize
from tieout.session import run_concurrently
from tieout.text.model import TextSpace

# Added to every upper bound so float error and rounding never hide a tie.
EPSILON = 1e-8


def max_date_amount_contribution(
    weights: Weights, p_date: float, amount_score: float
) -> float:
    """Return an upper bound on the date and amount contribution to a confidence, given each term's maximum."""
    return (
        max(weights.date, 0) * p_date + max(weights.amount, 0) * amount_score + EPSILON
    )


def min_required_similarity(
    weightings: Sequence[Weights],
    thresholds: Sequence[Column],
    p_date: float,
    amount_score: float,
) -> Column:
    """Return the minimum similarity to meet any threshold given the maximum date and amount terms; null if none can."""

    def get_required_similarity(weights: Weights, threshold: Column) -> Column:
        deficit = threshold - max_date_amount_contribution(
            weights, p_date, amount_score
        )
        return (
            deficit / weights.text
            if weights.text > 0
            else F.when(deficit <= -weights.text, NO_FLOOR)
        )

    return F.array_min(F.array(*map(get_required_similarity, weightings, thresholds)))


def find_candidate_blocks(
    seekers: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    search: BlockSearch,
    goal: TopKSpec,
    p_date: float,
) -> DataFrame:
    """Join each query row to every `block` with the same key that could contain one of its top matches.

    `seekers` carries the minimum similarity required for close amounts (`need`) and distant ones (`need_alone`).
    `p_date` is the maximum date term among the pairs searched for, or 0 if it is constant within each key.
    """
    query_texts, block_texts = run_concurrently(
        seekers.sparkSession,
        lambda: materialize(
            seekers.groupBy(*keys, "text").agg(F.min("need").alias("need"))
        ),
        lambda: materialize(blocks.select(*keys, "block", "text").distinct()),
    )
    # The most similar text gives no valid bound if it is in the query row's own cell or its price is too high.
    can_prune_by_deficit = "cell" not in seekers.columns and not goal.priced
    max_deficit_near, max_deficit_far = (
        (
            _max_similarity_deficit(goal, p_date, amount_score)
            if can_prune_by_deficit
            else np.inf
        )
        for amount_score in (1, 0)
    )
    tile_similarities = map_tiles(
        *near_text_tiles(
            query_texts,
            block_texts,
            keys,
            search.scorer,
            search.config.tiles,
            right_by="block",
        ),
        partial(_find_similar_blocks, search.scorer.space, goal.keep, max_deficit_near),
        order=["block"],
        copied=[identity_mapping(*keys, "text"), identity_mapping("block")],
        computed="similarity double, behind double",
    )
    block_similarities = tile_similarities.groupBy(*keys, "text", "block").agg(
        F.max("similarity").alias("similarity"), F.min("behind").alias("behind")
    )
    amount_ranges = blocks.groupBy(*keys, "block").agg(
        F.min("cents").alias("low"), F.max("cents").alias("high")
    )
    # Amounts with sub-cent precision can be up to a cent closer than their rounded values suggest.
    is_near_amount = (
        F.expr("greatest(low - cents, cents - high) - 1")
        < search.config.amount_scale * 100
    )

    def meets_thresholds(min_similarity_col: str, max_deficit: float) -> Column:
        return (F.col("similarity") >= F.col(min_similarity_col)) & (
            F.col("behind") <= max_deficit
        )

    return (
        join_lookup(
            seekers,
            materialize(block_similarities.join(amount_ranges, [*keys, "block"])),
            [*keys, "text"],
        )
        .filter(
            F.when(
                is_near_amount, meets_thresholds("need", max_deficit_near)
            ).otherwise(meets_thresholds("need_alone", max_deficit_far))
        )
        .select(*seekers.columns, "block")
        .drop("need", "need_alone")
    )


def _max_similarity_deficit(
    goal: TopKSpec, p_date: float, amount_score: float
) -> float:
    """Return the largest similarity deficit a pair can have and still rank, given the maximum date and amount terms."""

    def get_max_deficit(weights: Weights) -> float:
        min_contribution = (
            min(weights.date, 0) * (p_date > 0) + min(weights.amount, 0) - goal.margin
        )
        return (
            (
                max_date_amount_contribution(weights, p_date, amount_score)
                - min_contribution
            )
            / weights.text
            if weights.text > 0
            else np.inf
        )

    return max(map(get_max_deficit, goal.weightings))


def _find_similar_blocks(
    build_space: Callable[[pa.Array], TextSpace],
    keep: int,
    lead: float,
    batch: pa.RecordBatch,
    tiles: Sequence[Tile],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Kernel: per query text, yield each qualifying block's maximum similarity and its deficit to the top `keep`.

    `lead` is the largest deficit allowed.
    """
    space = build_space(batch.column("features"))
    thresholds = column_to_numpy(batch, "need")
    blocks = column_to_numpy(batch, "block")
    for query_slice, candidate_slice in tiles:
        _, block_starts = np.unique(blocks[candidate_slice], return_index=True)
        for start, similarities in similarity_strips(
            space, query_slice, candidate_slice
        ):
            block_maxima = np.maximum.reduceat(similarities, block_starts, axis=1)
            deficits = np.sort(block_maxima, axis=1)[:, -keep:][:, :1] - block_maxima
            row, block = np.nonzero(
                (block_maxima >= thresholds[start : start + len(block_maxima), None])
                & (deficits <= lead)
            )
            yield start + row, candidate_slice.start + block_starts[
                block
            ], block_maxima[row, block], deficits[row, block]
