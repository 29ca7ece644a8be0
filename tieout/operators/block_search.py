"""Find the top-k candidates for each query row (seeker) within a block of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.arrays import lists_to_matrix, column_to_numpy
from tieout.config import MatchConfig, Weights
from tieout.functions.scores import SCORE_UNITS, SCORE_COLUMNS, round_score
from tieout.operators.block_index import BlockIndex
from tieout.operators.frames import first_n_per_key, union_by_name, rank_top_n_per_key
from tieout.operators.ledgers import BANK, OTHER_SIDE, side_column_names
from tieout.operators.skew import (
    find_skewed_keys,
    salt_skewed_keys,
    spread,
    estimate_task_count,
)
from tieout.operators.tile_scores import (
    BatchScorer,
    ScoringRules,
    min_score_for_units,
    to_score_units,
    weighted_sums,
)
from tieout.operators.tiles import Tile, map_tiles, identity_mapping
from tieout.text.model import TextScorer

NO_FLOOR = float("-inf")

# Maximum fraction of a confidence subtracted as random jitter to break ties in a priced search.
DITHER = 0.001

# Above this many scores per query row, it is faster to prune candidates before evaluating every weighting.
_SIFT_FROM = 2048

_MOST_CANDIDATES_PER_SEEKER = 8

_FOUND = ", ".join(
    [
        "weighting int",
        "candidate_rank int",
        *(f"{name} double" for name in (*SCORE_COLUMNS, "confidence_score")),
    ]
)


@dataclass(frozen=True)
class TopKSpec:
    """Search specification: the top `keep` candidates scoring at least `floor`, per query row and weighting.

    Attributes:
        whole_rows: Include the ledger columns of both rows in each pair.
        margin: Return every distinct confidence within this margin of the best, each with its earliest candidate.
        priced: Rank pairs that meet `floor` by confidence minus the candidate's `price`, and return that surplus as
            the score if it is non-negative. The random `lot` column adds jitter so identical rows choose differently.
        least_p_date: Exclude pairs whose date term is below this value.
        own_lags: Use a separate lag model for each weighting.
    """

    weightings: tuple[Weights, ...]
    keep: int
    floor: float
    whole_rows: bool = False
    margin: float = 0.0
    priced: bool = False
    least_p_date: float = 0.0
    own_lags: bool = False

    @property
    def least_returned(self) -> float:
        return 0.0 if self.priced else self.floor

    @property
    def is_plain(self) -> bool:
        """Whether this is a plain top-k search by confidence, which `BlockIndex` supports."""
        return not (self.margin or self.priced or self.least_p_date)


@dataclass(frozen=True)
class BlockSearch:
    """Scores query rows against the candidates in their block. `seeker` is the ledger side of the query rows."""

    scorer: TextScorer
    config: MatchConfig
    seeker: str

    @property
    def lag_sign(self) -> int:
        """Sign that converts the query date minus the candidate date into a lag."""
        return 1 if self.seeker == BANK else -1

    def best(
        self,
        seekers: DataFrame,
        candidates: DataFrame,
        lags: DataFrame,
        keys: Sequence[str],
        goal: TopKSpec,
        skewed_keys: DataFrame | None = None,
        indexed: bool = False,
    ) -> DataFrame:
        """Return the scope, `row_id`, `partner_id` and scores of the top pairs in each block defined by `keys`.

        A `bars` column on `seekers` overrides the minimum score per weighting. Rows with the same `cell` are not
        paired. `skewed_keys` lists the blocks with too many query rows for one tile, if already known. `indexed` is
        intended for large blocks, requires `goal.is_plain`, and returns the same pairs.
        """
        tiles = self.config.tiles
        kernel = _top_k_by_index if indexed else _top_k_in_tiles
        # A block is replicated to each of its tiles, so indexed tiles take many query rows; fewer if each costs more.
        candidates_per_query = min(
            2 * len(set(goal.weightings)), _MOST_CANDIDATES_PER_SEEKER
        )
        queries_per_tile = (
            max(tiles.seekers, tiles.indexed // candidates_per_query)
            if indexed
            else tiles.seekers
        )
        skewed_keys = (
            find_skewed_keys(seekers, keys, queries_per_tile)
            if skewed_keys is None
            else skewed_keys
        )
        tasks = estimate_task_count(candidates)
        if indexed and not skewed_keys.isEmpty():
            # A query row may probe many blocks, so the tiles can hold far more rows than the input files.
            tasks = max(
                tasks,
                estimate_task_count(
                    seekers,
                    skewed_keys.agg(F.sum("count")).first()[0]
                    * (1 + candidates_per_query),
                ),
            )
        *sides, lags = salt_skewed_keys(
            seekers,
            [candidates, lags],
            keys,
            "row_id",
            queries_per_tile,
            "salt",
            skewed_keys,
        )
        seekers, candidates, *vectors = self.scorer.with_shared_features(
            sides, [*keys, "salt"]
        )
        column_mappings = [
            identity_mapping(*self.config.scope, "row_id"),
            {"partner_id": "row_id"},
        ]
        if goal.whole_rows:
            for mapping, side in zip(
                column_mappings, (self.seeker, OTHER_SIDE[self.seeker])
            ):
                mapping.update(
                    {
                        new: old
                        for old, new in side_column_names(side).items()
                        if old in candidates.columns
                    }
                )
        num_lag_models = len(goal.weightings) if goal.own_lags else 1
        return map_tiles(
            [seekers, candidates, union_by_name(lags, *vectors)],
            [*keys, "salt"],
            partial(
                kernel,
                ScoringRules(
                    self.scorer.space,
                    self.config.amount_scale,
                    self.lag_sign,
                    num_lag_models,
                ),
                goal,
            ),
            order=["row_id"],
            copied=column_mappings,
            computed=_FOUND,
            tasks=tasks,
        )


def merge_block_results(
    matches_df: DataFrame,
    scope: Sequence[str],
    goal: TopKSpec,
    overlapping: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Merge per-block results into each query row's top pairs. Set `overlapping` if blocks can yield duplicate pairs."""
    partition_keys = ["row_id", *scope, "weighting"]
    order = [F.desc("confidence_score"), "partner_id"]
    if goal.margin:
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("confidence_score")
        )
        score_gap = round_score(
            F.first("confidence_score").over(rank_window) - F.col("confidence_score")
        )
        deduplicated_df = first_n_per_key(
            matches_df.repartition(*partition_keys),
            [*partition_keys, "confidence_score"],
            ["partner_id"],
        )
        ranked_df = deduplicated_df.withColumns(
            {"candidate_rank": F.row_number().over(rank_window), "behind": score_gap}
        )
        return ranked_df.filter(F.col("behind") <= goal.margin).drop("behind")
    if overlapping and goal.keep > 1:
        # Deduplicate within the sort that ranks the pairs. A groupBy would also hold every pair in a hash table.
        rank_window = Window.partitionBy(*partition_keys).orderBy(*order)
        is_duplicate = (
            F.lag("partner_id").over(rank_window).eqNullSafe(F.col("partner_id"))
        )
        ranked_df = spread(matches_df, partition_keys, tasks).withColumn(
            "candidate_rank", F.dense_rank().over(rank_window)
        )
        top_k_df = ranked_df.filter(F.col("candidate_rank") <= goal.keep)
        return (
            top_k_df.withColumn("repeated", is_duplicate)
            .filter("NOT repeated")
            .drop("repeated")
        )
    return rank_top_n_per_key(
        matches_df, partition_keys, order, goal.keep, "candidate_rank"
    )


def _top_k_by_index(
    rules: ScoringRules, goal: TopKSpec, batch: pa.RecordBatch, tiles: Sequence[Tile]
) -> Iterator[Sequence[np.ndarray]]:
    """Kernel: yield the same results as `_top_k_in_tiles`, using an index to score only the pairs that could rank."""
    scorer = BatchScorer(rules, batch)
    weights = np.array(goal.weightings, float)
    cells = column_to_numpy(batch, "cell") if "cell" in batch.column_names else None
    if "bars" in batch.column_names:
        min_scores = lists_to_matrix(batch.column("bars"))
    else:
        min_scores = np.broadcast_to(float(goal.floor), (batch.num_rows, len(weights)))
    for tile in tiles:
        if all(rows.start < rows.stop for rows in tile[:2]):
            yield from BlockIndex(scorer, tile, goal.keep, cells).best(
                weights, min_scores[tile[0]]
            )


def _top_k_in_tiles(
    rules: ScoringRules, goal: TopKSpec, batch: pa.RecordBatch, tiles: Sequence[Tile]
) -> Iterator[Sequence[np.ndarray]]:
    """Kernel: yield the top candidates for each query row."""
    scorer = BatchScorer(rules, batch)
    weights = np.array(goal.weightings)
    thresholds = (
        lists_to_matrix(batch.column("bars")) if "bars" in batch.column_names else None
    )
    prices, jitter_seeds = (
        (
            column_to_numpy(batch, "price"),
            column_to_numpy(batch, "lot").view(np.uint32) | 1,
        )
        if goal.priced
        else (None, None)
    )
    cells = column_to_numpy(batch, "cell") if "cell" in batch.column_names else None
    best_match_only = (
        goal.keep == 1 and cells is None and goal.is_plain and not goal.own_lags
    )
    for tile in tiles:
        all_candidates = np.arange(tile[1].start, tile[1].stop)
        should_prune = (
            best_match_only
            and len(weights) > 1
            and len(weights) * len(all_candidates) > _SIFT_FROM
        )
        for start, terms in scorer.strips(tile):
            candidates = all_candidates
            if should_prune:
                retained_idx = _prune_candidates(weights, terms)
                candidates = candidates[retained_idx]
                terms = terms.take(retained_idx, axis=2)
            _, num_queries, num_candidates = terms.shape
            scores = weighted_sums(weights, terms)
            if cells is not None:
                np.copyto(
                    scores,
                    -np.inf,
                    where=cells[start : start + num_queries, None] == cells[candidates],
                )
            if goal.least_p_date:
                np.copyto(scores, -np.inf, where=terms[1:-1] < goal.least_p_date)
            if goal.priced:
                scores[
                    scores < min_score_for_units(np.rint(goal.floor * SCORE_UNITS))
                ] = -np.inf
                scores *= 1 - np.outer(
                    jitter_seeds[start : start + num_queries], jitter_seeds[candidates]
                ) * (DITHER / 2**32)
                scores -= prices[candidates]
            min_score = (
                goal.least_returned
                if thresholds is None
                else thresholds[start : start + num_queries].T.ravel()
            )
            for rank, (flat_idx, best_idx, score) in enumerate(
                _ranked(scores.reshape(-1, num_candidates), min_score, goal), 1
            ):
                weighting, row = np.divmod(flat_idx, num_queries)
                pair_terms = (
                    terms[0, row, best_idx],
                    terms[1 + weighting * goal.own_lags, row, best_idx],
                    terms[-1, row, best_idx],
                )
                yield start + row, candidates[best_idx], weighting, np.full(
                    len(flat_idx), rank
                ), *pair_terms, score


def _ranked(
    scores: np.ndarray, min_score: np.ndarray | float, goal: TopKSpec
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each rank, yield the rows whose rounded score meets `min_score`, its first column index, and the score."""
    row_idx = np.arange(len(scores))
    for _ in range(scores.shape[1] if goal.margin else goal.keep):
        units = to_score_units(scores.max(axis=1))
        tied = scores >= min_score_for_units(units)[:, None]
        score = units / SCORE_UNITS
        best_idx = tied.argmax(axis=1)
        eligible = (score >= min_score) & np.isfinite(score)
        if not eligible.any():
            return
        yield row_idx[eligible], best_idx[eligible], score[eligible]
        if goal.margin:
            scores[tied], min_score = -np.inf, np.maximum(
                min_score, score - goal.margin - 1 / SCORE_UNITS
            )
        else:
            scores[row_idx, best_idx] = -np.inf


def _prune_candidates(weights: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return indices of candidates that, for some query row and weighting, could tie or beat the mean-weights best."""
    _, num_queries, num_candidates = terms.shape
    baseline_idx = (
        (weights.mean(axis=0) @ terms.reshape(3, -1))
        .reshape(num_queries, num_candidates)
        .argmax(axis=1)
    )
    deltas = (terms - terms[:, np.arange(num_queries), baseline_idx, None]).reshape(
        3, -1
    )
    upper_bounds = weights.min(axis=0) @ deltas
    upper_bounds += np.ptp(weights, axis=0) @ np.maximum(deltas, 0, out=deltas)
    return (
        upper_bounds.reshape(num_queries, num_candidates).max(axis=0) > -2 / SCORE_UNITS
    ).nonzero()[0]
