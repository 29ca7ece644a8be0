"""Branch-and-bound search, implemented with joins, for accounts with too many pairs to score exhaustively.

1. Deduplicate rows on normalized text, date and amount, so that each distinct row is searched once.
2. Partition candidates into blocks by date. Each query row probes the blocks at its account's likely lags; on a skewed
   day that spans many blocks, it probes only those that pass pruning. Its best score there becomes its lower bound.
3. Every unscored pair has a small date term, so most query rows are now resolved. For the rest, the lower bound
   determines the minimum text similarity that a candidate needs.
4. Partition candidates into blocks by text. Unresolved query rows probe the blocks that contain a similar enough text.

A block is pruned only when its upper bound proves that it holds no better or tied match. When only the highest
confidences are needed, blocks are large, so that a query row probes few of them, and its pairs come from a `block_index`.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import Weights
from tieout.functions.dates import micros_to_days
from tieout.operators.block_screen import (
    EPSILON,
    max_date_amount_contribution,
    min_required_similarity,
    find_candidate_blocks,
)
from tieout.operators.block_search import (
    NO_FLOOR,
    BlockSearch,
    TopKSpec,
    merge_block_results,
)
from tieout.operators.frames import first_n_per_key
from tieout.operators.ordering import assign_sorted_ranges
from tieout.operators.skew import find_skewed_keys, join_lookup, estimate_task_count
from tieout.scratch import materialize, materialize_with_count, inline_or_materialize
from tieout.session import run_concurrently

# Lags with at least this p_date are probed first. The value does not affect the result.
LIKELY_LAG = 0.25


def beyond_unlikely_lags(weights: Weights) -> float:
    """Return a confidence that only pairs at a likely lag can reach. A search with this floor ends after step 2."""
    return abs(weights.text) + max_date_amount_contribution(weights, LIKELY_LAG, 1)


class _CandidateBlocks(NamedTuple):
    """Candidates partitioned by date and by text, plus the skewed days that span many blocks."""

    by_date: DataFrame
    by_text: DataFrame
    heavy_days: DataFrame


class LargeAccountSearch:
    """Search `candidates` for matches to the query rows in `seekers`. Both inputs come from `to_search_rows`.

    The search is exact unless `give_up` allows a fraction of each account's matched rows to skip steps 3 and 4.
    """

    def __init__(
        self,
        seekers: DataFrame,
        candidates: DataFrame,
        search: BlockSearch,
        has_times: bool,
        give_up: float,
    ):
        self._all_seekers = seekers
        self._candidates = candidates
        self._search = search
        self._has_times = has_times
        self._give_up = give_up
        self._scope = list(search.config.scope)
        self._looks = [
            name for name in seekers.columns if name not in (*self._scope, "row_id")
        ]
        self._cuts: dict[tuple[int, int], _CandidateBlocks] = {}

    def best(self, lags: DataFrame, spec: TopKSpec) -> DataFrame:
        """Return the same result as `BlockSearch.best` with one block per scope. `lags` must be packed."""
        blocks, _ = run_concurrently(
            lags.sparkSession, lambda: self._blocks(spec), lambda: self._seekers
        )
        # The result for a row that stops early must not depend on which other days share its blocks.
        first_pass_spec = (
            replace(spec, least_p_date=LIKELY_LAG) if self._give_up else spec
        )
        matches = self._visit(
            self._likely_visits(blocks, lags, spec),
            blocks.by_date,
            lags,
            first_pass_spec,
        )
        pair_count = 0
        if spec.floor < max(map(beyond_unlikely_lags, spec.weightings)):
            date_matches, pair_count = materialize_with_count(matches)
            unresolved = materialize(self._unsettled(date_matches, spec))
            probes = find_candidate_blocks(
                unresolved, blocks.by_text, self._scope, self._search, spec, LIKELY_LAG
            )
            text_matches = self._visit(probes, blocks.by_text, lags, spec)
            if spec.keep > 1:
                text_matches, text_pair_count = materialize_with_count(text_matches)
                pair_count += text_pair_count
            matches = date_matches.union(text_matches)
        merged = merge_block_results(
            matches,
            self._scope,
            spec,
            overlapping=True,
            tasks=estimate_task_count(matches, pair_count),
        )
        return self._for_look_alikes(merged)

    @cached_property
    def _seekers(self) -> DataFrame:
        grouped = self._all_seekers.groupBy(*self._scope, *self._looks)
        return materialize(
            _with_day(
                grouped.agg(
                    F.min("row_id").alias("row_id"), F.count("*").alias("copies")
                )
            )
        )

    def _is_indexed(self, spec: TopKSpec) -> bool:
        return spec.is_plain and not self._give_up

    def _blocks(self, spec: TopKSpec) -> _CandidateBlocks:
        """Build and cache the candidate blocks. Duplicates beyond the first `spec.keep` cannot rank and are dropped."""
        scope = self._scope
        tiles = self._search.config.tiles
        top_k = spec.keep
        block_size = tiles.indexed if self._is_indexed(spec) else tiles.block
        if (top_k, block_size) not in self._cuts:
            eligible = first_n_per_key(
                self._candidates, [*scope, *self._looks], ["row_id"], top_k
            )
            df, row_count = materialize_with_count(_with_day(eligible))
            self._cuts[top_k, block_size] = _CandidateBlocks._make(
                run_concurrently(
                    df.sparkSession,
                    lambda: assign_sorted_ranges(
                        df,
                        [*scope, "day", "text", "cents", "row_id"],
                        block_size,
                        "block",
                        row_count,
                    ),
                    lambda: assign_sorted_ranges(
                        df,
                        [*scope, "text", "cents", "row_id"],
                        block_size,
                        "block",
                        row_count,
                    ),
                    lambda: find_skewed_keys(
                        df.dropna(subset="day"),
                        [*scope, "day"],
                        max(tiles.candidates, block_size),
                    ),
                )
            )
        return self._cuts[top_k, block_size]

    def _likely_visits(
        self, blocks: _CandidateBlocks, lags: DataFrame, spec: TopKSpec
    ) -> DataFrame:
        """Assign query rows to the date blocks at their likely lags. With timestamps, a lag spans two days.

        With multiple lag models, a lag is searched only by those that consider it likely. The others get an infinite
        lower bound in `bars`.
        """
        scope = self._scope
        day_keys = [*self._scope, "day"]
        weighting_ids = range(len(spec.weightings))
        bounds = F.array(
            *(
                F.when(F.col("weighting") == i, spec.floor).otherwise(math.inf)
                for i in weighting_ids
            )
        )
        min_bounds = F.array(*(F.min(F.col("bars")[i]) for i in weighting_ids)).alias(
            "bars"
        )

        def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
            return (
                df.groupBy(*keys).agg(min_bounds)
                if spec.own_lags
                else df.select(*keys).distinct()
            )

        offsets = (
            lags.select(*scope, F.inline("lags"))
            .filter(F.col("p_date") >= LIKELY_LAG)
            .withColumn(
                "gap",
                F.explode(
                    F.sequence("lag_days", F.col("lag_days") + int(self._has_times))
                ),
            )
            .withColumn("gap", F.col("gap") * self._search.lag_sign)
        )
        offsets = (
            deduplicate(offsets.withColumn("bars", bounds), *scope, "gap")
            if spec.own_lags
            else offsets.select(*scope, "gap")
        )
        block_lookup = (
            join_lookup(
                blocks.by_date.select(*day_keys, "block").distinct(),
                blocks.heavy_days,
                day_keys,
                "anti",
            )
            .transform(join_lookup, offsets, scope)
            .withColumn("day", F.col("day") + F.col("gap"))
            .transform(deduplicate, *scope, "block", "day")
        )
        probes = join_lookup(self._seekers, materialize(block_lookup), day_keys)
        if blocks.heavy_days.isEmpty():
            return probes
        no_thresholds = dict.fromkeys(("need", "need_alone"), F.lit(NO_FLOOR))
        shifted = join_lookup(self._seekers, offsets, scope).withColumns(
            {"day": F.col("day") - F.col("gap"), **no_thresholds}
        )
        queries, candidates = (
            join_lookup(df, blocks.heavy_days, day_keys, "semi")
            for df in (shifted, blocks.by_date)
        )
        skewed_probes = find_candidate_blocks(
            queries,
            candidates,
            day_keys,
            self._search,
            spec,
            p_date=float(self._has_times),
        )
        return probes.unionByName(skewed_probes.drop("gap"))

    def _unsettled(self, date_matches: DataFrame, spec: TopKSpec) -> DataFrame:
        """Return the query rows that could still match at an unlikely lag, with a lower bound per weighting in `bars`."""
        keys = [*self._scope, "row_id"]
        weighting_ids = range(len(spec.weightings))
        max_scores = F.array(
            *(
                F.expr(f"max(confidence_score) FILTER (WHERE weighting = {i})")
                for i in weighting_ids
            )
        )
        kth_scores = (
            date_matches.filter(F.col("candidate_rank") == spec.keep)
            .groupBy(*keys)
            .agg(max_scores.alias("found"))
        )
        tolerance = spec.margin and spec.margin + EPSILON
        bounds = [
            F.greatest(F.col("found")[i] - tolerance, F.lit(spec.least_returned))
            for i in weighting_ids
        ]
        confidences = [F.greatest(bound, F.lit(spec.floor)) for bound in bounds]
        min_sim, min_sim_no_amount = (
            min_required_similarity(spec.weightings, confidences, LIKELY_LAG, amount)
            for amount in (1, 0)
        )
        queries = self._seekers.join(kth_scores, keys, "left").withColumns(
            {"need": min_sim, "need_alone": min_sim_no_amount, "bars": F.array(*bounds)}
        )
        return (
            (self._without_costliest(queries) if self._give_up else queries)
            .filter("need <= 1")
            .drop("found")
        )

    def _without_costliest(self, queries: DataFrame) -> DataFrame:
        """Drop the query rows that would probe the most blocks (lowest required similarity), up to the `give_up` limit."""
        bucket_keys = [*self._scope, "band"]
        account_window = Window.partitionBy(*self._scope)
        # All rows without a match so far require the same similarity, so subdivide the buckets by hash.
        bucket = F.floor(F.greatest("need", F.lit(-1.0)) * 100) * 32 + F.pmod(
            F.hash("row_id"), F.lit(32)
        )
        bucketed = queries.withColumn("band", bucket)
        skipped_buckets = (
            bucketed.groupBy(*bucket_keys)
            .agg(
                F.sum(F.sum("copies"))
                .over(account_window.orderBy("band"))
                .alias("lost"),
                F.sum(F.sum(F.when(F.col("found").isNotNull(), F.col("copies"))))
                .over(account_window)
                .alias("matched"),
            )
            .filter(F.col("lost") <= F.col("matched") * self._give_up)
        )
        return join_lookup(
            bucketed, inline_or_materialize(skipped_buckets), bucket_keys, "anti"
        ).drop("band")

    def _visit(
        self, probes: DataFrame, blocks: DataFrame, lags: DataFrame, spec: TopKSpec
    ) -> DataFrame:
        keys = [*self._scope, "block"]
        block_lags = join_lookup(blocks.select(*keys).distinct(), lags, self._scope)
        queries = probes.drop("day", "copies")
        candidates = blocks.drop("day")
        return self._search.best(
            queries, candidates, block_lags, keys, spec, None, self._is_indexed(spec)
        )

    def _for_look_alikes(self, matches: DataFrame) -> DataFrame:
        """Propagate the matches of each deduplicated query row to all of its duplicates."""
        distinct_queries, all_queries = (
            df.select(*self._scope, "row_id", F.struct(*self._looks).alias("look"))
            for df in (self._seekers, self._all_seekers)
        )
        matches_by_key = materialize(
            matches.join(distinct_queries, [*self._scope, "row_id"]).drop("row_id")
        )
        return join_lookup(all_queries, matches_by_key, [*self._scope, "look"]).drop(
            "look"
        )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", micros_to_days(F.col("moment")))
