"""Finding each row's most confident partners in the other ledger, exactly, without listing all pairs.

No distance in date or amount excludes a pair, since text alone can reach the threshold, so plain blocking
would lose matches. An ordinary account is small enough to be one block of candidates, which a task compares
with a bounded number of seekers, emitting only the winners. A *crowded* account is cut into many blocks, most of
which a seeker can be proven not to need; see `crowded_search`. That takes many jobs, so while the blocks are few, all
are visited in one pass. Where a `block_index` serves they are large, and stay few up to some hundred thousand rows.
Beyond that, an account with very many rows on the same days and texts is first cut into `amount_bands`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tieout.config import MatchConfig, Weights
from tieout.operators.amount_bands import BAND, AmountBands
from tieout.operators.block_search import (
    NO_FLOOR,
    BlockSearch,
    TopKSpec,
    merge_block_results,
)
from tieout.operators.crowded_search import LargeAccountSearch
from tieout.operators.frames import union_by_name
from tieout.operators.ledgers import (
    BANK,
    SHARED_COLUMNS,
    MATCHING_COLUMNS,
    OTHER_SIDE,
    ROW_ID,
    Ledgers,
    on_side,
)
from tieout.operators.skew import join_lookup, salt_skewed_keys
from tieout.operators.tile_scores import pack_lag_models, to_search_rows
from tieout.scratch import materialize, inline_or_materialize
from tieout.session import run_concurrently
from tieout.text.model import TextModel


class PartnerSearch:
    """A search among stacked `rows`, which can be asked several times with different lags or weights.

    Args:
        seeker: The side whose rows look for partners among all rows of the other side in their scope.
        across_cells: The rows have a number `cell`, and only rows of different cells may pair.
        give_up: The share of a crowded account's matched rows that may miss their best partner to save time. Which
            rows do depends on that account alone. With the default of 0 the search is exact.
        priced: The rows have a `price` and a `lot`, and scores are surpluses; see `Goal`.
        shown: The ledger columns that `matched_rows` gives, as far as the rows have them.
    """

    def __init__(
        self,
        rows: DataFrame,
        model: TextModel,
        config: MatchConfig,
        seeker: str = BANK,
        across_cells: bool = False,
        give_up: float = 0.0,
        priced: bool = False,
        shown: Sequence[str] = SHARED_COLUMNS,
    ):
        self._config = config
        self._scope = list(config.scope)
        self._seeker = seeker
        self._give_up = give_up
        self._rows, self._priced = rows, priced
        self._kept = self._scope + ["cell"] * across_cells + ["price", "lot"] * priced
        self._shown = [name for name in rows.columns if name in shown]
        self._has_times = not isinstance(rows.schema["txn_date"].dataType, DateType)
        seeking = f"side = '{seeker}'"
        crowded = f"candidates > {config.tiles.candidates}"
        sizes = (
            rows.groupBy(*self._scope)
            .agg(
                F.expr(f"count_if({seeking}) AS seekers"),
                F.expr(f"count_if(NOT {seeking}) AS candidates"),
            )
            .filter(f"{crowded} OR seekers > {config.tiles.seekers}")
        )
        large, scorer = run_concurrently(
            rows.sparkSession,
            lambda: inline_or_materialize(sizes),
            lambda: model.scorer(rows),
        )
        self._crowded = large.filter(crowded)
        self._busy = large.filter(f"NOT {crowded}").withColumnRenamed(
            "seekers", "count"
        )
        self._block_search = BlockSearch(scorer, config, seeker)
        self._stored_lags: dict[DataFrame, DataFrame] = {}

    def matches(self, lags: DataFrame) -> DataFrame:
        """Each seeker's best candidate, if it reaches the threshold."""
        return self.best(lags, floor=self._config.threshold).drop(
            "weighting", "candidate_rank"
        )

    def matches_by_variant(self, lags: DataFrame, variants: int) -> DataFrame:
        """The `matches` under each of several lag models, from one pass over the rows, their texts and their amounts.

        The models, and their matches, are numbered in `variant`, from 0. One that has no rows gives no date a score.
        """
        goal = TopKSpec(
            (self._config.weights,) * variants, 1, self._config.threshold, own_lags=True
        )
        found = self._find(lags.withColumnRenamed("variant", "weighting"), goal)
        return found.withColumnRenamed("weighting", "variant").drop("candidate_rank")

    def matched_rows(self, lags: DataFrame) -> DataFrame:
        """The `matches` with both rows side by side. The rows travel with the search, which saves two joins."""
        goal = TopKSpec(
            (self._config.weights,), 1, self._config.threshold, whole_rows=True
        )
        return self._find(lags, goal).drop("weighting", "candidate_rank")

    def best(
        self,
        lags: DataFrame,
        keep: int = 1,
        floor: float = NO_FLOOR,
        weightings: Sequence[Weights] = (),
    ) -> DataFrame:
        """Each seeker's `keep` best candidates with a confidence of at least `floor`; ties go to the lowest id.

        `lags` has the scope, `lag_days` and `p_date`. Several `weightings` share one pass over the data and are
        told apart by their position, `weighting`. The result has the scope, `line_id`, `entry_id`, `weighting`,
        `candidate_rank`, the three terms and `confidence_score`.
        """
        return self._find(
            lags,
            TopKSpec(
                tuple(weightings) or (self._config.weights,),
                keep,
                floor,
                priced=self._priced,
            ),
        )

    def contenders(self, lags: DataFrame, margin: float) -> DataFrame:
        """Like `best`: the acceptable candidates within `margin` of each seeker's best, one for each confidence."""
        return self._find(
            lags,
            TopKSpec((self._config.weights,), 1, self._config.threshold, margin=margin),
        )

    def _find(self, lags: DataFrame, goal: TopKSpec) -> DataFrame:
        rows = to_search_rows(
            self._rows, [*self._kept, *self._shown] if goal.whole_rows else self._kept
        )
        if self._crowded.isEmpty():
            return self._search_ordinary(rows, pack_lag_models(lags, self._scope), goal)
        if lags not in self._stored_lags:
            self._stored_lags[lags] = materialize(pack_lag_models(lags, self._scope))
        lags, ordinary = self._stored_lags[lags], join_lookup(
            rows, self._crowded, self._scope, "anti"
        )
        if not (self._give_up or self._worth_pruning(goal)):
            return union_by_name(
                self._search_ordinary(ordinary, lags, goal),
                self._search_every_block(rows, lags, goal),
            )
        # Pruning is a chain of small jobs, which leaves room for the ordinary accounts to be searched meanwhile.
        found = run_concurrently(
            rows.sparkSession,
            lambda: materialize(self._search_ordinary(ordinary, lags, goal)),
            lambda: self._search_pruned(lags, goal),
        )
        return union_by_name(*found)

    def _worth_pruning(self, goal: TopKSpec) -> bool:
        return (
            self._crowded_pairs
            > self._config.tiles.unpruned_blocks * self._unpruned_size(goal) ** 2
        )

    def _unpruned_size(self, goal: TopKSpec) -> int:
        """Candidates per block where all are visited: many if a visit is a quick lookup with tight ceilings."""
        tiles = self._config.tiles
        quick = (
            goal.is_plain
            and len(set(goal.weightings)) == 1
            and min(goal.weightings[0]) >= 0
        )
        return max(tiles.candidates, tiles.indexed) if quick else tiles.candidates

    @cached_property
    def _crowded_pairs(self) -> float:
        return self._crowded.agg(F.expr("sum(double(seekers) * candidates)")).first()[0]

    @cached_property
    def _crowded_rows(self) -> DataFrame:
        gist = self._block_search.scorer.gist("description")
        return materialize(self._only_crowded(self._rows).withColumn("gist", gist))

    @cached_property
    def _pruning(self) -> LargeAccountSearch:
        rows = to_search_rows(
            self._crowded_rows.withColumn("description", F.col("gist")), self._kept
        )
        return LargeAccountSearch(
            *self._sides(rows), self._block_search, self._has_times, self._give_up
        )

    @cached_property
    def _bands(self) -> AmountBands:
        rows = self._crowded_rows.withColumn("description", F.col("gist"))
        return AmountBands(
            rows.select(*self._kept, "side", "row_id", *MATCHING_COLUMNS),
            self._config,
            self._seeker,
        )

    def _search_ordinary(
        self, rows: DataFrame, lags: DataFrame, goal: TopKSpec
    ) -> DataFrame:
        return self._named(
            self._block_search.best(
                *self._sides(rows), lags, self._scope, goal, self._busy
            )
        )

    def _search_every_block(
        self, rows: DataFrame, lags: DataFrame, goal: TopKSpec
    ) -> DataFrame:
        scope = self._scope
        sizes = self._crowded.withColumnRenamed("candidates", "count")
        seekers, candidates = self._sides(self._only_crowded(rows))
        copied = [seekers, self._only_crowded(lags)]
        limit = self._unpruned_size(goal)
        candidates, seekers, lags = salt_skewed_keys(
            candidates, copied, scope, "row_id", limit, "block", sizes
        )
        indexed = limit > self._config.tiles.candidates
        found = self._block_search.best(
            seekers, candidates, lags, [*scope, "block"], goal, None, indexed
        )
        return self._named(merge_block_results(found, scope, goal))

    def _search_pruned(self, lags: DataFrame, goal: TopKSpec) -> DataFrame:
        """Here one row stands in for its look-alikes and visits many blocks, so whole rows are attached afterwards."""
        banded = None if self._give_up or BAND in self._scope else self._bands.cut(goal)
        if banded is None:
            pairs = self._named(
                self._pruning.best(lags, replace(goal, whole_rows=False))
            )
        else:
            pairs = self._search_bands(banded, lags, replace(goal, whole_rows=False))
        if not goal.whole_rows:
            return pairs
        ledgers = Ledgers.from_stacked(self._crowded_rows, self._scope)
        pairs = ledgers.with_register(
            materialize(pairs), shared=self._seeker == BANK, columns=self._shown
        )
        return ledgers.with_bank(
            pairs, shared=self._seeker != BANK, columns=self._shown
        )

    def _search_bands(
        self, banded: DataFrame, lags: DataFrame, goal: TopKSpec
    ) -> DataFrame:
        """Search every band as a scope of its own."""
        config = replace(self._config, scope=(*self._scope, BAND))
        search = PartnerSearch(
            banded,
            self._block_search.scorer,
            config,
            self._seeker,
            "cell" in self._kept,
        )
        band_lags = join_lookup(
            banded.select(*config.scope).distinct(), lags, self._scope
        )
        return search._find(
            band_lags.select(*config.scope, F.inline("lags")), goal
        ).drop(BAND)

    def _named(self, found: DataFrame) -> DataFrame:
        ids = {
            "row_id": ROW_ID[self._seeker],
            "partner_id": ROW_ID[OTHER_SIDE[self._seeker]],
        }
        return found.withColumnsRenamed(ids)

    def _only_crowded(self, rows: DataFrame) -> DataFrame:
        return join_lookup(rows, self._crowded, self._scope, "semi")

    def _sides(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        seeking = on_side(self._seeker)
        return rows.filter(seeking).drop("side"), rows.filter(~seeking).drop("side")
