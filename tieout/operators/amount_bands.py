"""Range-partition dense accounts by amount so search stays linear when many rows share a date and gist.

Within a *candidate group* (same gist and date), scores against a query row differ only by amount. The best matches are
the nearest amounts below and above the query amount, or the earliest rows if none is close enough to score. A dense
account is therefore split into amount *bands*. Each band contains its own rows plus, for every group, replicas of the
earliest candidates and of those nearest its two boundaries, found by an as-of lookup. Each band can then be searched
independently, so the cost per query row depends on the number of groups rather than the number of rows.

A search for all pairs within a margin of the best score replicates more: as many amounts as fit within that margin.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import MatchConfig
from tieout.functions.money import decimals_of
from tieout.functions.scores import SCORE_UNITS
from tieout.operators.block_search import TopKSpec
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.ledgers import on_side
from tieout.operators.ordering import OrderedGroups
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, inline_or_materialize

BAND = "band"

# Three kinds of candidates are replicated into a band: nearest below, nearest above, and earliest.
_BORROWED_PER_LOOK = 3

# With fewer bands than this, the replication overhead outweighs the savings.
_FEWEST_BANDS = 3

# Rounding can extend a margin by this many amount increments.
_ROUNDING_STEPS = 2


class AmountBands:
    """Splits unioned ledger `rows`, whose descriptions are gists, into amount bands. `seeker` is the query side."""

    def __init__(self, rows: DataFrame, config: MatchConfig, seeker: str):
        self._rows = rows
        self._config = config
        self._seeking = on_side(seeker)
        self._scope = list(config.scope)
        self._look = [
            name for name in rows.columns if name not in ("side", "row_id", "amount")
        ]

    def cut(self, goal: TopKSpec) -> DataFrame | None:
        """Assign each row a `band` and replicate candidates into the other bands that need them.

        Return None if no scope is dense enough, or if the nearest amounts might not satisfy `goal`.
        """
        if not self._nearest_suffice(goal):
            return None
        depth = self._depth(goal)
        band_width = F.greatest(
            F.col("looks") * (_BORROWED_PER_LOOK * depth),
            F.lit(self._config.tiles.block),
        )
        dense_scopes = self._sizes.withColumn("width", band_width).filter(
            f"candidates >= width * {_FEWEST_BANDS}"
        )
        if dense_scopes.isEmpty():
            return None
        banded_df, last_bands = self._banded(dense_scopes, goal.keep)
        candidates = join_lookup(
            banded_df.filter(~self._seeking), last_bands, self._scope
        )
        first_band = F.lit(0)
        last_band = F.col("last_band")
        earliest_df = first_n_per_key(candidates, self._look, ["row_id"], depth)
        replicated_df = union_by_name(
            candidates,
            self._as_of(candidates, F.desc("amount"), last_band, depth),
            self._as_of(candidates, F.asc("amount"), first_band, depth),
            earliest_df.withColumn(BAND, F.explode(F.sequence(first_band, last_band))),
        )
        sparse_df = join_lookup(
            self._rows, dense_scopes, self._scope, "anti"
        ).withColumn(BAND, first_band)
        return materialize(
            union_by_name(
                sparse_df,
                banded_df.filter(self._seeking),
                replicated_df.drop("last_band").distinct(),
            )
        )

    def _nearest_suffice(self, goal: TopKSpec) -> bool:
        """Check that the search is unpriced and that closer amounts, if weighted, score higher even after rounding."""
        return (
            all(step > 2 / SCORE_UNITS for step in self._steps(goal))
            and not goal.priced
        )

    def _depth(self, goal: TopKSpec) -> int:
        """Return the number of candidates of each group and kind to replicate into a band.

        A margin search may need the earliest candidate whose amount is too distant to score. In that case all
        candidates that do score, on either side of the query amount, are also within the margin, and only they can
        precede it.
        """
        if not goal.margin:
            return goal.keep
        amounts_per_side = max(
            (int(goal.margin / step) + _ROUNDING_STEPS for step in self._steps(goal)),
            default=0,
        )
        return 2 * amounts_per_side + 1

    def _steps(self, goal: TopKSpec) -> list[float]:
        """Return the score change per smallest amount increment for each weighting with a nonzero amount weight."""
        min_increment = (
            10.0 ** -decimals_of(self._rows.schema["amount"].dataType)
            / self._config.amount_scale
        )
        return [weight * min_increment for *_, weight in goal.weightings if weight]

    @cached_property
    def _sizes(self) -> DataFrame:
        """Approximate group and candidate counts per scope. Estimates suffice, as any banding gives the same result."""
        distinct_cols = {"looks": self._look, "candidates": [*self._look, "amount"]}
        counts = (
            F.approx_count_distinct(F.xxhash64(*columns)).alias(name)
            for name, columns in distinct_cols.items()
        )
        return inline_or_materialize(
            self._rows.filter(~self._seeking).groupBy(*self._scope).agg(*counts)
        )

    def _banded(
        self, dense_scopes: DataFrame, keep: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the dense scopes' banded rows, with duplicate candidates capped at `keep`, and each `last_band`."""
        rows = join_lookup(self._rows, dense_scopes, self._scope, "semi")
        scope = self._scope
        deduplicated_df = first_n_per_key(
            rows.filter(~self._seeking), [*self._look, "amount"], ["row_id"], keep
        )
        # Wrap the amount in a struct so the join is null-safe and nulls sort first.
        rows = materialize(
            union_by_name(rows.filter(self._seeking), deduplicated_df)
        ).withColumn("level", F.struct("amount"))
        amount_counts = rows.groupBy(*scope, "level").agg(
            F.count_if(~self._seeking).alias("held")
        )
        amount_counts = materialize(
            join_lookup(amount_counts, dense_scopes.select(*scope, "width"), scope)
        )
        cumulative_counts = (
            OrderedGroups(amount_counts, scope, ["level"])
            .running_sum("filled", F.col("held"))
            .rows
        )
        bands = materialize(
            cumulative_counts.selectExpr(*scope, "level", f"filled div width AS {BAND}")
        )
        last_bands = inline_or_materialize(
            bands.groupBy(*scope).agg(F.max(BAND).alias("last_band"))
        )
        return (
            materialize(join_lookup(rows, bands, [*scope, "level"]).drop("level")),
            last_bands,
        )

    def _as_of(
        self, candidates: DataFrame, amount_order: Column, end_band: Column, keep: int
    ) -> DataFrame:
        """Replicate each band's boundary candidates toward `end_band` until `keep` closer ones in their group take over.

        Only boundary candidates enter the window, so each partition has at most `keep` rows per band for any group size.
        """
        order = [amount_order, "row_id"]
        boundary_df = first_n_per_key(
            candidates.dropna(subset="amount"), [*self._look, BAND], order, keep
        )
        superseding_band = F.lag(BAND, keep).over(
            Window.partitionBy(*self._look).orderBy(*order)
        )
        band_ranges = boundary_df.withColumn(
            "reach", F.sequence(F.col(BAND), F.nvl(superseding_band, end_band))
        )
        return band_ranges.withColumn(BAND, F.explode("reach")).drop("reach")
