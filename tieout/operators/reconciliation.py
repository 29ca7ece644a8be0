"""End-to-end reconciliation of two ledgers, from seed matching to anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.functions.scores import SCORE_COLUMNS
from tieout.operators.frames import union_by_name
from tieout.operators.ledgers import (
    BANK,
    DETAIL_COLUMNS,
    ID,
    SIDE_SPECIFIC_COLUMNS,
    MATCHING_COLUMNS,
    REGISTER,
    Ledgers,
    on_side,
    exclude_paired_rows,
)
from tieout.operators.pair_scoring import PairScorer
from tieout.operators.search import PartnerSearch
from tieout.operators.seeding import SEED_COLUMNS, AmountSplit, split_by_amount
from tieout.scratch import materialize
from tieout.session import run_concurrently
from tieout.text.model import TextModel

SEED = "seed"
SCORED = "scored"
BANK_ANOMALY = "bank_anomaly"
REGISTER_ANOMALY = "register_anomaly"


class Reconciliation(PairScorer):
    """Matches a bank statement against a check register, independently for each scope.

    1. *Seeds*: pair rows whose amount occurs exactly once in each ledger.
    2. *Lags*: learn from the seeds how many days transactions take to clear.
    3. *Scored matches*: match each remaining bank row to the remaining register row with the highest confidence,
       if it meets the threshold. Several bank rows may match the same register row.
    4. *Anomalies*: report the unmatched rows on either side.

    Steps are evaluated lazily, and results shared by several outputs are materialized.

    The steps read and shuffle only dates, descriptions, amounts and the `carried` pass-through columns. Reports join
    any other columns by row id, so passing a column through never changes a result: it saves two joins when the
    column is in the output, and adds overhead when it is not.
    """

    def __init__(
        self,
        bank: DataFrame,
        register: DataFrame,
        model: TextModel,
        config: MatchConfig = DEFAULT_CONFIG,
        carried: Sequence[str] = (ID,),
    ):
        if not set(carried).issubset(DETAIL_COLUMNS):
            raise ValueError(
                f"only {', '.join(DETAIL_COLUMNS)} can be carried, got {carried}"
            )
        super().__init__(bank, register, model, config)
        self._carried = carried

    def restricted_to(self, rows: DataFrame) -> Reconciliation:
        """Return a run filtered to the scopes in `rows`. Scopes are independent, so their results are unchanged."""
        ledgers = self.ledgers.restricted_to(
            materialize(rows.select(*self.scope).distinct())
        )
        return Reconciliation(
            ledgers.bank, ledgers.register, self.model, self.config, self._carried
        )

    @cached_property
    def _split(self) -> AmountSplit:
        rows = self.ledgers.stacked([*MATCHING_COLUMNS, *self._carried])
        return run_concurrently(
            self.spark,
            lambda: split_by_amount(rows, self.scope).stored(),
            self.model.preload,
        )[0]

    @cached_property
    def seed_rows(self) -> DataFrame:
        """The `seeds` with columns from both ledgers."""
        return self._split.seeds

    @cached_property
    def seeds(self) -> DataFrame:
        """Scope columns, `line_id`, `entry_id`, `amount` and `lag_days`, computed in the same pass as `residual`."""
        return self.seed_rows.select(*self.scope, *SEED_COLUMNS)

    @cached_property
    def residual(self) -> DataFrame:
        """The stacked rows left unmatched after seeding."""
        return self._split.residual

    @cached_property
    def residual_ledgers(self) -> Ledgers:
        """The residual rows as two ledgers, which are cheaper to join to scored pairs than the full ledgers."""
        return Ledgers.from_stacked(self.residual, self.scope)

    @cached_property
    def detailed_residual(self) -> DataFrame:
        """The `residual` with all `DETAIL_COLUMNS`."""
        return self.ledgers.attach(self._split.whole_residual, *DETAIL_COLUMNS)

    def with_residual_ids(self, pairs: DataFrame) -> DataFrame:
        """Add both transaction ids to pairs of residual rows."""
        ledgers = self.residual_ledgers if ID in self._carried else self.ledgers
        return ledgers.with_both(pairs, [ID])

    @cached_property
    def search(self) -> PartnerSearch:
        """The candidate search that matches residual bank rows against residual register rows."""
        return PartnerSearch(self.residual, self.model, self.config)

    @cached_property
    def best_candidates(self) -> DataFrame:
        """The best candidate for each residual bank row, whether or not it meets the threshold."""
        return materialize(
            self.search.best(self.lags).drop("weighting", "candidate_rank")
        )

    @cached_property
    def scored_rows(self) -> DataFrame:
        """The `scored` matches with columns from both ledgers."""
        return materialize(self.search.matched_rows(self.lags))

    @cached_property
    def scored(self) -> DataFrame:
        """Scored matches: scope, `line_id`, `entry_id`, `text_score`, `p_date`, `amount_score`, `confidence_score`."""
        return self.scored_rows.select(
            *self.scope, "line_id", "entry_id", *SCORE_COLUMNS, "confidence_score"
        )

    @cached_property
    def matched_rows(self) -> DataFrame:
        """The `matches` with columns from both ledgers."""
        return union_by_name(
            with_phase(self.seed_rows.drop(*SIDE_SPECIFIC_COLUMNS), SEED),
            with_phase(self.scored_rows, SCORED),
        )

    @cached_property
    def matches(self) -> DataFrame:
        """Seeds and scored matches with their own columns and their `phase`."""
        return union_by_name(
            with_phase(self.seeds, SEED), with_phase(self.scored, SCORED)
        )

    @cached_property
    def anomalies(self) -> DataFrame:
        """The stacked rows left unmatched after both matching phases."""
        return exclude_paired_rows(self.residual, self.scored, self.scope)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per match and per anomaly: scope, `line_id`, `entry_id`, `phase` and `confidence_score`."""
        return list_outcomes(self.matches, self.anomalies, self.scope)

    def outcomes_alone(self) -> DataFrame:
        """Compute only the `outcomes`, so that the search avoids shuffling and materializing full rows."""
        scored = materialize(self.search.matches(self.lags).drop(*SCORE_COLUMNS))
        matches = union_by_name(
            with_phase(self.seeds, SEED), with_phase(scored, SCORED)
        )
        return list_outcomes(
            matches, exclude_paired_rows(self.residual, scored, self.scope), self.scope
        )


def with_phase(pairs: DataFrame, phase: str) -> DataFrame:
    return pairs.withColumn("phase", F.lit(phase))


def anomaly_phase() -> Column:
    """Derive the `phase` of an unmatched row from its `side`."""
    return F.when(on_side(BANK), BANK_ANOMALY).otherwise(REGISTER_ANOMALY)


def list_outcomes(
    matches: DataFrame, anomalies: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Union matches labelled by `phase` with unmatched stacked rows, using a null id for the missing side."""
    unmatched = anomalies.select(
        *scope,
        F.when(on_side(BANK), F.col("row_id")).alias("line_id"),
        F.when(on_side(REGISTER), F.col("row_id")).alias("entry_id"),
        anomaly_phase().alias("phase"),
    )
    return union_by_name(
        matches.select(*scope, "line_id", "entry_id", "phase", "confidence_score"),
        unmatched,
    )
