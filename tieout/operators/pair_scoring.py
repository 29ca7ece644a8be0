"""Confidence scoring for known pairs, such as those reviewed by accountants."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.functions.dates import lag_days
from tieout.functions.scores import amount_similarity, confidence
from tieout.operators.lags import learn_lags
from tieout.operators.ledgers import Ledgers
from tieout.operators.seeding import find_seeds
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize
from tieout.text.model import TextModel


class PairScorer:
    """Scores given bank/register pairs without searching for matches. Lags are learned from unique-amount seeds."""

    def __init__(
        self,
        bank: DataFrame,
        register: DataFrame,
        model: TextModel,
        config: MatchConfig = DEFAULT_CONFIG,
    ):
        self.ledgers = Ledgers(bank, register, config.scope)
        self.model, self.config = model, config
        self.scope, self.spark = self.ledgers.scope, self.ledgers.spark

    @cached_property
    def seeds(self) -> DataFrame:
        """Seed pairs: scope columns, `line_id`, `entry_id`, `amount` and `lag_days`."""
        return materialize(find_seeds(self.ledgers.stacked(), self.scope))

    @cached_property
    def lags(self) -> DataFrame:
        """Lag distribution: scope columns, `lag_days`, `n`, `probability` and `p_date`."""
        return learn_lags(self.seeds, self.scope)

    def with_date_term(self, pairs: DataFrame) -> DataFrame:
        """Add `p_date` for each pair's `lag_days`, defaulting to 0 for lags not observed in the seeds."""
        lags = self.lags.select(*self.scope, "lag_days", "p_date")
        return join_lookup(pairs, lags, [*self.scope, "lag_days"], "left").fillna(
            {"p_date": 0.0}
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add `lag_days`, the three component scores and `confidence_score` to pairs with both ledgers' columns."""
        if "p_date" not in pairs.columns:
            pairs = self.with_date_term(
                materialize(pairs.withColumn("lag_days", lag_days()))
            )
        amount_diff = F.col("amount_bank") - F.col("amount_check")
        return (
            self.model.compare(pairs)
            .withColumn(
                "amount_score", amount_similarity(amount_diff, self.config.amount_scale)
            )
            .withColumn("confidence_score", confidence(self.config.weights))
        )
