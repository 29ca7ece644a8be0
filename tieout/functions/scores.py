"""Column expressions for confidence scores and related ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.config import Weights

# Scores are rounded before any comparison, so that ties do not depend on the order of floating-point operations.
SCORE_PLACES = 9
SCORE_UNITS = 10**SCORE_PLACES

SCORE_COLUMNS = ("text_score", "p_date", "amount_score")


def round_score(score: Column) -> Column:
    return F.round(score, SCORE_PLACES)


def as_percent(score: Column) -> Column:
    """Convert a rounded score to an exact decimal percentage: 0.57 gives 57, not 56.999..."""
    return score.cast(f"decimal(18,{SCORE_PLACES})") * 100


def amount_similarity(difference: Column, scale: float) -> Column:
    """Return a score that falls linearly from 1 for equal amounts to 0 at a difference of `scale`. Null scores 0."""
    return F.greatest(F.lit(0.0), 1 - F.abs(difference).cast("double") / scale)


def weighted_score(weights: Weights) -> Column:
    """Return the weighted sum of the three `SCORE_COLUMNS`."""
    text, date, amount = (
        F.col(column) * weight for column, weight in zip(SCORE_COLUMNS, weights)
    )
    return text + date + amount


def confidence(weights: Weights) -> Column:
    return round_score(weighted_score(weights))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0.0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
